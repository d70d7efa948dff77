"""Entity resolution: find duplicate customer accounts across all snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    split,
    struct,
    when,
)

from ordermill.functions.text import (
    normalize_id,
    normalize_text,
    normalize_case_and_spaces,
)
from ordermill.operators.components import build_edges_by_key, with_components
from ordermill.operators.edits import build_one_edit_edges
from ordermill.operators.latest import greatest_per_key
from ordermill.operators.lookup import lookup_join
from ordermill.sources.workspace import materialize

# Model assumptions: the share of accounts that have a duplicate, the probability that the duplicate
# is in the same state, and the probabilities that it has the same name or one specific typo.
_DUPLICATE_ACCOUNT_PRIOR = 0.05
_SAME_STATE_PROBABILITY = 0.8
_SPELLING_PROBABILITIES = (0.7, 0.01)
# Smoothing term added to the total word count, since frequencies in a small table are unreliable.
_UNSEEN_WORDS = 1000


def find_duplicate_groups(customers: DataFrame) -> DataFrame:
    """Return every account with the minimum id and size of its duplicate group.

    Two accounts are linked if they ever had the same state and the same name of two or more words,
    ignoring case and whitespace. Groups are the connected components of the resulting graph.
    """
    versions = materialize(
        customers.dropna(subset="cliente_id")
        .select("cliente_id", "nome_cliente", "uf")
        .distinct()
    )
    normalized = versions.withColumn("name", normalize_case_and_spaces("nome_cliente"))
    candidates = normalized.filter(col("name").contains(" ") & col("uf").isNotNull())
    edges = build_edges_by_key(candidates, "cliente_id", ["name", "uf"])
    accounts = versions.select("cliente_id").distinct()
    return with_components(accounts, "cliente_id", edges, "grupo", "tamanho")


def find_probable_duplicates(
    customers: DataFrame, least_probability: float = 0.5
) -> DataFrame:
    """Group probable duplicate accounts and include the match evidence for manual review.

    Full names of two or more words are compared ignoring case, accents and punctuation. They match
    if they are equal (`mesmo_nome`) or at edit distance 1 (`um_erro`). `probabilidade` weighs a
    match against the expected number of random name collisions, following Fellegi and Sunter
    (1969). A rare name is sufficient evidence across states, a fairly common name only within a
    small state, and a common name is never sufficient.

    Matches below `least_probability` are dropped. `grupo` and `tamanho` are the id and size of the
    connected component formed by the remaining matches. `parecido_com` is the account's best match,
    and `mesma_uf` indicates whether the two matched within the same state. Name and state come from
    the account's latest version.
    """
    versions = materialize(
        customers.dropna(subset="cliente_id")
        .groupBy("cliente_id", "nome_cliente", "uf")
        .agg(F.max("ingest_date").alias("ultimo_lote"))
    )
    state = coalesce(normalize_id("uf"), lit("")).alias("state")
    normalized = versions.select(
        "cliente_id", normalize_text("nome_cliente").alias("name"), state
    )
    normalized = materialize(normalized.filter(col("name").contains(" ")).distinct())
    edges = materialize(
        _score_matches(normalized).filter(col("probability") >= least_probability)
    )

    symmetric_edges = edges.union(edges.select("b", "a", *edges.columns[2:]))
    sort_key = struct(-col("probability"), "b", *edges.columns[2:])
    best_matches = symmetric_edges.groupBy(col("a").alias("cliente_id")).agg(
        F.min(sort_key).alias("best")
    )
    accounts = greatest_per_key(
        versions, ["cliente_id"], ["ultimo_lote", "uf", "nome_cliente"]
    )
    matched = accounts.join(best_matches, "cliente_id").select(
        "cliente_id",
        "nome_cliente",
        "uf",
        col("best.b").alias("parecido_com"),
        when(col("best.errors") == 0, "mesmo_nome")
        .otherwise("um_erro")
        .alias("evidencia"),
        col("best.same_state").alias("mesma_uf"),
        col("best.probability").alias("probabilidade"),
    )
    return with_components(matched, "cliente_id", edges, "grupo", "tamanho")


def _score_matches(accounts: DataFrame) -> DataFrame:
    """Return matching account pairs (`a`, `b`) with `errors`, `same_state` and `probability`.

    The minimum account id represents each (name, state) group, avoiding an all-pairs comparison.
    """
    num_accounts = accounts.select("cliente_id").distinct().count()
    representatives = accounts.groupBy("name", "state").agg(
        F.min("cliente_id").alias("b")
    )
    state_shares = accounts.groupBy("state").agg(
        (count_distinct("cliente_id") / max(num_accounts, 1)).alias("state_share")
    )
    representatives = lookup_join(
        representatives.join(_estimate_name_collisions(accounts, num_accounts), "name"),
        state_shares,
        ["state"],
    )
    representatives = materialize(representatives)

    within_group_pairs = lookup_join(
        accounts, representatives, ["name", "state"]
    ).select(
        col("cliente_id").alias("a"),
        "b",
        *_match_evidence_columns(lit(0), col("state") != "")
    )
    spellings = representatives.select("name", col("name").alias("spelling")).distinct()
    fuzzy_pairs = (
        build_one_edit_edges(spellings, "spelling", "name")
        .select("a", "b", lit(1))
        .distinct()
    )
    name_pairs = fuzzy_pairs.union(spellings.select("*", lit(0))).toDF(
        "name", "other_name", "errors"
    )
    candidates = representatives.select("name", "state", "b", "namesakes")
    candidates = candidates.toDF("other_name", "other_state", "a", "other_namesakes")
    same_state = (col("state") == col("other_state")) & (col("state") != "")
    # Treat the rarer spelling as the typo: it is the one a random collision would have to produce.
    cross_group_pairs = (
        name_pairs.join(representatives, "name")
        .join(candidates, "other_name")
        .withColumn("namesakes", least("namesakes", "other_namesakes"))
        .select("a", "b", *_match_evidence_columns(col("errors"), same_state))
    )
    return within_group_pairs.union(cross_group_pairs).filter(col("a") != col("b"))


def _estimate_name_collisions(accounts: DataFrame, num_accounts: int) -> DataFrame:
    """Estimate how many accounts would have each `name` if words were combined independently.

    Word frequencies exclude the two accounts being compared.
    """
    words = accounts.select(
        "cliente_id", "name", explode(split("name", " ")).alias("word")
    )
    adjusted_count = greatest(count_distinct("cliente_id") - 2, lit(0.1))
    total_words = words.select("cliente_id", "word").distinct().count() + _UNSEEN_WORDS
    log_frequencies = words.groupBy("word").agg(
        log(adjusted_count / total_words).alias("log_share")
    )
    scored_words = lookup_join(
        words.select("name", "word").distinct(), log_frequencies, ["word"]
    )
    return scored_words.groupBy("name").agg(
        (num_accounts * exp(F.sum("log_share"))).alias("namesakes")
    )


def _match_evidence_columns(edit_distance: Column, same_state: Column) -> list[Column]:
    state_weight = when(
        same_state, _SAME_STATE_PROBABILITY / col("state_share")
    ).otherwise(1 - _SAME_STATE_PROBABILITY)
    expected_duplicates = (
        _DUPLICATE_ACCOUNT_PRIOR
        * lit(list(_SPELLING_PROBABILITIES))[edit_distance]
        * state_weight
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    probability = F.round(
        expected_duplicates / (expected_duplicates + col("namesakes")), 12
    )
    return [
        edit_distance.alias("errors"),
        same_state.alias("same_state"),
        probability.alias("probability"),
    ]
