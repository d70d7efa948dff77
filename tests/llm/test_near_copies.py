"""The set similarity join finds the same clusters as brute-force pairwise comparison."""

import itertools
import random
from fractions import Fraction

import pytest

from ordermill.llm import queries, set_join
from ordermill.llm.near_copies import drop_near_duplicates, cluster_near_duplicates
from ordermill.llm.plain_sql import SHINGLE_DUPLICATES_SQL
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    select,
    split_words,
)
from tests.shop import make_df


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        position = rng.choice([rng.randrange(len(words) + 1), len(words)])
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["the"], ["of", "it"]]
        )
    return " ".join(words)


def brute_force_near_duplicates(
    texts: list, width: int, threshold: float
) -> list[tuple]:
    shingle_sets = []
    for text in texts:
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width, 0) + 1) if words else ()
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    min_jaccard = Fraction(str(threshold))
    edges = [
        (a, b)
        for (a, x), (b, y) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(x & y))
        and overlap >= min_jaccard * (len(x) + len(y) - overlap)
    ]
    components = by_hand.reference_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id, _ in components
    ]


@pytest.mark.parametrize(
    "width, threshold, boundary", [(3, 0.9, 0), (5, 0.8, 40), (1, 0.6, 10**6)]
)
def test_clusters_match_brute_force_at_any_size_boundary(
    spark, width, threshold, boundary
):
    rng = random.Random(8)
    texts = [*EDGE_CASE_TEXTS, "A", "É", "é"]
    for n_words in (2, 4, 9, 12, 25, 42, 45, 90):
        variants = [random_sentence(rng, n_words)]
        for _ in range(40):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(0, 3))
            )
        texts += variants
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), width, threshold, boundary
    )
    assert_same_rows(clusters_df, brute_force_near_duplicates(texts, width, threshold))


def test_deduplicates_large_cluster_without_comparing_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    pair_counts = []
    original_verify = set_join._verified
    base_text = random_sentence(rng, 150)
    cluster_rows = [
        (n, apply_random_edits(rng, base_text, n % 3)) for n in range(100, 1600)
    ]

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(set_join, "_verified", verify_spy)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, ""), (None, base_text), *cluster_rows]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [*set(EDGE_CASE_ROWS), (1, ""), cluster_rows[0]],
    )
    assert sum(pair_counts) < 10 * len(cluster_rows)


@pytest.mark.parametrize("frequency, boundary", [(2, 11), (100_000, 101)])
def test_longer_posting_lists_increase_size_boundary(spark, frequency, boundary):
    prefix_lengths = {10: 2, 100: 12, 10_000: 1000}
    rows = [
        (size, size, frequency)
        for size, length in prefix_lengths.items()
        for _ in range(length)
    ]
    prefixes_df = make_df(spark, "node bigint, size bigint, frequency bigint", rows)
    assert set_join.choose_size_boundary(prefixes_df) == boundary


def test_query_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = select(data_dir, SHINGLE_DUPLICATES_SQL)
    assert_same_rows(queries.shingle_duplicates(spark, data_dir), expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
