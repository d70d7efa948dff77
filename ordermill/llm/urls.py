"""Classify URLs with allow and block rules, falling back to link-based host reputation.

Pages matched by a rule are the seeds. Trust propagates from allowed hosts along outbound links, as
personalised PageRank (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004). Distrust
propagates backwards from blocked hosts to the hosts linking to them (Krishnan and Raj, "Web Spam
Detection with Anti-Trust Rank", 2006). A host is blocked when its distrust exceeds its trust by at
least a threshold.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from ordermill.llm.frames import stored
from ordermill.operators.frames import create_literal_df, union_by_name
from ordermill.operators.lookup import HotKeys, lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Captures the host of an anchor's href. Relative links stay on the same host and do not match.
_HREF_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small rules DataFrame from (verdict, host, path prefix) tuples."""
    return create_literal_df(
        spark, {"verdict": "string", "host": "string", "path": "string"}, rules
    )


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    threshold: float = 0.5,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust`.

    `rules` has `verdict`, `host` and `path` columns and can be any size. A rule matches its host
    and all subdomains when its path is a prefix of the page's path. The longest rule takes
    precedence, then the longer host, then block. A page with no matching rule is blocked when
    `distrust - trust >= threshold`. Each host is seeded with the fractions of its pages that rules
    allow and block, so scores do not shrink as the graph grows: the only host linking to a fully
    blocked host gets a distrust of `damping`.

    A null URL, or one without `://`, has an empty host and path and is allowed. Null HTML has no
    links. Every row is classified, including duplicates and rows with a null id. Rules containing
    nulls are ignored, as are extra columns.
    """
    parsed_urls = pages.select(
        "page_id", _extract_host().alias("host"), _extract_url_part(2).alias("path")
    )
    with_rules = stored(_apply_rules(parsed_urls, rules))
    fractions = (
        avg(col("verdict").eqNullSafe(kind).cast("int")) for kind in (ALLOW, BLOCK)
    )
    seeds = with_rules.groupBy("host").agg(*fractions).toDF("host", "trust", "distrust")
    scores = stored(
        propagate_trust(extract_host_links(pages), seeds, damping, tolerance)
    )

    scored_pages = lookup_join(with_rules, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    link_verdict = when(col("distrust") - col("trust") >= threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("verdict", link_verdict).alias("verdict")
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return the distinct (`source`, `target`) links between hosts, excluding self-links."""
    targets = regexp_extract_all(col("html").cast("string"), lit(_HREF_HOST_PATTERN))
    links = pages.select(
        _extract_host().alias("source"), explode(targets).alias("target")
    )
    links = links.withColumn("target", _ascii_lower(col("target")))
    return links.filter(
        (col("source") != "") & (col("source") != col("target"))
    ).distinct()


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Propagate `trust` and `distrust` from `seeds`, returning each `host` with a nonzero score.

    Both scores solve `score = seed + damping * inflow`, where a host splits its trust across its
    outbound links and its distrust across its inbound links. Each iteration propagates only the
    previous iteration's delta, for both scores at once. Many small contributions can accumulate in
    one host, so iteration continues until the total remaining mass across all hosts is below
    `tolerance`, which bounds the error of every score.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must be from 0 to below 1, and the tolerance positive"
        )
    join_keys = ["kind", "host"]
    stack_expr = "stack(2, 'trust', source, target, 'distrust', target, source)"
    edges = stored(links.selectExpr(f"{stack_expr} AS (kind, host, receiver)"))
    degrees = stored(edges.groupBy(join_keys).count())
    hot_keys = HotKeys(edges, join_keys)

    mass = col("mass")
    deltas = [
        stored(
            seeds.unpivot("host", ["trust", "distrust"], "kind", "mass").filter(
                mass > 0
            )
        )
    ]
    # Each delta has at most `damping` times the mass of the previous one.
    remaining_mass_bound = coalesce(F.sum(mass), lit(0.0)) * damping / (1 - damping)
    while deltas[-1].agg(remaining_mass_bound).first()[0] >= tolerance:
        contributions = (
            deltas[-1]
            .join(degrees, join_keys)
            .withColumn("mass", damping * mass / col("count"))
        )
        inflows = lookup_join(edges, contributions, join_keys, hot=hot_keys).groupBy(
            "kind", "receiver"
        )
        deltas.append(stored(inflows.agg(F.sum(mass)).toDF(*join_keys, "mass")))
    totals = (
        union_by_name(deltas)
        .groupBy("host")
        .pivot("kind", ["trust", "distrust"])
        .sum("mass")
    )
    return totals.fillna(0.0)


def _apply_rules(parsed_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching `rule` and its `verdict`. Rules are matched per host, not per page."""
    rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    rules = rules.select(
        "verdict", _ascii_lower(col("host")).alias("domain"), "path"
    ).dropna()
    # Only look up host suffixes up to the maximum number of labels in any rule's domain.
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    labels = col("labels")
    host_suffixes = transform(
        sequence(lit(1), least(size(labels), lit(max_depth))),
        lambda count: array_join(F.slice(labels, -count, count), "."),
    )
    rule_name = concat("domain", "path")
    rule = struct(
        length(rule_name).alias("length"),
        length("domain").alias("domain_length"),
        "verdict",
        "path",
        rule_name.alias("rule"),
    )
    rules_by_host = (
        parsed_urls.select("host")
        .distinct()
        .withColumn("labels", split("host", r"\."))
        .select("host", explode(host_suffixes).alias("domain"))
        .join(rules, "domain")
        .groupBy("host")
        .agg(collect_set(rule).alias("rules"))
    )
    matching_rules = F.filter(
        "rules", lambda candidate: col("path").startswith(candidate["path"])
    )
    with_rules = lookup_join(parsed_urls, stored(rules_by_host), ["host"], "left")
    with_rules = with_rules.withColumn("best", array_max(matching_rules))
    return with_rules.select(*parsed_urls.columns, "best.rule", "best.verdict")


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1))


def _extract_url_part(group: int) -> Column:
    url = coalesce(col("url").cast("string"), lit(""))
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
