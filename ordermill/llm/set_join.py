"""Exact, size-aware set similarity self-join using Jaccard similarity.

With elements globally ordered by ascending frequency, two similar sets must share two elements
within short prefixes. The resulting overlap join follows Deng, Tao and Li, "Overlap Set Similarity
Joins with Theoretical Guarantees" (2018):

- Small sets enumerate the two-element subsets of their prefix and use them as join keys. The cost
  is quadratic in the prefix length, regardless of element frequency.
- Large sets scan the inverted list of each prefix element and keep sets that match at least twice.
  The cost is the total length of those lists, regardless of set size.
- The boundary between small and large is chosen to minimize the estimated cost for the input.

Only connected components are needed, so pairs that are already connected are skipped. A first pass
pairs the members of each posting list with an anchor, its most likely match. A second pass only
considers pairs across components, so thousands of near-duplicates do not produce millions of pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from ordermill.llm.frames import stored
from ordermill.llm.groups import find_component_roots, with_roots
from ordermill.operators.bloom import bloom_prefilter
from ordermill.operators.lookup import HotKeys, lookup_join

# Approximate cost of storing and shuffling one posting, relative to scanning one.
_ENTRY_COST = 1000
_SIZE_CLASSES_PER_DOUBLING = 4
_MIN_SHARED_ELEMENTS = 2


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap a set of `size` needs with another set to reach `threshold`."""
    return _integer_divide(
        size * threshold.numerator + threshold.denominator - 1, threshold.denominator
    )


def cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, size_boundary: int | None = None
) -> DataFrame:
    """Return connected components (`node`, `root`) of sets with similarity >= `threshold`.

    `sets` must be materialized and hold distinct sets, with a numeric `node` id, `size` and
    `elements`. A threshold above 0.5 guarantees that similar sets share two elements. Sets with at
    least `size_boundary` elements are treated as large. The boundary only affects performance and
    defaults to a cost-based estimate.
    """
    prefixes = stored(_build_prefixes(sets, threshold))
    size_boundary = (
        choose_size_boundary(prefixes) if size_boundary is None else size_boundary
    )
    postings = stored(_build_postings(prefixes, threshold, size_boundary))
    hot = HotKeys(postings, ["list"])
    components = find_component_roots(
        _verified(stored(_build_anchor_pairs(postings, hot)), sets, threshold)
    )
    remaining_pairs = stored(
        _find_cross_component_pairs(stored(with_roots(postings, components)), hot)
    )
    if remaining_pairs.isEmpty():
        return components
    return find_component_roots(
        _verified(remaining_pairs, sets, threshold).union(components)
    )


def choose_size_boundary(prefixes: DataFrame) -> int:
    """Choose the minimum size of a large set by comparing both strategies' costs per size class."""
    prefix_length = col("length")
    set_stats = prefixes.groupBy("node", "size").agg(
        count("*").cast("double").alias("length"), F.sum("frequency").alias("scanned")
    )
    class_costs = set_stats.groupBy(
        floor(log2("size") * _SIZE_CLASSES_PER_DOUBLING)
    ).agg(
        F.max("size").alias("largest"),
        F.sum(_ENTRY_COST * prefix_length * (prefix_length - 1) / 2).alias("as_small"),
        F.sum(_ENTRY_COST * prefix_length + col("scanned")).alias("as_large"),
    )
    best, extra_cost = (0.0, 0), 0.0
    for size_class in sorted(class_costs.collect()):
        extra_cost += size_class.as_small - size_class.as_large
        best = min(best, (extra_cost, size_class.largest + 1))
    return best[1]


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix elements. `rest` counts the elements from that position to the end.

    Elements unique to one set sort first and cannot produce a match, so they are dropped.
    """
    exploded = sets.select("node", "size", explode("elements").alias("element"))
    frequencies = exploded.groupBy("element").agg(count("*").alias("frequency"))
    shared_elements = stored(frequencies.filter(col("frequency") > 1))
    descending_window = Window.partitionBy("node").orderBy(
        desc("frequency"), desc("element")
    )
    ranked = lookup_join(exploded, shared_elements, ["element"])
    ranked = ranked.withColumn("rest", row_number().over(descending_window))
    return ranked.filter(
        col("rest") + _MIN_SHARED_ELEMENTS - 1 >= min_overlap(col("size"), threshold)
    )


def _build_postings(
    prefixes: DataFrame, threshold: Fraction, size_boundary: int
) -> DataFrame:
    """Build postings keyed by two-element subsets and by single elements.

    `reach` is the size of the largest set this one can match, assuming the posting holds their
    second common element. `shared` is the number of common elements the list key represents. Two
    postings form a candidate pair only if at least one has `seeks` set, marking it as a probe.
    """
    size = col("size")
    p = threshold.numerator
    q = threshold.denominator

    def max_match_size(suffix_length: Column) -> Column:
        return (
            _integer_divide(least(suffix_length + 1, size) * (p + q), p) - size
        ).alias("reach")

    element_postings = prefixes.select(
        col("element").alias("list"),
        "node",
        "size",
        max_match_size(col("rest")),
        lit(1).alias("shared"),
        (size >= size_boundary).alias("seeks"),
    )
    subset_postings = (
        prefixes.filter(size < size_boundary)
        .groupBy("node", "size")
        .agg(sort_array(collect_list(struct("rest", "element")), False).alias("prefix"))
        .select("*", posexplode("prefix").alias("place", "second"))
        .select(
            "node",
            "size",
            "second",
            explode(F.slice("prefix", 1, "place")).alias("first"),
        )
        .select(
            xxhash64("first.element", "second.element"),
            "node",
            "size",
            max_match_size(col("second.rest")),
            lit(_MIN_SHARED_ELEMENTS),
            lit(True),
        )
    )
    return element_postings.filter(
        col("seeks") | (col("reach") >= size_boundary)
    ).union(subset_postings)


def _build_anchor_pairs(postings: DataFrame, hot: HotKeys) -> DataFrame:
    """Pair each set in a posting list with its anchor, the set with the highest `reach / size`."""
    anchor_score = (col("reach") / col("size")).alias("promise")
    anchors = (
        _filter_smaller_side(postings)
        .groupBy("list")
        .agg(
            F.max(struct(anchor_score, "node", "size", "reach", "seeks")).alias("other")
        )
    )
    candidates = lookup_join(postings, anchors, ["list"], hot=hot)
    candidates = candidates.filter(_may_match() & (col("node") != col("other.node")))
    pair_columns = (
        least("node", "other.node").alias("a"),
        greatest("node", "other.node").alias("b"),
    )
    return candidates.select(*pair_columns).distinct()


def _find_cross_component_pairs(postings: DataFrame, hot: HotKeys) -> DataFrame:
    """Return all candidate pairs whose sets belong to different components.

    Each posting is first joined to one summary row per component in its list. This prunes
    components that cannot match before the join to their individual members.
    """
    smaller_side = _filter_smaller_side(postings)
    summary = struct(
        F.min("size").alias("size"),
        F.max("reach").alias("reach"),
        F.max("seeks").alias("seeks"),
    )
    component_summaries = smaller_side.groupBy("list", col("root").alias("host")).agg(
        summary.alias("other")
    )
    component_matches = stored(
        lookup_join(postings, component_summaries, ["list"], hot=hot)
        .filter(_may_match() & (col("root") != col("host")))
        .filter(col("size") >= col("other.size"))
        .select("list", "host", struct("node", "size", "reach", "seeks"))
        .toDF("list", "root", "other")
    )
    is_smaller = struct("size", "node") < struct("other.size", "other.node")
    candidates = lookup_join(smaller_side, component_matches, ["list", "root"]).filter(
        _may_match() & is_smaller
    )
    pairs = candidates.groupBy(col("node").alias("a"), col("other.node").alias("b"))
    return pairs.agg(F.sum("shared").alias("shared")).filter(
        col("shared") >= _MIN_SHARED_ELEMENTS
    )


def _filter_smaller_side(postings: DataFrame) -> DataFrame:
    """Keep postings whose set can be the smaller side of a pair."""
    return postings.filter(col("reach") >= col("size"))


def _may_match() -> Column:
    sizes_compatible = (col("size") <= col("other.reach")) & (
        col("other.size") <= col("reach")
    )
    return sizes_compatible & (col("seeks") | col("other.seeks"))


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Materialize the pairs (`a`, `b`) whose exact Jaccard similarity is at least `threshold`."""
    hot, joined = HotKeys(pairs, ["a"], ["b"]), pairs
    for join_key in ("a", "b"):
        elements = bloom_prefilter(
            sets.select("node", "elements").toDF(join_key, f"of_{join_key}"),
            pairs,
            [join_key],
        )
        joined = lookup_join(joined, elements, [join_key], hot=hot)
    overlap = F.size(array_intersect("of_a", "of_b")).cast("long")
    total_size = F.size("of_a").cast("long") + F.size("of_b")
    p, q = threshold.numerator, threshold.denominator
    return stored(joined.filter(overlap * (p + q) >= total_size * p).select("a", "b"))


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))
