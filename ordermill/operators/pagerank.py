"""PageRank on the item co-occurrence graph, with edges weighted by the number of shared baskets."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from ordermill.operators.baskets import Baskets
from ordermill.operators.lookup import HotKeys, lookup_join
from ordermill.sources.workspace import materialize

# Maps scores per unit of edge weight (`node`, `offer`) to contributions (`node`, `weight`, `gain`).
_Flow = Callable[[DataFrame], DataFrame]

# Without wide baskets each iteration reads its input once, so the plan grows only linearly.
_ITERATIONS_PER_CHECKPOINT = 5


def basket_pagerank(
    baskets: Baskets, narrow_pairs: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank `score` of each `item` that shares a basket. Scores sum to 1.

    Narrow baskets are aggregated into weighted edges. Wide baskets are never expanded into pairs:
    each member receives the basket's total contribution minus its own, which is equivalent.
    Items are assigned numeric IDs first, since every iteration joins and groups on them.
    """
    edges = narrow_pairs.union(narrow_pairs.select("b", "a", "together"))
    out_weights = edges.select("a", "together")
    if baskets.wide is not None:
        out_weights = out_weights.union(baskets.wide.select("item", col("size") - 1))
    nodes = materialize(
        out_weights.groupBy(col("a").alias("item"))
        .agg(F.sum("together").alias("weight"))
        .withColumn("node", monotonically_increasing_id())
    )
    node_ids = nodes.select("item", "node")
    propagate_edges = _link_flow(edges, node_ids)
    propagate_wide_baskets = (
        None if baskets.wide is None else _wide_flow(baskets.wide, node_ids)
    )

    initial_score = 1 / max(nodes.count(), 1)
    unit_score = (col("score") / col("weight")).alias("offer")
    # Edges are symmetric, so a node's incoming weight equals its outgoing weight.
    weight = F.sum("weight").alias("weight")
    score = ((1 - damping) * initial_score + damping * F.sum("gain")).alias("score")

    scores = nodes.withColumn("score", lit(initial_score))
    for iteration in range(1, iterations + 1):
        unit_scores = scores.select("node", unit_score)
        contributions = propagate_edges(unit_scores)
        if propagate_wide_baskets:
            contributions = contributions.union(propagate_wide_baskets(unit_scores))
        scores = contributions.groupBy("node").agg(weight, score)
        if propagate_wide_baskets or iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    return node_ids.join(scores.select("node", "score"), "node").drop("node")


def _link_flow(edges: DataFrame, node_ids: DataFrame) -> _Flow:
    hot_endpoints = HotKeys(edges, ["a"], ["b"])
    for endpoint, id_col in (("a", "node"), ("b", "target")):
        edges = lookup_join(
            edges, node_ids.toDF(endpoint, id_col), [endpoint], hot=hot_endpoints
        )
    edges = materialize(edges.select("node", "target", "together"))
    hot_keys = HotKeys(edges, ["node"])

    def propagate(unit_scores: DataFrame) -> DataFrame:
        scored_edges = lookup_join(
            edges, unit_scores, ["node"], hot=hot_keys, sized_like=node_ids
        )
        return scored_edges.selectExpr(
            "target AS node", "together AS weight", "together * offer AS gain"
        )

    return propagate


def _wide_flow(wide_baskets: DataFrame, node_ids: DataFrame) -> _Flow:
    members = materialize(lookup_join(wide_baskets, node_ids, ["item"]).drop("item"))
    hot_keys = HotKeys(members, ["node"], ["basket"])

    def propagate(unit_scores: DataFrame) -> DataFrame:
        scored_members = lookup_join(
            members, unit_scores, ["node"], hot=hot_keys, sized_like=node_ids
        )
        basket_totals = scored_members.groupBy("basket").agg(
            F.sum("offer").alias("gain")
        )
        contributions = lookup_join(
            members, basket_totals, ["basket"], hot=hot_keys, sized_like=members
        )
        self_loop_correction = scored_members.selectExpr("node", "0", "-offer")
        return contributions.selectExpr("node", "size - 1", "gain").union(
            self_loop_correction
        )

    return propagate
