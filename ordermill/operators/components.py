"""Connected components of a graph of any size and diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). Neither step adds edges, and both need only a node's
minimum neighbour, which is an aggregate, so no task has to collect a full adjacency list.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from ordermill.operators.lookup import HotKeys, lookup_join
from ordermill.sources.workspace import materialize, release_materialized


def build_edges_by_key(df: DataFrame, node_col: str, key: Sequence[str]) -> DataFrame:
    """Build edges (`a`, `b`) from each node to the minimum node with its `key`, not all pairs."""
    node_bounds = df.groupBy(*key).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("greatest")
    )
    joined_df = lookup_join(df, node_bounds.filter(col("b") != col("greatest")), key)
    return joined_df.select(col(node_col).alias("a"), "b").filter(col("a") != col("b"))


def with_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, component_col: str, size_col: str
) -> DataFrame:
    """Add each node's component ID (the minimum node) and size. `edges` has columns `a` and `b`."""
    star_edges = build_star_forest(edges)
    sizes = star_edges.groupBy(col("low").alias(component_col)).agg(
        (count("*") + 1).alias(size_col)
    )
    labelled_df = (
        nodes.join(star_edges.withColumnRenamed("high", node_col), node_col, "left")
        .withColumn(component_col, coalesce("low", node_col))
        .drop("low")
    )
    hot_keys = HotKeys(star_edges.toDF(node_col, component_col), [component_col])
    joined_df = lookup_join(labelled_df, sizes, [component_col], "left", hot_keys)
    return joined_df.select(
        *nodes.columns, component_col, coalesce(size_col, lit(1)).alias(size_col)
    )


def build_star_forest(edges: DataFrame) -> DataFrame:
    """Return edges (`high`, `low`) from each non-root node to its component's minimum node."""
    directed_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(directed_edges.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges)))
        release_materialized(previous_edges)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    parents = (
        edges.groupBy("high").agg(F.min("low").alias("least")).toDF("low", "least")
    )
    joined_df = lookup_join(edges, parents, ["low"], "left")
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    parents = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    updated_edges = lookup_join(edges, parents, ["high"]).select(source_node, "least")
    return updated_edges.toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("parents"), count("*").alias("edges")
    )
    return degrees.filter((col("parents") > 0) & (col("edges") > 1)).isEmpty()
