"""Group near duplicates into connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from ordermill.llm.tasks import Batches, map_batches
from ordermill.operators.components import build_star_forest
from ordermill.operators.lookup import HotKeys, lookup_join

_EDGES_PER_TASK = 1_000_000


def label_components(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in `range(num_nodes)` with the minimum node id in its connected component."""
    labels = np.arange(num_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        src, dst = labels[src], labels[dst]
        src, dst = src[src != dst], dst[src != dst]
    return labels


def find_component_roots(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root `node` with its `root`, the minimum node id in its component.

    `edges` must be materialized and have columns `a` and `b`. Each task first contracts a bounded
    subset of the edges locally, which reduces the work in the distributed steps.
    """
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    contracted = map_batches(
        edges.repartition(num_partitions), _contract_edges, "a long, b long"
    )
    return build_star_forest(contracted).toDF("node", "root")


def with_roots(df: DataFrame, forest: DataFrame) -> DataFrame:
    """Add the `root` of each row's `node`, defaulting to the node itself if not in `forest`."""
    return df.join(forest, "node", "left").withColumn("root", coalesce("root", "node"))


def with_component_ids(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in each node's connected component."""
    nodes_with_roots = with_roots(nodes, forest)
    component_ids = nodes_with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup_join(
        nodes_with_roots, component_ids, ["root"], hot=HotKeys(forest, ["root"])
    ).drop("root")


def _contract_edges(batches: Batches) -> Batches:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, local_ids = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = label_components(*local_ids.reshape(2, -1), len(nodes))
        yield pa.record_batch({"a": nodes, "b": nodes[labels]})
