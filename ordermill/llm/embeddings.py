"""Near-duplicate detection for embedding vectors using a pivot-permutation index.

Similar vectors rank a set of reference points (pivots) by distance in nearly the same order, so
each vector is added to the posting lists of its nearest pivots. Vectors that share two lists form a
candidate pair, which is verified by exact cosine similarity (Tellez, Chávez and Navarro,
"Succinct Nearest Neighbor Search", 2013).

The number of lists needed per vector (the index depth) depends on the data: in a dense cluster many
pivots are almost equidistant, and similar vectors rank them differently. The depth is therefore
calibrated on every run using a sample of the vectors (probes).

Each pair is owned by the posting list of its lowest-numbered shared pivot, so it is counted once.
As the table grows, lists are partitioned by the second shared pivot. Lists that remain oversized
because of a large near-duplicate cluster are split into tiles. Each tile emits one row per matched
vector rather than one per pair.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermill.llm.frames import stored
from ordermill.llm.groups import (
    label_components,
    find_component_roots,
    with_component_ids,
)
from ordermill.llm.tasks import Batches, map_batches
from ordermill.operators.lookup import lookup_join

_POSTING_LIST_KEY = ["dimensions", "pivot", "part"]
_MATMUL_BLOCK_SIZE = 512
# A match above this cosine is the probe itself or a scalar multiple, and says nothing about recall.
_SAME_DIRECTION_COSINE = 1 - 1e-12


@dataclass(frozen=True)
class PivotIndex:
    """Pivot index configuration. The index depth is calibrated to reach `recall`."""

    # Upper bound on the pivot count. About 4 sqrt(n) are sampled from the n distinct vectors.
    max_pivots: int = 8192
    # Minimum index depth: the number of nearest pivots each vector is indexed under.
    listed: int = 7
    # Target fraction of probes that must retrieve their farthest matching neighbor. The same target
    # applies to synthetic neighbors at the threshold.
    recall: float = 0.995
    probes: int = 4096
    # Approximate number of vectors on each side of a task's pairwise comparison.
    tile_side: int = 1024

    def __post_init__(self) -> None:
        if self.listed < 2 or min(self.max_pivots, self.probes, self.tile_side) < 1:
            raise ValueError("sizes must be positive, and `listed` at least 2")
        if not 0 < self.recall <= 1:
            raise ValueError("the recall must be above 0 and at most 1")


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Cluster near-duplicate embeddings into connected components.

    Returns `vec_id`, `n_links`, `component_id` (the minimum id in the component) and `kept` for
    each input row. Two vectors match if their double-precision cosine similarity is at least
    `threshold`. Identical vectors always match and are deduplicated before indexing. Vectors of
    different dimensions never match.

    Vectors that are null, empty or zero, or contain a null or non-finite value, match nothing.
    Each row counts as a vector, so duplicate rows match each other and have the same `kept` value.
    A row with a null id is kept only if its component has no other id. Other columns are ignored.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = is_finite & exists(vector, lambda x: x != 0)
    digest = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    hashed = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"),
        when(is_valid, digest).alias("digest"),
        vector,
    )
    vectors = stored(
        hashed.filter(col("digest").isNotNull())
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    matches = stored(_search_neighbors(vectors, threshold, index))
    forest = find_component_roots(
        matches.select(col("node").alias("a"), col("root").alias("b"))
    )
    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = with_component_ids(vectors.drop("embedding"), forest).join(
        degrees, "node", "left"
    )

    component_id = coalesce("component_id", "vec_id")
    num_links = coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))
    return lookup_join(
        stored(hashed.drop("embedding")), components, ["digest"], "left"
    ).select(
        "vec_id",
        num_links.alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _search_neighbors(
    vectors: DataFrame, threshold: float, index: PivotIndex
) -> DataFrame:
    """Return each matched `node` with its match count (`links`) and component `root`, per tile."""
    num_vectors = vectors.count()
    if not num_vectors:
        return vectors.select(
            "node", col("copies").alias("links"), col("node").alias("root")
        )
    pivots = _choose_pivots(
        vectors, min(index.max_pivots, 4 * math.isqrt(num_vectors)), threshold
    )
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)
    depth = _calibrate_index_depth(vectors, pivots, threshold, index)
    assign_pivots = partial(_assign_pivots, pivots=broadcast_pivots, depth=depth)
    vector_type = vectors.schema["embedding"].dataType.simpleString()
    schema = f"node long, copies long, embedding {vector_type}, nearest array<int>"
    indexed = stored(
        map_batches(
            vectors.select("node", "copies", "embedding"), assign_pivots, schema
        )
    )

    num_partitions = min(
        math.ceil(2 * num_vectors * depth / len(pivots) / index.tile_side), len(pivots)
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold, num_partitions)

    tiles = _assign_tiles(
        _build_postings(indexed, depth, num_partitions), index.tile_side
    )
    return tiles.groupBy(*_POSTING_LIST_KEY, "low", "high").applyInArrow(
        compare, "node long, links long, root long"
    )


def _choose_pivots(
    vectors: DataFrame, sample_size: int, threshold: float
) -> np.ndarray:
    """Sample pivots by hash, skipping near duplicates that would scatter a cluster across lists."""
    sample = vectors.orderBy("digest").limit(sample_size).select("embedding").toArrow()
    candidates = _normalize_vectors(sample["embedding"].combine_chunks()).astype(
        np.float32
    )
    pivots, num_pivots = np.empty_like(candidates), 0
    for candidate in candidates:
        if not (pivots[:num_pivots] @ candidate >= 2 * threshold - 1).any():
            pivots[num_pivots] = candidate
            num_pivots += 1
    # Candidate pairs must share two posting lists, so at least two pivots are required.
    return pivots[:num_pivots] if num_pivots > 1 else np.stack([pivots[0], -pivots[0]])


def _calibrate_index_depth(
    vectors: DataFrame, pivots: np.ndarray, threshold: float, index: PivotIndex
) -> int:
    """Return the number of pivots per vector needed to reach the target recall on the probes.

    Real matches may be too rare to appear in a sample, so each probe also gets a synthetic neighbor.
    """
    # Sort descending because the pivots are sampled from the lowest digests.
    sample = (
        vectors.orderBy(desc("digest"))
        .limit(index.probes)
        .select("embedding")
        .toArrow()
    )
    probes = _normalize_by_dimension(sample["embedding"].combine_chunks())
    synthetic_pairs = [
        (unit_vecs, _synthesize_neighbors(unit_vecs, threshold))
        for unit_vecs in probes.values()
    ]
    depth = index.listed
    for pairs in (
        synthetic_pairs,
        _find_farthest_neighbors(vectors, probes, threshold),
    ):
        if pairs:
            required_depths = np.concatenate(
                [_compute_required_depths(*pair, pivots) for pair in pairs]
            )
            depth = max(
                depth, int(np.quantile(required_depths, index.recall, method="higher"))
            )
    return min(depth, len(pivots))


def _synthesize_neighbors(unit_vecs: np.ndarray, cosine: float) -> np.ndarray:
    """Perturb each vector to similarity `cosine`, along the difference of its nearest neighbors."""
    directions = 1e-9 * np.random.default_rng(0).normal(size=unit_vecs.shape)
    if len(unit_vecs) > 2:
        for block in _block_slices(len(unit_vecs)):
            nearest = np.argpartition(-unit_vecs[block] @ unit_vecs.T, (1, 2))
            directions[block] += unit_vecs[nearest[:, 1]] - unit_vecs[nearest[:, 2]]
    directions -= (directions * unit_vecs).sum(axis=1, keepdims=True) * unit_vecs
    directions /= np.maximum(
        np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return cosine * unit_vecs + math.sqrt(max(1 - cosine**2, 0)) * directions


def _find_farthest_neighbors(
    vectors: DataFrame, probes: dict[int, np.ndarray], threshold: float
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Scan all vectors and return matched probes with their farthest matches, per dimension."""
    broadcast_probes = vectors.sparkSession.sparkContext.broadcast(probes)
    scan = partial(_scan_for_neighbors, probes=broadcast_probes, threshold=threshold)
    schema = "length long, probe long, cosine double, partner array<double>"
    matches = (
        map_batches(vectors.select("embedding"), scan, schema)
        .groupBy("length", "probe")
        .agg(min_by("partner", "cosine").alias("partner"))
        .toArrow()
    )
    dims = matches["length"].to_numpy()
    probe_indices = matches["probe"].to_numpy()
    neighbors = _normalize_by_dimension(matches["partner"].combine_chunks())
    return [
        (probes[dim][probe_indices[dims == dim]], unit_vecs)
        for dim, unit_vecs in neighbors.items()
    ]


def _scan_for_neighbors(
    batches: Batches, probes: Broadcast, threshold: float
) -> Batches:
    for batch in batches:
        for dim, unit_vecs in _normalize_by_dimension(batch["embedding"]).items():
            probe_vecs = probes.value.get(dim, unit_vecs[:0])
            min_cosines = np.full(len(probe_vecs), np.inf)
            neighbor_indices = np.zeros(len(probe_vecs), int)
            for block in _block_slices(len(unit_vecs)):
                cosines = probe_vecs @ unit_vecs[block].T
                cosines[(cosines < threshold) | (cosines > _SAME_DIRECTION_COSINE)] = (
                    np.inf
                )
                block_min = cosines.min(axis=1)
                is_farther = block_min < min_cosines
                min_cosines[is_farther] = block_min[is_farther]
                neighbor_indices[is_farther] = block.start + cosines[is_farther].argmin(
                    axis=1
                )
            matched = np.flatnonzero(min_cosines < np.inf)
            offsets = np.arange(len(matched) + 1) * dim
            neighbors = pa.ListArray.from_arrays(
                offsets, unit_vecs[neighbor_indices[matched]].ravel()
            )
            columns = [
                np.full(len(matched), dim),
                matched,
                min_cosines[matched],
                neighbors,
            ]
            yield pa.record_batch(columns, ["length", "probe", "cosine", "partner"])


def _compute_required_depths(
    unit_vecs: np.ndarray, neighbors: np.ndarray, pivots: np.ndarray
) -> np.ndarray:
    """Return the minimum depth at which each vector shares two posting lists with its neighbor."""
    dim = min(unit_vecs.shape[1], pivots.shape[1])

    def rank_pivots(vectors: np.ndarray) -> np.ndarray:
        return (
            (-vectors[:, :dim].astype(np.float32) @ pivots[:, :dim].T)
            .argsort()
            .argsort()
        )

    depths = np.empty(len(unit_vecs), int)
    for block in _block_slices(len(unit_vecs)):
        max_ranks = np.maximum(
            rank_pivots(unit_vecs[block]), rank_pivots(neighbors[block])
        )
        depths[block] = np.partition(max_ranks, 1)[:, 1] + 1
    return depths


def _assign_pivots(batches: Batches, pivots: Broadcast, depth: int) -> Batches:
    for input_batch in batches:
        for start in range(0, len(input_batch), _MATMUL_BLOCK_SIZE):
            batch = input_batch[start : start + _MATMUL_BLOCK_SIZE]
            unit_vecs = _normalize_vectors(batch["embedding"], pivots.value.shape[1])
            distances = -unit_vecs.astype(np.float32) @ pivots.value.T
            nearest = np.argpartition(distances, depth - 1)[:, :depth]
            order = np.argsort(np.take_along_axis(distances, nearest, 1))
            nearest = np.take_along_axis(nearest, order, 1).astype(np.int32)
            pivot_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * depth, nearest.ravel()
            )
            yield batch.append_column("nearest", pivot_lists)


def _build_postings(indexed: DataFrame, depth: int, num_partitions: int) -> DataFrame:
    """Explode each vector into postings per pivot, partitioned by its higher-numbered pivots."""
    sorted_pivots = sort_array(F.slice("nearest", 1, depth))
    higher_pivots = F.slice(sorted_pivots, col("place") + 2, depth)
    return (
        indexed.select("*", posexplode(sorted_pivots).alias("place", "pivot"))
        .withColumn(
            "part",
            explode(
                array_distinct(transform(higher_pivots, lambda p: p % num_partitions))
            ),
        )
        .withColumn("dimensions", size("embedding"))
        .drop("place")
    )


def _assign_tiles(postings: DataFrame, tile_side: int) -> DataFrame:
    """Split oversized posting lists into blocks, and create a tile per block pair in each list."""
    block_counts = postings.groupBy(_POSTING_LIST_KEY).agg(
        ceil(count("*") / tile_side).alias("blocks")
    )
    oversized_lists = stored(block_counts.filter(col("blocks") > 1))
    num_blocks = coalesce("blocks", lit(1))
    return (
        lookup_join(postings, oversized_lists, _POSTING_LIST_KEY, "left")
        .withColumn("block", pmod(xxhash64("node"), num_blocks))
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("blocks", "other")
    )


def _compare_tile(tile: pa.Table, threshold: float, num_partitions: int) -> pa.Table:
    pivot, partition, low, high = (
        tile[name][0].as_py() for name in ("pivot", "part", "low", "high")
    )
    nodes, copies, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "block")
    )
    nearest = (
        tile["nearest"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)

    unit_vecs = _normalize_vectors(tile["embedding"].combine_chunks())
    is_match = unit_vecs[left] @ unit_vecs[right].T >= threshold
    if low == high:
        is_match = np.triu(is_match, 1)
    row_mask = is_match.any(axis=1)
    col_mask = is_match.any(axis=0)
    left, right = left[row_mask], right[col_mask]
    src, dst = np.nonzero(
        is_match[row_mask][:, col_mask]
        & _owned_pair_mask(nearest, left, right, pivot, partition, num_partitions)
    )
    src, dst = left[src], right[dst]

    degrees = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    matched = np.flatnonzero(degrees)
    roots = nodes[label_components(src, dst, len(tile))[matched]]
    return pa.table(
        {
            "node": nodes[matched],
            "links": degrees[matched].astype(np.int64),
            "root": roots,
        }
    )


def _owned_pair_mask(
    nearest: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    pivot: int,
    partition: int,
    num_partitions: int,
) -> np.ndarray:
    """Return a mask of the pairs that share two lists and belong to this pivot and partition."""
    pivot_ids, local_ids = np.unique(
        nearest[np.concatenate((left, right))], return_inverse=True
    )
    sorted_pivots = np.sort(local_ids.reshape(-1, nearest.shape[1]))
    membership = np.zeros((len(pivot_ids), len(right)), bool)
    membership[sorted_pivots[len(left) :], np.arange(len(right))[:, None]] = True

    num_shared = np.zeros((len(left), len(right)), np.uint16)
    is_owned = np.ones_like(num_shared, bool)
    for left_pivots in sorted_pivots[: len(left)].T:
        is_shared = membership[left_pivots]
        pivot_id = pivot_ids[left_pivots][:, None]
        owned_elsewhere = (num_shared == 0) & (pivot_id != pivot) | (
            num_shared == 1
        ) & (pivot_id % num_partitions != partition)
        is_owned &= ~(is_shared & owned_elsewhere)
        num_shared += is_shared
    return is_owned & (num_shared >= 2)


def _block_slices(num_rows: int) -> list[slice]:
    starts = range(0, num_rows, _MATMUL_BLOCK_SIZE)
    return [slice(start, start + _MATMUL_BLOCK_SIZE) for start in starts]


def _normalize_by_dimension(vectors: pa.ListArray) -> dict[int, np.ndarray]:
    dims = vectors.value_lengths().to_numpy()
    return {
        dim: _normalize_vectors(vectors.filter(dims == dim))
        for dim in np.unique(dims).tolist()
    }


def _normalize_vectors(
    vectors: pa.ListArray, output_dim: int | None = None
) -> np.ndarray:
    """L2-normalize the vectors, then zero-pad or truncate them to `output_dim`."""
    dims = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(dims.max(), output_dim or 0)))
    matrix[np.arange(matrix.shape[1]) < dims[:, None]] = vectors.flatten().to_numpy()
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[:, :output_dim]
