"""The index finds nearly all links found by brute force, with no false positives."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm.embeddings import PivotIndex, _choose_pivots, cluster_embeddings
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm.corpus import with_clashing_columns


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_recall_at_threshold_and_in_tiled_dense_cluster(spark):
    rng = np.random.default_rng(10)
    base_vectors = unit(rng.normal(size=(800, 64)))
    dense_cluster = make_vectors_at_cosine(
        rng, np.repeat(base_vectors[-1:], 500, axis=0), 0.99
    )
    above_threshold = make_vectors_at_cosine(rng, base_vectors[:500], 0.9501)
    below_threshold = make_vectors_at_cosine(rng, base_vectors[500:700], 0.9499)
    vectors = np.vstack(
        [
            base_vectors,
            above_threshold,
            below_threshold,
            dense_cluster,
            dense_cluster[:50],
        ]
    )
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)

    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    actual = sorted(
        cluster_embeddings(embeddings_df, index=PivotIndex(tile_side=64)).collect()
    )
    actual_links = np.array([row.n_links for row in actual])
    expected_links = adjacency.sum(axis=1)
    assert (actual_links <= expected_links).all()
    assert actual_links[:500].sum() >= 0.97 * expected_links[:500].sum()
    assert actual_links.sum() >= 0.99 * expected_links.sum()

    linked_ids = np.flatnonzero(expected_links)
    spanning_edges = zip(
        linked_ids.tolist(), adjacency[linked_ids].argmax(axis=1).tolist()
    )
    components = sorted(
        by_hand.reference_components(range(len(vectors)), list(spanning_edges))
    )
    for row, (_, component_id, _) in zip(actual, components):
        assert row.component_id == (component_id if row.n_links else row.vec_id)
        assert row.kept == (row.vec_id == row.component_id)


@pytest.mark.parametrize("clustered, mutual_cosine", [(4000, 0.8), (12_000, 0.7)])
def test_recall_in_cluster_with_thousands_of_pivots(
    spark, monkeypatch, clustered, mutual_cosine
):
    def choose_pivots_for_million_rows(vectors, count, threshold):
        return _choose_pivots(vectors, 4000, threshold)

    monkeypatch.setattr(
        "ordermill.llm.embeddings._choose_pivots", choose_pivots_for_million_rows
    )
    rng = np.random.default_rng(14)
    base_vectors = unit(rng.normal(size=(12_000, 64)))
    centre = np.repeat(base_vectors[:1], clustered, axis=0)
    base_vectors[:clustered] = make_vectors_at_cosine(
        rng, centre, math.sqrt(mutual_cosine)
    )
    near_duplicates = make_vectors_at_cosine(rng, base_vectors[:1000], 0.951)
    vectors = np.vstack([near_duplicates, base_vectors])
    expected_links = (near_duplicates @ vectors.T >= 0.95).sum(axis=1) - 1

    actual = sorted(
        cluster_embeddings(embeddings(spark, enumerate(vectors.tolist()))).collect()
    )
    actual_links = np.array([row.n_links for row in actual[: len(near_duplicates)]])
    assert (actual_links <= expected_links).all()
    assert actual_links.sum() >= 0.97 * expected_links.sum()


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors, 20),
        (1, [3, 4]),
        (1, [3, 4]),
        (2, [3e300, 4e300]),
    ]
    rows += [(None, [3e-300, 4e-300]), (3, [3, 4, 0]), (4, [3, 4, 0.1]), (5, [-3, -4])]
    expected = [(n, 0, n, True) for n in [5, *range(20, 27)]] + [(1, 3, 1, True)] * 2
    expected += [
        (2, 3, 1, False),
        (None, 3, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
    ]
    assert_same_rows(cluster_embeddings(embeddings(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(embeddings(spark, [])).isEmpty()
