"""Document quality scoring with a line-level conditional random field (CRF).

The CRF labels each line as good or bad using features of the line and its neighbours. A document's
score is the length-weighted mean probability that its lines are good, i.e. the expected fraction
of its text that is worth keeping.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from ordermill.llm.crf import LinearChainCRF, fit_crf
from ordermill.llm.frames import select_id_and_text, stored
from ordermill.llm.lines import (
    NUM_METRICS,
    LineMetrics,
    build_line_features,
    compute_line_metrics,
)
from ordermill.llm.tasks import (
    MEGABYTE,
    Batches,
    to_binary_array,
    map_batches,
    map_texts,
    lengths_to_offsets,
    split_batches,
)

_SLICE_BYTES = MEGABYTE // 2


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 100_000,
    l2_penalty: float = 0.3,
) -> LinearChainCRF:
    """Train a CRF on `labels` (`doc_id`, `quality` 0 or 1), giving each line its document's label.

    The training sample has at most `max_documents` whole documents and `max_lines` total lines,
    selected by a hash of the document id. `l2_penalty` is the L2 regularization strength.

    Labels with a null id or value, ids with conflicting labels and blank texts are skipped, and
    duplicate labels count once. With no training examples, the model predicts 0.5 for every line.
    """
    valid_labels_df = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sample_df = valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    examples_df = select_id_and_text(documents).join(broadcast(sample_df), "doc_id")
    hashed_df = examples_df.select(
        xxhash64("doc_id", "text").alias("draw"), "label", "text"
    )
    schema = "draw long, label double, lines long, measures binary"
    metrics_df = map_batches(hashed_df, _compute_example_metrics, schema)
    metrics_df = stored(
        metrics_df.filter(col("lines").between(1, max_lines)).dropDuplicates(["draw"])
    )

    line_counts_df = (
        metrics_df.select("draw", "lines").orderBy("draw").limit(max_documents)
    )
    running_total = F.sum("lines").over(Window.orderBy("draw"))
    selected_df = line_counts_df.select("draw", running_total.alias("so_far")).filter(
        col("so_far") <= max_lines
    )
    rows = sorted(
        metrics_df.join(broadcast(selected_df), "draw", "left_semi").collect()
    )

    metrics = np.frombuffer(b"".join(row.measures for row in rows), np.float32)
    offsets = lengths_to_offsets([row.lines for row in rows])
    doc_labels = np.array([row.label for row in rows])
    return fit_line_model(
        metrics.reshape(-1, NUM_METRICS), offsets, doc_labels, l2_penalty
    )


def fit_line_model(
    metrics: np.ndarray, offsets: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> LinearChainCRF:
    """Fit the line-level CRF from document-level labels.

    Labels are constant within a document, so two of every three documents are concatenated into
    one chain. This exposes the CRF to good/bad transitions and forces it to use per-line features.
    """
    chain_offsets = np.append(np.delete(offsets[:-1], np.s_[2::3]), offsets[-1])
    return fit_crf(
        build_line_features(metrics),
        chain_offsets,
        np.repeat(labels, np.diff(offsets)),
        l2_penalty,
    )


def quality_score(text: Column, model: LinearChainCRF) -> Column:
    """Score a text's quality from 0 to 1. Null, empty and blank texts score 0.

    The score depends only on the text, so identical texts score the same and no shuffle is needed.
    """
    return map_texts(text, partial(_score_texts, model=model), "double", _SLICE_BYTES)


def score_lines(documents: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Return `doc_id`, `line` (zero-based), `n_chars` and `good` for each non-blank line.

    `good` is the probability that the line is good. Duplicate rows and rows with null ids are
    scored like any other, and other columns are ignored.
    """

    def score_partition(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            lines, doc_indices, probabilities = _predict_lines(batch["text"], model)
            columns = [
                batch["doc_id"].take(doc_indices),
                lines.numbers,
                lines.characters,
                probabilities,
            ]
            yield pa.record_batch(columns, ["doc_id", "line", "n_chars", "good"])

    schema = "doc_id long, line long, n_chars long, good double"
    return map_batches(select_id_and_text(documents), score_partition, schema)


def _compute_example_metrics(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        lines = compute_line_metrics(batch["text"])
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "lines": np.diff(lines.offsets),
                "measures": to_binary_array(
                    lines.measures.ravel(), lines.offsets * NUM_METRICS
                ),
            }
        )


def _predict_lines(
    texts: pa.Array, model: LinearChainCRF
) -> tuple[LineMetrics, np.ndarray, np.ndarray]:
    lines = compute_line_metrics(texts)
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(lines.offsets))
    return (
        lines,
        doc_indices,
        model.marginals(build_line_features(lines.measures), lines.offsets),
    )


def _score_texts(texts: pa.Array, model: LinearChainCRF) -> np.ndarray:
    lines, doc_indices, probabilities = _predict_lines(texts, model)
    char_counts = np.bincount(doc_indices, lines.characters, len(texts))
    return np.bincount(
        doc_indices, lines.characters * probabilities, len(texts)
    ) / np.maximum(char_counts, 1)
