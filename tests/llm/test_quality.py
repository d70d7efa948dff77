"""The CRF's marginals are exact, and its scores separate high- and low-quality documents."""

import itertools
import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ordermill.llm import queries
from ordermill.llm.crf import LinearChainCRF
from ordermill.llm.quality import fit_quality_model, score_lines, quality_score
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_sentence
from tests.shop import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_paragraphs(rng: random.Random, is_clean: bool, n_lines: int = 4) -> str:
    text = "\n".join(random_sentence(rng, 30) for _ in range(n_lines))
    # Simulate low-quality text by deliberately corrupting clean prose.
    return text if is_clean else text.replace(" ", "### ")


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = random.Random(4)
    return [(n, make_paragraphs(rng, n % 2 == 1, 1 + n % 5)) for n in range(100, 400)]


@pytest.fixture(scope="module")
def model(spark, examples) -> LinearChainCRF:
    labels = [(n, n % 2) for n, _ in examples] * 2 + [
        (None, 1),
        (0, 1),
        (3, None),
        (4, 0),
        (4, 1),
    ]
    return fit_quality_model(
        documents(spark, examples + EDGE_CASE_ROWS),
        make_df(spark, LABELS_SCHEMA, labels),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(5)
    model = LinearChainCRF(rng.normal(size=(2, 3)), 0.8)
    features = rng.normal(size=(10, 2))
    offsets = np.array([0, 0, 1, 4, 4, 10])
    expected = []
    for start, stop in zip(offsets, offsets[1:]):
        unary_scores, as_previous, as_next = (features[start:stop] @ model.weights).T
        unary_scores[1:] += as_previous[:-1]
        unary_scores[:-1] += as_next[1:]
        labellings = np.array(list(itertools.product([0, 1], repeat=stop - start)))
        agreements = (labellings[:, 1:] == labellings[:, :-1]).sum(axis=1)
        weights = np.exp(labellings @ unary_scores + model.coupling * agreements)
        expected.extend(weights @ labellings / weights.sum())
    assert model.marginals(features, offsets) == pytest.approx(expected)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(6)
    text = "\n\n".join(
        make_paragraphs(rng, is_clean, 5) for is_clean in (True, False, True)
    )
    docs_df = documents(spark, [(1, text)])
    lines = sorted(score_lines(docs_df, model).collect())
    assert [row.line for row in lines if row.good < 0.1][:1] in ([6], [7])
    assert lines[2].good > 0.9 and lines[7].good < 0.1 and lines[12].good > 0.9
    score = docs_df.select(quality_score(col("text"), model)).first()[0]
    lengths = [row.n_chars for row in lines]
    assert score == pytest.approx(
        np.average([row.good for row in lines], weights=lengths)
    )


def test_scores_all_edge_case_texts(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (99, "x\n" * 50_000)])
    scores = docs_df.select("text", quality_score(col("text"), model)).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {score for text, score in scores if not (text or "").strip()} == {0}


def test_untrained_model_returns_neutral_score(spark):
    untrained_model = fit_quality_model(
        documents(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    score = quality_score(col("text"), untrained_model)
    assert documents(spark, [(1, "a\nb")]).select(score).first()[0] == 0.5
    assert documents(spark, []).select(score).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, examples):
    def fit_weights(flip: int) -> np.ndarray:
        labels = [
            (n, n % 2 ^ flip * (zlib.crc32(b"%d" % n) % 5 == 0)) for n, _ in examples
        ]
        docs_df = documents(spark, examples)
        return queries.fit_on_training_split(
            docs_df, make_df(spark, LABELS_SCHEMA, labels)
        ).weights

    assert np.array_equal(fit_weights(0), fit_weights(1))


def test_per_class_recall_on_held_out_documents(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    held_out_df = (
        queries.quality_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    is_correct = (col("predicted") == col("quality")).cast("int")
    recall = dict(held_out_df.groupBy("quality").agg(avg(is_correct)).collect())
    assert recall[1] >= 0.98 and recall[0] >= 0.85
