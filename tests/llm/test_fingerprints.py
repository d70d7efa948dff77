"""Fingerprint anchors are closed syncmers, selected independently of the surrounding text."""

import base64
import random

import pytest
from pyspark.sql.functions import col, xxhash64

from ordermill.llm.fingerprints import (
    CHARACTER_PATTERN,
    SyncmerConfig,
    fingerprint_documents,
    likeness,
    matching_positions,
    with_fingerprints,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_sentence
from tests.shop import make_df


@pytest.mark.parametrize(
    "syncmers", [SyncmerConfig(), SyncmerConfig(11, 4, CHARACTER_PATTERN)]
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, syncmers):
    text = random_sentence(random.Random(12), 300)
    k = syncmers.k
    s = syncmers.s
    units = list(text) if syncmers.unit == CHARACTER_PATTERN else text.split()
    smers = [units[start : start + s] for start in range(len(units) - s + 1)]
    smers_df = make_df(spark, ", ".join(f"u{n} string" for n in range(s)), smers)
    hashes = [row[0] for row in smers_df.select(xxhash64(*smers_df.columns)).collect()]
    windows = (hashes[start : start + k - s + 1] for start in range(len(units) - k + 1))
    expected = [
        start
        for start, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]

    anchors = (
        fingerprint_documents(documents(spark, [(1, text)]), syncmers).first().anchors
    )
    assert [anchor.position for anchor in anchors] == expected
    assert max(b - a for a, b in zip(expected, expected[1:])) <= k - s


def test_shifted_passage_matches_at_constant_offset(spark):
    rng = random.Random(13)
    passage = random_sentence(rng, 200)
    other = random_sentence(rng, 200)
    candidates = [passage, f"{other} {passage}", other]
    pairs_df = make_df(
        spark, "a string, b string", [(passage, candidate) for candidate in candidates]
    )
    fingerprints_df = with_fingerprints(
        with_fingerprints(pairs_df, "a", "a_"), "b", "b_"
    )
    same, shifted, unrelated = fingerprints_df.select(
        likeness(col("a_marks"), col("b_marks")).alias("likeness"),
        matching_positions(col("a_anchors"), col("b_anchors")).alias("matches"),
    ).collect()
    assert (same.likeness, unrelated.likeness, unrelated.matches) == (1, 0, [])
    assert 0.4 < shifted.likeness < 0.6
    assert shifted.matches == [
        (position, position + 200) for position, _ in same.matches
    ]


def compute_similarities(spark, pairs):
    pairs_df = make_df(spark, "a string, b string", pairs)
    fingerprints_df = with_fingerprints(
        with_fingerprints(pairs_df, "a", "a_"), "b", "b_"
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            likeness(col("a_marks"), col("b_marks"))
        ).collect()
    ]


def test_short_texts_with_shared_words_are_similar(spark):
    # The sentences are synthetic test data.
    text = "Seven green lanterns hung by the gate"
    candidates = [
        text.replace(" ", " \n"),
        "Seven green lanterns were sold",
        "Nobody came on Monday",
    ]
    same, edited, unrelated = compute_similarities(
        spark, [(text, candidate) for candidate in candidates]
    )
    assert (same, unrelated) == (1, 0)
    assert 0.1 < edited < 0.6


def test_appending_a_word_keeps_texts_similar_at_any_length(spark):
    words = random_sentence(random.Random(15), 70).split()
    pairs = [
        (" ".join(words[:n]), " ".join(words[: n + 1])) for n in range(6, len(words))
    ]
    assert min(compute_similarities(spark, pairs)) > 0.5


def test_anchors_cover_text_without_whitespace(spark):
    rng = random.Random(16)
    # Synthetic test data: base64-encoded random bytes.
    blob, other = (base64.b64encode(rng.randbytes(6000)).decode() for _ in range(2))
    candidates = [
        blob[4001:] + other[:4000],
        f"{random_sentence(rng, 100)} {blob}",
        other,
    ]
    edited, quoted, unrelated = compute_similarities(
        spark, [(blob, candidate) for candidate in candidates]
    )
    assert 0.3 < edited < 0.37 and quoted > 0.9 and unrelated == 0

    docs_df = documents(spark, [(1, blob)])
    chunked_anchors = fingerprint_documents(docs_df).first().anchors[1:]
    unchunked_anchors = (
        fingerprint_documents(docs_df, SyncmerConfig(10, 4, CHARACTER_PATTERN))
        .first()
        .anchors
    )
    assert [anchor.hash for anchor in chunked_anchors] == [
        anchor.hash for anchor in unchunked_anchors
    ]


def test_fingerprints_match_only_when_words_match(spark, capsys):
    fingerprints_df = fingerprint_documents(documents(spark, EDGE_CASE_ROWS))
    fingerprints = [row.fingerprint for row in fingerprints_df.collect()]
    words = [tuple((text or "").split()) for _, text in EDGE_CASE_ROWS]
    assert list(map(fingerprints.index, fingerprints)) == list(map(words.index, words))
    fingerprints_df.explain()
    physical_plan = capsys.readouterr().out
    assert "Python" not in physical_plan and "Exchange" not in physical_plan


def test_empty_input_returns_no_fingerprints(spark):
    assert fingerprint_documents(documents(spark, [])).isEmpty()
