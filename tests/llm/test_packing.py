"""Sequence packing places every token in exactly one piece and wastes little capacity."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.llm import tokenizing
from ordermill.llm.packing import (
    Piece,
    pack_best_fit,
    merge_underfilled_windows,
    merge_sequences,
    pack_documents,
    explode_segments,
)
from ordermill.llm.queries import VOCABULARY
from ordermill.llm.tokenizing import encode_texts, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    random_sentence,
    unpack_token_ids,
)


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(n, 0, length, np.zeros(length, "<u4")) for n, length in enumerate(lengths)
    ]


def get_piece_lengths(windows) -> list[list[int]]:
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "memory, segment_chars", [(10**9, 10**9), (0, 10**9), (10**9, 7)]
)
def test_token_ids_match_reference_tokenizer(
    monkeypatch, vocabulary, memory, segment_chars
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", memory)
    monkeypatch.setattr(tokenizing, "_SEGMENT_CHARS", segment_chars)
    monkeypatch.setattr(tokenizing, "SLICE_BYTES", 50_000)
    texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        random_sentence(random.Random(memory), 500),
    ]
    ids, offsets = encode_texts(
        resolve_tokenizer_path(vocabulary), pa.array(["skipped", *texts])[1:], 2
    )
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [[*reference_token_ids(text, vocabulary), 2] for text in texts]


def test_best_fit_fills_tightest_window_and_emits_fullest():
    windows = pack_best_fit(make_pieces(5, 7, 2, 6, 4, 23), length=10, open_windows=2)
    assert get_piece_lengths(windows) == [[7, 2], [6, 4], [10], [10], [5, 3]]


def test_merge_leaves_only_one_underfilled_window():
    merged = merge_underfilled_windows(
        pack_best_fit(make_pieces(6, 7, 8, 6), length=10, open_windows=4)
    )
    assert [sum(window) for window in get_piece_lengths(merged)] == [10, 10, 7]


def test_long_stream_wastes_under_one_percent_of_capacity():
    lengths = np.random.default_rng(1).lognormal(6.5, 1, 20_000).astype(int) + 1
    windows = list(pack_best_fit(make_pieces(*lengths), length=4096, open_windows=256))
    assert sum(window.room for window in windows) < 0.01 * 4096 * len(windows)


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (n, random_sentence(rng, rng.randint(1, 150))) for n in range(100, 400)
    ]
    tokenizer_path = resolve_tokenizer_path(VOCABULARY)
    packed_df = pack_documents(
        documents(spark, rows), tokenizer_path, 2, length=500, open_windows=16
    )
    sequences = packed_df.collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_tokens for row in sequences) > 0.98 * 500 * len(sequences)
    for row in sequences:
        offsets = np.cumsum([0, *(piece.length for piece in row.pieces)]).tolist()
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == offsets

    actual = Counter(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in explode_segments(packed_df).collect()
        for position, token in enumerate(unpack_token_ids(piece.ids), piece.start)
    )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(text), 2]) for doc_id, text in rows
    ]
    assert actual == Counter(
        (d, len(ids), *token) for d, ids in tokenized_docs for token in enumerate(ids)
    )


def test_merge_is_independent_of_input_order(spark):
    schema = pack_documents(
        documents(spark, []), resolve_tokenizer_path(VOCABULARY), 2
    ).schema
    underfilled_rows = [
        (n, 6, np.full(10, n, "<u4").tobytes(), [(n, 0, 6, 6, 0)]) for n in range(60)
    ]
    forward_result, reversed_result = (
        sorted(
            merge_sequences(
                spark.createDataFrame(rows, schema).coalesce(1), 10
            ).collect()
        )
        for rows in (underfilled_rows, underfilled_rows[::-1])
    )
    assert forward_result == reversed_result
    assert [row.n_tokens for row in forward_result] == [10] * 36


@pytest.mark.parametrize("text, padding", [("a a a", []), ("a a a a", [9] * 5)])
def test_pads_sequence_unless_length_is_power_of_two(spark, text, padding):
    docs_df = documents(spark, [(1, text)])
    [sequence] = pack_documents(
        docs_df, resolve_tokenizer_path(VOCABULARY), 2, 10, pad_id=9
    ).collect()
    assert unpack_token_ids(sequence.ids) == [*reference_token_ids(text), 2, *padding]


def test_empty_input_returns_no_sequences(spark):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(VOCABULARY), 2
    ).isEmpty()
