"""The transducer's token counts match those of the `tokenizers` library."""

import itertools
import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm.pretokens import Pretokenizer
from ordermill.llm.queries import VOCABULARY
from ordermill.llm.tasks import lengths_to_offsets, prefix_scan
from ordermill.llm.token_counts import TokenCounter, count_tokens
from ordermill.llm.tokenizing import encode_texts, resolve_tokenizer_path
from ordermill.llm.transducer import START, WORD_END, CountingTransducer
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, reference_token_ids

FRAGMENTS = [
    "'",
    "s",
    "ll",
    "re",
    " ",
    "the",
    "ing",
    "a",
    "!",
    "7",
    "É",
    "<|endoftext|>",
    "\n",
]
BOUNDARY_FRAGMENTS = [
    " ",
    "\r\n",
    "\x1f",
    "\x85",
    "\N{NO-BREAK SPACE}",
    "\N{COMBINING ACUTE ACCENT}",
    "Σ",
]


@cache
def counter(vocabulary: str) -> TokenCounter:
    return TokenCounter(resolve_tokenizer_path(vocabulary))


@pytest.mark.parametrize("size", range(12))
def test_prefix_scan_preserves_operand_order(size):
    letters = np.array(list("abcdefghijkl"[:size]), object)
    assert prefix_scan(letters, np.add).tolist() == list(itertools.accumulate(letters))


@pytest.mark.parametrize("seed", range(5))
def test_transducer_counts_match_sequential_bpe_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        if left + right not in tokens and len(left + right) < 8:
            merges.append((left, right))
            tokens.append(left + right)

    def reference_count(word: str) -> int:
        tokenized = "".join(f"[{letter}]" for letter in word)
        for left, right in merges:
            tokenized = tokenized.replace(f"[{left}][{right}]", f"[{left}{right}]")
        return tokenized.count("[")

    words = [
        "".join(word)
        for n in range(1, 12)
        for word in itertools.product("ab", repeat=n)
    ]
    symbols = np.frombuffer("".join(words).encode(), np.uint8).astype(np.uint16)
    offsets = lengths_to_offsets([len(word) for word in words])
    symbols[offsets[1:] - 1] += WORD_END
    start_states = np.full(len(words), START)
    _, counts = CountingTransducer(merges, None).run(
        symbols, start_states, offsets[:-1], offsets[1:]
    )
    assert counts.tolist() == [reference_count(word) for word in words]


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
@settings(database=None, deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    ),
    chunk_size=st.integers(1, 9),
)
def test_counts_and_ids_match_reference_tokenizer(vocabulary, texts, chunk_size):
    expected = [reference_token_ids(text, vocabulary) for text in texts]
    assert counter(vocabulary).count(texts, chunk_size).tolist() == list(
        map(len, expected)
    )
    ids, _ = encode_texts(resolve_tokenizer_path(vocabulary), pa.array(texts), end_id=2)
    assert ids.tolist() == [
        token for token_ids in expected for token in [*token_ids, 2]
    ]


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
@settings(database=None, deadline=None, max_examples=500)
@given(
    text=st.lists(
        st.text(max_size=3) | st.sampled_from([*FRAGMENTS, *BOUNDARY_FRAGMENTS])
    ).map("".join),
    size=st.integers(1, 9),
)
def test_segmentation_preserves_token_ids(vocabulary, text, size):
    segments = list(counter(vocabulary).splitter.segments(text, size))
    assert "".join(segments) == text
    ids = [
        token
        for segment in segments
        for token in reference_token_ids(segment, vocabulary)
    ]
    assert ids == reference_token_ids(text, vocabulary)


@pytest.mark.parametrize("vocabulary", [VOCABULARY, "byte_bpe_50k.json"])
def test_splits_at_word_boundaries_unless_a_token_can_span_one(vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    text = "one two  three\nfour"
    assert list(Pretokenizer(tokenizer).segments(text, 5)) == [
        "one two",
        "  three",
        "\nfour",
    ]
    tokenizer.add_special_tokens(["two  three"])
    assert list(Pretokenizer(tokenizer).segments(text, 5)) == [text]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="earlier"):
        CountingTransducer([("ab", "c"), ("a", "b")], None)


@pytest.mark.parametrize(
    "rows, segment_chars",
    [(EDGE_CASE_ROWS, 10**6), (EDGE_CASE_ROWS * 2, 30), ([], 30)],
    ids=["whole", "in segments", "empty"],
)
def test_counts_tokens_for_every_row(spark, rows, segment_chars):
    expected = [
        (n, len((text or "").encode()), len(reference_token_ids(text)))
        for n, text in rows
    ]
    docs_df = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path(VOCABULARY)
    assert_same_rows(
        count_tokens(docs_df, tokenizer_path, segment_chars=segment_chars), expected
    )
