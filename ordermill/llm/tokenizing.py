"""Encode text as token ids using a `tokenizers` vocabulary file.

The file must be available at the same path on every executor.
"""

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ordermill.llm.pretokens import Pretokenizer, encode_byte_level
from ordermill.llm.tasks import (
    MEGABYTE,
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    slice_by_bytes,
)

# The dtype of token ids stored in binary columns.
ID_TYPE = np.dtype("<u4")
# Bytes of text encoded per slice. Larger slices deduplicate more words but use more memory.
SLICE_BYTES = 3 * MEGABYTE

# Pretokenization makes many passes, so it runs on chunks that fit in the CPU cache.
_SPLIT_BYTES = MEGABYTE // 8
# Pretokenization uses tens of bytes per character, so longer texts are encoded in segments.
_SEGMENT_CHARS = MEGABYTE
# Memory limit for each worker's cache of token ids by word.
_REMEMBERED_BYTES = 32 * MEGABYTE


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, cached per worker."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_texts(
    path: str, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode `texts`, appending `end_id` to each, and return the token ids and per-text offsets.

    When doing so yields the same ids, each distinct word is tokenized only once, and very long
    texts are encoded a few segments at a time.
    """
    encoder = _get_encoder(path)
    if pc.any(pc.greater(pc.binary_length(texts), _SEGMENT_CHARS)).as_py():
        return encoder.encode_in_segments(texts, end_id)
    return encoder.encode(texts, end_id)


class _CachingEncoder:
    """A tokenizer that caches ids per word. On overflow, only the latest batch stays cached."""

    def __init__(self, path: str):
        self._tokenizer = load_tokenizer(path)
        self._splitter = Pretokenizer(self._tokenizer)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if self._splitter.is_vectorized and self._splitter.has_plain_specials:
            return self._word_by_word(texts, end_id)
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        ids_per_text = [
            np.array([*encoding.ids, end_id], ID_TYPE) for encoding in encodings
        ]
        return np.concatenate(ids_per_text), lengths_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    def encode_in_segments(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        segmented = pa.array(
            [[*self._splitter.segments(text.as_py(), _SEGMENT_CHARS)] for text in texts]
        )
        segments = segmented.values
        text_offsets = segmented.offsets.to_numpy()
        has_next = np.ones(len(segments), bool)
        has_next[text_offsets[1:] - 1] = False
        id_chunks, lengths = [], []
        for chunk in slice_by_bytes(segments, SLICE_BYTES):
            ids, offsets = self.encode(segments[chunk], end_id)
            id_chunks.append(np.delete(ids, offsets[1:][has_next[chunk]] - 1))
            lengths.append(np.diff(offsets) - has_next[chunk])
        return (
            np.concatenate(id_chunks),
            lengths_to_offsets(np.concatenate(lengths))[text_offsets],
        )

    def _word_by_word(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        words = []
        words_per_span = []
        spans_per_text = []
        terminator_ids = []
        for chunk in slice_by_bytes(texts, _SPLIT_BYTES):
            spans, special_tokens, text_offsets = self._splitter.around_specials(
                texts[chunk].to_pylist()
            )
            pretokens = self._splitter.words(spans)
            words.append(to_binary_array(pretokens.data, pretokens.word_offsets))
            words_per_span.append(np.diff(pretokens.text_offsets))
            spans_per_text.append(np.diff(text_offsets))
            terminator_ids += [
                self._tokenizer.token_to_id(s) if s else end_id for s in special_tokens
            ]
        dict_encoded = pa.concat_arrays(words).dictionary_encode()
        data, word_offsets = to_bytes_and_offsets(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        offsets = (
            word_offsets[lengths_to_offsets(np.concatenate(words_per_span))]
            // ID_TYPE.itemsize
        )
        text_offsets = lengths_to_offsets(np.concatenate(spans_per_text))
        return (
            np.insert(data.view(ID_TYPE), offsets[1:], terminator_ids),
            offsets[text_offsets] + text_offsets,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, tokenizing cache misses. `words` must be distinct."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_ids = self._merge(words.take(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = words, ids
        return ids

    def _merge(self, words: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(words)
        chars = encode_byte_level(data)
        word_offsets = offsets.tolist()
        tokenize = self._tokenizer.model.tokenize
        ids = array("I")
        id_offsets = [0]
        for start, stop in zip(word_offsets, word_offsets[1:]):
            ids.extend([token.id for token in tokenize(chars[start:stop])])
            id_offsets.append(len(ids))
        return to_binary_array(np.array(ids, ID_TYPE), np.array(id_offsets))


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)
