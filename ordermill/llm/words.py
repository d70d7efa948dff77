"""Vectorized 64-bit word hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordermill.llm.tasks import to_bytes_and_offsets, sliding_integer_view

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_BYTES = 32


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each ASCII-lowercased word in `texts` and return the hashes and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    data, offsets = to_bytes_and_offsets(word_lists.values)
    lengths = np.diff(offsets)
    # Skip the empty words produced by leading or trailing whitespace.
    word_indices = np.flatnonzero(lengths)
    hashes = _hash_byte_ranges(data, offsets[word_indices], lengths[word_indices])
    return hashes, np.searchsorted(word_indices, word_lists.offsets.to_numpy())


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash words in vectorized 8-byte blocks. The rare long words are hashed individually."""
    uint64_view = sliding_integer_view(data, 8)
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = _mix_bits(first_block ^ lengths.astype(np.uint64) * GOLDEN_GAMMA)
    for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
        active = np.flatnonzero(lengths > offset)
        block = (
            uint64_view[starts[active] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[active] - offset, 8)]
        )
        hashes[active] = _mix_bits(hashes[active] ^ block)
    for i in np.flatnonzero(lengths > _MAX_VECTORIZED_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> 30
    values *= _MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= _MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate `values`. Matches `np.unique`, but is several times faster on hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
