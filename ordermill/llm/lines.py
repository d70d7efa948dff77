"""Language-independent feature extraction for lines of text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.tasks import (
    MEGABYTE,
    to_bytes_and_offsets,
    lengths_to_offsets,
    slice_by_bytes,
)
from ordermill.llm.words import sorted_distinct, hash_words

# Byte classes. Unlisted bytes count as symbols, and the last class holds UTF-8 continuation bytes.
_CHAR_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
    b"!?",
    bytes(range(0xC0, 0x100)),
    bytes(range(0x80, 0xC0)),
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_CHAR_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)
# Saturation points of the ramp features, which let the model weight value ranges separately.
_RAMPS = np.array([0.05, 0.15, 0.3, 0.5, 0.75, 1.0], np.float32)
_NUM_FLAGS = 5
_LONG_LINE_THRESHOLD = 4096

NUM_METRICS = len(_CHAR_CLASSES) + 2 + _NUM_FLAGS


class LineMetrics(NamedTuple):
    """Metrics for the non-blank lines of a batch of texts, stored in flat arrays."""

    # Start offset of each text's lines, followed by the total line count.
    offsets: np.ndarray
    # Zero-based line number within the original text, counting blank lines.
    numbers: np.ndarray
    characters: np.ndarray
    measures: np.ndarray


def compute_line_metrics(texts: pa.Array) -> LineMetrics:
    """Split `texts` on newlines and compute `NUM_METRICS` values in [0, 1] per non-blank line."""
    split = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(split.values)
    nonblank_indices = np.flatnonzero(pc.binary_length(trimmed).to_numpy())
    lines = trimmed.take(nonblank_indices)
    text_indices = split.value_parent_indices().to_numpy()[nonblank_indices]
    line_counts = np.bincount(text_indices, minlength=len(texts))

    # Both metrics use many bytes of memory per character, so process the lines in chunks.
    chunks = [
        lines[chunk_slice] for chunk_slice in slice_by_bytes(lines, MEGABYTE)
    ] or [lines]
    class_counts = np.concatenate([_count_char_classes(chunk) for chunk in chunks])
    repetition_ratios = np.concatenate(
        [_repeated_word_ratio(chunk) for chunk in chunks]
    )

    char_counts = np.maximum(class_counts.sum(axis=1), 1)
    data, offsets = to_bytes_and_offsets(lines)
    first_byte = data[offsets[:-1]]
    last_byte = data[offsets[1:] - 1]
    metrics = np.column_stack(
        [
            class_counts / char_counts[:, None],
            np.minimum(np.log(char_counts) / np.log(_LONG_LINE_THRESHOLD), 1),
            repetition_ratios,
            np.ones(len(lines)),
            (first_byte >= ord("a")) & (first_byte <= ord("z")),
            np.isin(last_byte, list(b".?\"'")),
            _is_duplicate_line(lines, text_indices),
            line_counts[text_indices] == 1,
        ]
    )
    line_numbers = nonblank_indices - split.offsets.to_numpy()[text_indices]
    return LineMetrics(
        lengths_to_offsets(line_counts),
        line_numbers,
        char_counts,
        metrics.astype(np.float32),
    )


def build_line_features(metrics: np.ndarray) -> np.ndarray:
    """Build model features by applying each ramp to the continuous metrics and appending flags."""
    continuous = metrics[:, :-_NUM_FLAGS]
    flags = metrics[:, -_NUM_FLAGS:]
    return np.hstack(
        [*(np.minimum(continuous / cutoff, 1) for cutoff in _RAMPS), flags]
    ) - np.float32(0.5)


def _count_char_classes(lines: pa.Array) -> np.ndarray:
    data, offsets = to_bytes_and_offsets(lines)
    num_classes = len(_CHAR_CLASSES) + 1
    bins = np.repeat(np.arange(len(lines)) * num_classes, np.diff(offsets))
    bins += _BYTE_TO_CLASS.take(data)
    return np.bincount(bins, minlength=len(lines) * num_classes).reshape(
        -1, num_classes
    )[:, :-1]


def _repeated_word_ratio(lines: pa.Array) -> np.ndarray:
    hashes, offsets = hash_words(lines)
    word_counts = np.diff(offsets)
    line_indices = np.repeat(np.arange(len(lines), dtype=np.uint64), word_counts)
    distinct_word_lines = sorted_distinct(line_indices << 32 | hashes >> 32) >> 32
    return (
        1
        - np.bincount(distinct_word_lines.view(np.int64), minlength=len(lines))
        / word_counts
    )


def _is_duplicate_line(lines: pa.Array, text_indices: np.ndarray) -> np.ndarray:
    content_ids = lines.dictionary_encode().indices.to_numpy()
    keys = text_indices.astype(np.int64) << 32 | content_ids
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
