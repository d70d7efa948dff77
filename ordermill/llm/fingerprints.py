"""Document fingerprinting with closed syncmers, using only Spark SQL functions.

A k-mer is a sequence of `k` consecutive tokens. It is a closed syncmer if its minimum-hash s-mer
(`s` consecutive tokens) is the first or last one (Edgar, "Syncmers Are More Sensitive than
Minimizers for Selecting Conserved k-mers in Biological Sequences", 2021). Selection depends only on
the k-mer, so a passage yields the same anchors regardless of its position. About 2 in k - s + 1
k-mers are selected, and every passage of 2k - s - 1 tokens contains at least one.

Word tokens are too coarse for short texts and for very long words such as encoded files. These also
get character-level syncmers, with at least one in every passage of 15 characters.

All computation is row-local, so no text is exploded or shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    char_length,
    coalesce,
    col,
    concat,
    flatten,
    left,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordermill.llm.frames import select_id_and_text

# Thai, Lao, Chinese and Japanese scripts, which do not separate words with spaces.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u2E80-\u9FFF"
# Tokenization patterns. Word tokenization treats each character of the scripts above as a word.
# Character tokenization detects shorter passages at about six times the cost.
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]++|\S"
CHARACTER_PATTERN = r"(?s)."

_ANCHOR_BITS = 48
# Words with at least this many characters get character-level syncmers regardless of text length.
_LONG_WORD_THRESHOLD = 64
# Long words are split into chunks of this many characters to bound intermediate array sizes.
_CHUNK_SIZE = 1024


@dataclass(frozen=True)
class SyncmerConfig:
    """Anchor selection settings. Fingerprints are comparable only if their settings match."""

    k: int = 8
    s: int = 2
    unit: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError(
                "the inner runs must be shorter than the k-mers, and not empty"
            )

    def anchors(self, text: Column) -> Column:
        """Return the syncmers of `text` in order, each with its `hash` and token `position`.

        A text too short to have a syncmer falls back to the hash of all its tokens. Character-level
        syncmers are appended, each at the position of the word it starts in. Null counts as empty.
        """
        return _evaluate_once(self._units(coalesce(text, lit(""))), self._of_units)

    def _units(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.unit), 0)

    def _of_units(self, tokens: Column) -> Column:
        syncmers = self._closed(tokens)
        fallback = array(_build_anchor(xxhash64(tokens), lit(0)))
        anchors = _evaluate_once(
            syncmers,
            lambda selected: when(size(selected) > 0, selected).otherwise(fallback),
        )
        return (
            anchors
            if self.unit == CHARACTER_PATTERN
            else concat(anchors, self._within_words(tokens))
        )

    def _closed(self, tokens: Column) -> Column:
        smer_hashes = transform(
            sequence(lit(0), size(tokens) - self.s),
            lambda start: xxhash64(
                *(_element_at_offset(tokens, start, offset) for offset in range(self.s))
            ),
        )
        syncmers = _evaluate_once(smer_hashes, self._of_inner_hashes)
        return when(size(tokens) >= self.k, syncmers).otherwise(array())

    def _within_words(self, words: Column) -> Column:
        """Return character-level syncmers that start in a long word or anywhere in a short text.

        All are retained until each half of the text is guaranteed to contain a word-level syncmer.
        From there to twice that length they are progressively downsampled by hash, so adding one
        word never causes a sharp drop in similarity.
        """
        char_config = SyncmerConfig(10, 4, CHARACTER_PATTERN)
        chunk_pattern = (
            rf"(?s)(?=(.{{1,{_CHUNK_SIZE + char_config.k - 1}}}+)).{{1,{_CHUNK_SIZE}}}+"
        )
        sample_rate = 2 - size(words) / (2 * (2 * self.k - self.s - 1))

        def is_long_word(position: Column) -> Column:
            return char_length(words[position]) >= _LONG_WORD_THRESHOLD

        def extract_hashes(chunk: Column) -> Column:
            return _evaluate_once(char_config._units(chunk), char_config._closed)[
                "hash"
            ]

        def build_char_anchors(position: Column) -> Column:
            context = array_join(F.slice(words, position + 1, char_config.k), " ")
            span = left(context, char_length(words[position]) + char_config.k)
            chunks = regexp_extract_all(span, lit(chunk_pattern), 1)
            hashes = flatten(transform(chunks, extract_hashes))
            hash_cutoff = (
                when(is_long_word(position), 1.0).otherwise(sample_rate)
                * 2**_ANCHOR_BITS
            )
            sampled = _evaluate_once(
                hash_cutoff, lambda cutoff: F.filter(hashes, lambda h: h < cutoff)
            )
            return transform(
                sampled, lambda h: struct(h.alias("hash"), position.alias("position"))
            )

        positions = transform(words, lambda _, position: position)
        selected = when(sample_rate > 0, positions).otherwise(
            F.filter(positions, is_long_word)
        )
        return flatten(transform(selected, build_char_anchors))

    def _of_inner_hashes(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s

        def is_closed(start: Column) -> Column:
            # Most candidates fail within two comparisons, which short-circuits the rest.
            def is_minimum(boundary: int) -> Column:
                others = (
                    _element_at_offset(smer_hashes, start, offset)
                    for offset in range(last_offset + 1)
                    if offset != boundary
                )
                return reduce(
                    and_,
                    (
                        _element_at_offset(smer_hashes, start, boundary) <= other
                        for other in others
                    ),
                )

            return is_minimum(0) | is_minimum(last_offset)

        def build_kmer_anchor(start: Column) -> Column:
            covering_hashes = (
                _element_at_offset(smer_hashes, start, offset)
                for offset in [*range(0, last_offset, self.s), last_offset]
            )
            return _build_anchor(xxhash64(*covering_hashes), start)

        starts = sequence(lit(0), size(smer_hashes) - last_offset - 1)
        return transform(F.filter(starts, is_closed), build_kmer_anchor)


def fingerprint_documents(
    documents: DataFrame, syncmers: SyncmerConfig = SyncmerConfig()
) -> DataFrame:
    """Return `doc_id` and the `with_fingerprints` columns for each document's full text.

    Emits one row per input row, including duplicates and null ids. Other columns are ignored.
    """
    return with_fingerprints(
        select_id_and_text(documents), "text", syncmers=syncmers
    ).drop("text")


def with_fingerprints(
    df: DataFrame,
    text_col: str,
    prefix: str = "",
    syncmers: SyncmerConfig = SyncmerConfig(),
) -> DataFrame:
    """Add or replace three fingerprint columns for `text_col`, each named with `prefix`.

    `anchors` is the input to `matching_positions`, and `marks` is the input to `likeness`.
    `fingerprint` serializes the anchors as space-separated `position:hash` pairs. Identical texts
    have identical fingerprints, and null text is treated as empty.
    """
    anchors = col(f"{prefix}anchors")
    serialized = transform(
        anchors, lambda a: concat(a["position"], lit(":"), F.hex(a["hash"]))
    )
    return df.withColumn(
        f"{prefix}anchors", syncmers.anchors(col(text_col))
    ).withColumns(
        {
            f"{prefix}fingerprint": array_join(serialized, " "),
            f"{prefix}marks": _build_similarity_features(anchors),
        }
    )


def likeness(features: Column, other_features: Column) -> Column:
    """Return the Jaccard similarity of two texts' feature sets (their `marks` columns).

    The result is 1 for identical texts and 0 if no anchor is shared. Features are the anchors plus
    each pair of consecutive anchors with the distance between them, so shared passages score higher
    when their relative positions also match.
    """
    total_size = size(features) + size(other_features)
    return _evaluate_once(
        size(array_intersect(features, other_features)),
        lambda overlap: overlap / (total_size - overlap),
    )


def matching_positions(anchors: Column, other_anchors: Column) -> Column:
    """Return the sorted (`position`, `other_position`) pairs of the anchors shared by two texts.

    For a repeated anchor, its last occurrence in the first text is paired with its first occurrence
    in the other. Within a shared passage, the offset between the two positions is constant.
    """

    def tag_anchors(side: int, side_anchors: Column) -> Column:
        return transform(
            side_anchors, lambda a: array(a["hash"], lit(side), a["position"])
        )

    def find_matches(merged: Column) -> Column:
        def match_adjacent(current: Column, following: Column) -> Column:
            is_match = (current[0] == following[0]) & (current[1] < following[1])
            positions = struct(
                current[2].alias("position"), following[2].alias("other_position")
            )
            return when(is_match, positions)

        return zip_with(merged, F.slice(merged, 2, size(merged)), match_adjacent)

    sorted_anchors = sort_array(
        concat(tag_anchors(0, anchors), tag_anchors(1, other_anchors))
    )
    return sort_array(array_compact(_evaluate_once(sorted_anchors, find_matches)))


def _build_similarity_features(anchors: Column) -> Column:
    def hash_anchor_pair(anchor: Column, prev_index: Column) -> Column:
        prev = anchors[prev_index]
        return xxhash64(
            prev["hash"], anchor["hash"], anchor["position"] - prev["position"]
        )

    pair_hashes = transform(F.slice(anchors, 2, size(anchors)), hash_anchor_pair)
    return array_union(anchors["hash"], pair_hashes)


def _build_anchor(full_hash: Column, position: Column) -> Column:
    truncated_hash = shiftrightunsigned(full_hash, 64 - _ANCHOR_BITS)
    return struct(truncated_hash.alias("hash"), position.alias("position"))


def _element_at_offset(values: Column, start: Column, offset: int) -> Column:
    return values[start + offset if offset else start]


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once rather than per element inside a lambda."""
    return transform(array(value), lambda x: func(x))[0]
