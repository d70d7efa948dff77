"""Exact token counting with a finite-state transducer, without materializing tokens.

Texts are encoded as `CountingTransducer` symbols and split into fixed-size chunks, regardless of
word boundaries. Each chunk defines a state map from its entry state to its exit state and emitted
token count. Chunks are processed in parallel and a prefix scan composes their maps, so one long
text is counted as fast as many short ones.

A word boundary always resets the transducer to its start state, so a map needs no entry per state.
It stores only its head (the symbols up to the first word boundary) and a single result for
everything after the head.

Maps are composed at two levels. Within a task, the prefix scan composes them. Very long texts are
first split at word boundaries into segments that are distributed across tasks. Each segment begins
and ends in the start state, so Spark combines them by summing their counts.
"""

import json
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, octet_length, when
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.llm.frames import select_id_and_text
from ordermill.llm.pretokens import Pretokenizer
from ordermill.llm.tasks import (
    MEGABYTE,
    Batches,
    map_batches,
    map_texts,
    prefix_scan,
    split_batches,
)
from ordermill.llm.tokenizing import load_tokenizer
from ordermill.llm.transducer import START, WORD_END, CountingTransducer
from ordermill.operators.sizes import get_shuffle_partitions
from ordermill.sources.workspace import materialize_by_kind

# If `settles` is false, the head covers the whole span and `exit` and `count` are not yet valid.
_STATE_MAP_DTYPE = np.dtype(
    [
        ("head_start", "i8"),
        ("head_stop", "i8"),
        ("settles", "?"),
        ("exit", "u4"),
        ("count", "i8"),
    ]
)
# Each row holds either `n_tokens` for a whole text or one `segment` that is still to be counted.
_PARTIAL_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(["row", "doc_id", "n_bytes", "n_tokens"], pa.int64())
    | {"segment": pa.string()}
)


def count_tokens(
    documents: DataFrame,
    tokenizer: str,
    chunk_size: int = 128,
    segment_chars: int = MEGABYTE // 2,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each document.

    `tokenizer` is the path to a byte-level BPE file from the `tokenizers` library. Counts match
    that library: no tokens are added, and a special token appearing in the text counts as one.
    Texts are counted in their input partition. Only those longer than `segment_chars` characters
    are shuffled, in segments of about that size, which does not affect the counts.

    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty text has 0 bytes and 0 tokens. Other columns are ignored.
    """
    if chunk_size < 1 or segment_chars < 1:
        raise ValueError("the sizes of chunks and segments must be positive")
    texts = select_id_and_text(documents).withColumns(
        {
            "row": monotonically_increasing_id(),
            "n_bytes": octet_length("text").cast("long"),
        }
    )
    count_or_split = partial(
        _count_or_split, path=tokenizer, chunk_size=chunk_size, longest=segment_chars
    )
    partial_counts = map_batches(
        texts, count_or_split, from_arrow_schema(_PARTIAL_COUNT_SCHEMA)
    )
    kind = when(col("segment").isNull(), "counted").otherwise("cut")
    dfs_by_kind = materialize_by_kind(partial_counts, kind, ["counted", "cut"])

    count_segment_tokens = partial(_count, path=tokenizer, chunk_size=chunk_size)
    long_text_counts = (
        dfs_by_kind["cut"]
        .repartition(get_shuffle_partitions(texts))
        .withColumn(
            "n_tokens",
            map_texts(col("segment"), count_segment_tokens, "long", MEGABYTE),
        )
        .groupBy("row", "doc_id", "n_bytes")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    return (
        dfs_by_kind["counted"].drop("segment").unionByName(long_text_counts).drop("row")
    )


class TokenCounter:
    """Counts tokens with a transducer compiled from a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _require_byte_level_bpe(config)
        model = config["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._transducer = CountingTransducer(merges, model.get("end_of_word_suffix"))
        self.splitter = Pretokenizer(load_tokenizer(path))
        if not self.splitter.has_plain_specials:
            raise ValueError(
                "special tokens must match as they are spelled, and nothing beside"
            )

    def count(self, texts: list[str], chunk_size: int) -> np.ndarray:
        """Return the number of tokens in each text."""
        fragments, _, first_fragment_indices = self.splitter.around_specials(texts)
        data, word_offsets, fragment_offsets = self.splitter.words(fragments)
        symbols = data.astype(np.uint16)
        symbols[word_offsets[1:] - 1] += WORD_END
        cumulative_counts = self._tokens_before(
            symbols, word_offsets[fragment_offsets[first_fragment_indices]], chunk_size
        )
        return np.diff(cumulative_counts) + np.diff(first_fragment_indices) - 1

    def _tokens_before(
        self, symbols: np.ndarray, offsets: np.ndarray, chunk_size: int
    ) -> np.ndarray:
        """Return the cumulative token count at each of `offsets`, which must be word boundaries."""
        self._transducer.trim()
        boundaries = np.union1d(offsets, np.arange(0, len(symbols), chunk_size))
        starts, stops = boundaries[:-1], boundaries[1:]
        word_stops = np.append(np.flatnonzero(symbols >= WORD_END), len(symbols)) + 1
        first_word_stops = word_stops[np.searchsorted(word_stops, starts, "right")]

        state_maps = np.zeros(len(boundaries), _STATE_MAP_DTYPE)
        state_maps[0] = (0, 0, True, START, 0)
        chunks = state_maps[1:]
        chunks["head_start"], chunks["head_stop"] = starts, np.minimum(
            first_word_stops, stops
        )
        chunks["settles"] = first_word_stops <= stops
        chunks["exit"], chunks["count"] = self._transducer.run(
            symbols, np.full(len(starts), START), chunks["head_stop"], stops
        )
        scanned = prefix_scan(state_maps, partial(self._compose, symbols))
        return scanned["count"][np.searchsorted(boundaries, offsets)]

    def _compose(
        self, symbols: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Compose state maps element-wise, applying `left` and then `right`."""
        composed = right.copy()
        has_exit_state = left["settles"]
        composed["head_start"] = left["head_start"]
        left = left[has_exit_state]
        right = right[has_exit_state]
        state, head_counts = self._transducer.run(
            symbols, left["exit"], right["head_start"], right["head_stop"]
        )
        left["exit"] = np.where(right["settles"], right["exit"], state)
        left["count"] += head_counts + right["count"]
        composed[has_exit_state] = left
        return composed


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if (
        model.get("type") != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(model.get(option) for option in unsupported_options)
    ):
        raise ValueError("only plain byte-level BPE can be compiled for counting")


_get_token_counter = lru_cache(maxsize=1)(TokenCounter)


def _count(texts: pa.Array, path: str, chunk_size: int) -> np.ndarray:
    return _get_token_counter(path).count(texts.to_pylist(), chunk_size)


def _count_or_split(
    batches: Batches, path: str, chunk_size: int, longest: int
) -> Batches:
    for batch in split_batches(batches, "text", MEGABYTE):
        is_long = pc.greater(pc.utf8_length(batch["text"]), longest)
        if short_rows := batch.filter(pc.invert(is_long)):
            passthrough_columns = [
                short_rows[name] for name in ("row", "doc_id", "n_bytes")
            ]
            counts = _count(short_rows["text"], path, chunk_size)
            yield pa.record_batch(
                [*passthrough_columns, counts, [None] * len(short_rows)],
                schema=_PARTIAL_COUNT_SCHEMA,
            )
        for row in batch.filter(is_long).to_pylist():
            for segment in _get_token_counter(path).splitter.segments(
                row["text"], longest
            ):
                yield pa.RecordBatch.from_pylist(
                    [row | {"segment": segment}], _PARTIAL_COUNT_SCHEMA
                )
