"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Each partition is tokenized and packed locally, with a fixed number of open windows (bins). A
document goes into the window with the tightest fit. If it fits in none, the fullest is emitted and
a new one opened (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than
First", 2001). Only each partition's underfilled windows are shuffled, so that they can be merged.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import count, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, substring, transform, when

from ordermill.llm.frames import select_id_and_text
from ordermill.llm.tasks import Batches, map_batches, split_batches
from ordermill.llm.tokenizing import ID_TYPE, SLICE_BYTES, encode_texts
from ordermill.sources.workspace import materialize_by_kind

_SEGMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEGMENTS_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in _SEGMENT_FIELDS]))
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    f"pieces array<struct<{', '.join(f'{name}: long' for name in _SEGMENT_FIELDS)}>>"
)
# A window is underfilled if more than this fraction of its capacity is unused.
_UNDERFILL_THRESHOLD = 0.01
# Low bits of a sequence id used for the serial number. The high bits hold the partition id.
_SERIAL_BITS = 32
_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_MERGE = 1 << 23

_get_free_space = attrgetter("room")


class Piece(NamedTuple):
    """A contiguous segment of one document's token ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class Window:
    """A sequence being packed, where `room` is its remaining capacity in tokens."""

    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, segment: Piece) -> "Window":
        # Copy the ids: a view would keep the whole batch's ids in memory while the window is open.
        self.pieces.append(segment._replace(ids=segment.ids.copy()))
        self.room -= len(segment.ids)
        return self


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 4096,
    open_windows: int = 256,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most `length` tokens, emitting each token exactly once.

    Returns `sequence_id` (unique, not consecutive), `n_tokens`, `ids` and `pieces`. `ids` holds
    little-endian 32-bit integers, padded to `length` unless `n_tokens` is a power of two. Each
    entry in `pieces` identifies a document segment (`doc_id`, `start`, `length` and the document's
    total `doc_tokens`) and its `offset` in the sequence. A document is split only if it exceeds
    the sequence length, or when merging underfilled sequences.

    Every row is packed, including duplicates and rows with null ids. A null or empty text is
    encoded as just `end_id`. Empty input gives empty output, and other columns are ignored.
    """
    if length < 1 or open_windows < 1:
        raise ValueError(
            "the sequence length and the number of open windows must be positive"
        )

    def pack_partition(batches: Batches) -> Batches:
        windows = pack_best_fit(
            _tokenize_batches(batches, tokenizer, end_id), length, open_windows
        )
        return _serialize_windows(windows, 0, length, pad_id)

    packed_df = map_batches(
        select_id_and_text(documents), pack_partition, _SEQUENCE_SCHEMA
    )
    is_underfilled = length - col("n_tokens") > _UNDERFILL_THRESHOLD * length
    kind = when(is_underfilled, "leftover").otherwise("full")
    dfs_by_kind = materialize_by_kind(packed_df, kind, ["full", "leftover"])
    return dfs_by_kind["full"].unionByName(
        merge_sequences(dfs_by_kind["leftover"], length, pad_id)
    )


def merge_sequences(
    underfilled_df: DataFrame, length: int, pad_id: int = 0
) -> DataFrame:
    """Merge underfilled sequences into full ones of `length` tokens, in groups of bounded size.

    Row order after a shuffle is nondeterministic, so each partition is sorted. A task retried after
    executor loss must produce identical sequences, as downstream stages may have already read part
    of its output.
    """

    def merge_partition(batches: Batches) -> Batches:
        groups = _groups(
            _deserialize_windows(batches, length), _TOKENS_PER_MERGE // length
        )
        windows = (
            window for group in groups for window in merge_underfilled_windows(group)
        )
        return _serialize_windows(windows, 1, length, pad_id)

    rebalanced_df = underfilled_df.hint(
        "rebalance", "sequence_id"
    ).sortWithinPartitions("sequence_id")
    return map_batches(rebalanced_df, merge_partition, _SEQUENCE_SCHEMA)


def explode_segments(sequences_df: DataFrame) -> DataFrame:
    """Explode sequences into one row per segment, each with its slice of the sequence's `ids`."""
    bytes_per_id = ID_TYPE.itemsize
    ids = col("ids")

    def with_ids(segment):
        start_byte = segment["offset"] * bytes_per_id + 1
        num_bytes = segment["length"] * bytes_per_id
        return segment.withField(
            "ids", substring(ids, start_byte.cast("int"), num_bytes.cast("int"))
        )

    return sequences_df.select("sequence_id", inline(transform("pieces", with_ids)))


def pack_best_fit(
    documents: Iterable[Piece], length: int, open_windows: int
) -> Iterator[Window]:
    """Pack a stream of documents by best fit, keeping at most `open_windows` windows open."""
    windows: list[Window] = []
    for segment in documents:
        while len(segment.ids) > length:
            head, segment = segment.cut(length)
            yield Window(length).add(head)
        best_fit_index = bisect_left(windows, len(segment.ids), key=_get_free_space)
        window = (
            windows.pop(best_fit_index)
            if best_fit_index < len(windows)
            else Window(length)
        )
        if not window.add(segment).room:
            yield window
            continue
        if len(windows) == open_windows:
            yield windows.pop(0)
        insort(windows, window, key=_get_free_space)
    yield from windows


def merge_underfilled_windows(underfilled: Iterable[Window]) -> Iterator[Window]:
    """Move tokens from the emptiest windows to the fullest until at most one has free space."""
    windows = deque(sorted(underfilled, key=_get_free_space))
    while len(windows) > 1:
        fullest, emptiest = windows[0], windows[-1]
        moved, remainder = emptiest.pieces.pop().cut(fullest.room)
        fullest.add(moved)
        emptiest.room += len(moved.ids)
        if len(remainder.ids):
            emptiest.pieces.append(remainder)
        if not emptiest.pieces:
            windows.pop()
        if not fullest.room:
            yield windows.popleft()
    yield from windows


def _tokenize_batches(batches: Batches, tokenizer: str, end_id: int) -> Iterator[Piece]:
    for batch in split_batches(batches, "text", SLICE_BYTES):
        ids, offsets = encode_texts(tokenizer, batch["text"], end_id)
        bounds = offsets.tolist()
        for doc_id, start, stop in zip(batch["doc_id"].to_pylist(), bounds, bounds[1:]):
            yield Piece(doc_id, 0, stop - start, ids[start:stop])


def _deserialize_windows(batches: Batches, length: int) -> Iterator[Window]:
    for batch in batches:
        for id_buffer, segments in zip(batch["ids"], batch["pieces"]):
            ids = np.frombuffer(id_buffer.as_py(), ID_TYPE)
            window = Window(length)
            for segment in segments.as_py():
                token_ids = ids[
                    segment["offset"] : segment["offset"] + segment["length"]
                ]
                window.add(
                    Piece(
                        segment["doc_id"],
                        segment["start"],
                        segment["doc_tokens"],
                        token_ids,
                    )
                )
            yield window


def _serialize_windows(
    windows: Iterable[Window], phase: int, length: int, pad_id: int
) -> Batches:
    """Convert windows to Arrow batches, with even sequence ids in phase 0 and odd in phase 1."""
    sequence_ids = count((TaskContext.get().partitionId() << _SERIAL_BITS) + phase, 2)
    padding = np.full(length, pad_id, ID_TYPE)
    for group in _groups(windows, _TOKENS_PER_BATCH // length):
        sizes, id_buffers, layouts = [], [], []
        for window in group:
            layout, size = [], 0
            for segment in window.pieces:
                layout.append(
                    (
                        segment.doc_id,
                        segment.start,
                        len(segment.ids),
                        segment.doc_tokens,
                        size,
                    )
                )
                size += len(segment.ids)
            pad = padding[: 0 if size.bit_count() == 1 else window.room]
            id_buffers.append(
                b"".join([*(segment.ids for segment in window.pieces), pad])
            )
            sizes.append(size)
            layouts.append(layout)
        yield pa.record_batch(
            {
                "sequence_id": pa.array(islice(sequence_ids, len(group)), pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64()),
                "ids": pa.array(id_buffers, pa.binary()),
                "pieces": pa.array(layouts, _SEGMENTS_TYPE),
            }
        )


def _groups(windows: Iterable[Window], size: int) -> Iterator[list[Window]]:
    windows = iter(windows)
    while group := list(islice(windows, max(size, 2))):
        yield group
