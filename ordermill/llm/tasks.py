"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ordermill.sources.workspace import create_workspace

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 1024 * 1024

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to executors, unless it was submitted with `--py-files`."""
    sc = spark.sparkContext
    package = resources.files("ordermill")
    if sc in _shipped_contexts or isinstance(package, zipfile.Path):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package.rglob("*.py"):
            archive.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    zip_path = create_workspace(spark, "code") / "ordermill-tasks.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_path.absolute_uri())
    _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this library importable on executors first."""
    ship_library(df.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        _release_unused_memory()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    text: Column,
    func: Callable[[pa.Array], np.ndarray],
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply a vectorized `func` that returns one number per text. Nulls become empty strings."""
    ship_library(SparkSession.active())

    @arrow_udf(result_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice].fill_null(""))
            for row_slice in slice_by_bytes(texts, slice_bytes)
        ]
        _release_unused_memory()
        return pa.array(np.concatenate(results))

    return text_udf(text.cast("string"))


def _release_unused_memory() -> None:
    """Return unused memory to the OS, since reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def slice_by_bytes(values: pa.Array, target_bytes: int) -> list[slice]:
    """Return slices of a string or binary array that hold about `target_bytes` each.

    Values are never split, so a slice can exceed the target by up to the size of its last value.
    """
    lengths = pc.binary_length(values).fill_null(0).to_numpy()
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(lengths)[:-1] // target_bytes)) + 1
    )
    boundaries = [0, *split_points.tolist(), len(values)]
    return [
        slice(start, stop)
        for start, stop in zip(boundaries, boundaries[1:])
        if stop > start
    ]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Batches:
    """Split batches so that each holds about `target_bytes` of `column`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column], target_bytes)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array with no nulls."""
    _, offsets, data = (large_binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack `values` into a binary array, split at `offsets`.

    Spark transfers binary values much faster than numeric arrays.
    """
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sliding_integer_view(data: np.ndarray, width: int) -> np.ndarray:
    """Return a view whose element `i` is the `width`-byte little-endian integer at offset `i`."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def prefix_scan(values: np.ndarray, compose: Callable[..., np.ndarray]) -> np.ndarray:
    """Compute an inclusive prefix scan with the work-efficient Brent-Kung algorithm.

    `compose(left, right)` must be associative. It is called twice per level, on whole arrays.
    """
    if len(values) < 2:
        return values
    scanned = values.copy()
    scanned[1::2] = prefix_scan(compose(values[:-1:2], values[1::2]), compose)
    scanned[2::2] = compose(scanned[1:-1:2], values[2::2])
    return scanned
