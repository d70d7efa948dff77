"""Lookup joins and distinct counts that shuffle rows as compressed blocks.

In a row-based shuffle, ids and names take several times their Parquet size. Here both sides are
partitioned into groups of bounded size, each task serializes its rows for a group as one Parquet
block, and each group is joined with Arrow. This prevents column pruning and predicate pushdown, so
use it only for joins whose full result is stored.
"""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ordermill.operators.frames import union_by_name
from ordermill.sources.tables import to_ddl_schema

# Pickle this module's functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_GROUP_ROWS = 256 * 1024
# Smaller batches do not justify the Python worker overhead; larger ones have too few rows per block.
_BATCH_ROWS = range(100_000, 1024 * _GROUP_ROWS)
# Approximate amount of uncompressed data held at a time, regardless of task or group size.
_CHUNK_BYTES = 32 * 1024 * 1024
_OUTPUT_BATCH_ROWS = 10_000
# Blocks shrink as a batch gets more groups, and the fast zstd levels compress small blocks poorly.
_BLOCK_WRITE_OPTIONS = {
    "compression": "zstd",
    "compression_level": 6,
    "use_dictionary": False,
    "write_statistics": False,
}


class BlockPartitioner:
    """Partitions the rows of `dfs` into groups of bounded size, separately for each `batch`.

    Batch sizes are computed lazily and do not affect results.
    """

    def __init__(self, dfs: Iterable[DataFrame], batch: str):
        self._frames = list(dfs)
        self._batch = batch

    def pay_off(self) -> bool:
        """Return whether the largest batch is in the range where blocks outperform a plain shuffle."""
        return max(self._sizes.values(), default=0) in _BATCH_ROWS

    def count_distinct(
        self, rows: DataFrame, keys: Sequence[str], column: str, output_col: str
    ) -> DataFrame:
        """Count the distinct non-null strings in `column` per `keys`, omitting keys with none.

        The keys must be strings and include the batch column. Duplicates hash to the same group, so
        the partial counts sum exactly, and no task holds more than one chunk or group of values.
        """
        values = rows.select(*keys, column).dropna(subset=column)
        output_types = dict(values.drop(column).dtypes) | {output_col: "bigint"}

        def count_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = _iter_chunks(_deserialize_blocks(pa.Table.from_batches(batches)))
            seen = _deduplicate(next(chunks))
            for chunk in chunks:
                seen = _deduplicate(pa.concat_tables([seen, chunk]))
            counts = seen.group_by(list(keys), use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.select([*keys, "count_all"]).rename_columns(
                list(output_types)
            ).to_batches()

        unsalted_df = values.withColumn("_copy", lit(0))
        blocks = self._in_blocks(unsalted_df, values.columns, distinct=True)
        counts = blocks.groupBy("_group").applyInArrow(
            count_group, to_ddl_schema(output_types)
        )
        return counts.groupBy(*keys).agg(F.sum(output_col).alias(output_col))

    @cached_property
    def _sizes(self) -> dict[str, int]:
        """Maximum row count per batch across the input DataFrames."""
        counts = union_by_name(df.groupBy(self._batch).count() for df in self._frames)
        return dict(counts.groupBy(self._batch).max("count").collect())

    def _groups(self) -> Column:
        """Return the group count for a row's batch. Powers of two keep the expression short."""
        batches_by_group_count = defaultdict(list)
        for batch, size in self._sizes.items():
            batches_by_group_count[
                1 << ((size - 1) // _GROUP_ROWS).bit_length()
            ].append(batch)
        cases = (
            when(col(self._batch).isin(batch_ids), n)
            for n, batch_ids in batches_by_group_count.items()
        )
        return coalesce(*cases, lit(1))

    def _in_blocks(
        self, rows: DataFrame, on: Sequence[str], distinct: bool = False
    ) -> DataFrame:
        # Replicas of a key go to consecutive groups, so no group gets the same lookup row twice.
        bucket = pmod(F.hash(*on).cast("bigint") + col("_copy"), self._groups())
        grouped_df = rows.withColumn("_group", xxhash64(self._batch, bucket)).drop(
            "_copy"
        )
        serialize = partial(_serialize_blocks, distinct=distinct)
        return grouped_df.mapInArrow(serialize, "_group bigint, block binary")


class BlockJoiner(BlockPartitioner):
    """Joins `dfs` on string keys that include `batch`.

    Each output chunk is sorted by the `order` columns present in the result.
    """

    def __init__(self, dfs: Iterable[DataFrame], batch: str, order: Sequence[str] = ()):
        super().__init__(dfs, batch)
        self._order = order

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: Sequence[str],
        how: str,
        num_salts: Column,
        source_partition: Column,
        numbered_as: str | None = None,
    ) -> DataFrame:
        """Inner or left join, salting each key by `source_partition` into up to `num_salts` groups."""
        on, join_type = list(on), {"inner": "inner", "left": "left outer"}[how]
        num_replicas = least(num_salts, self._groups())
        salted_df = rows.withColumn("_copy", source_partition % num_replicas)
        replicated_lookup = lookup.dropna(subset=on).withColumn(
            "_copy", explode(sequence(lit(0), num_replicas - 1))
        )
        blocks = union_by_name(
            self._in_blocks(side, on).withColumn(
                "is_lookup", lit(side is replicated_lookup)
            )
            for side in (salted_df, replicated_lookup)
        )
        output_types = dict(rows.dtypes + lookup.dtypes) | (
            {numbered_as: "int"} if numbered_as else {}
        )
        sort_columns = [name for name in self._order if name in output_types]
        empty_lookup = lookup.limit(0).toArrow()

        def join_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            group = pa.Table.from_batches(batches)
            is_lookup = pc.field("is_lookup")
            lookup_table = pa.concat_tables(
                list(_deserialize_blocks(group.filter(is_lookup))) or [empty_lookup]
            )
            if numbered_as:
                lookup_table = _with_row_number(lookup_table, on, numbered_as)
            for chunk in _iter_chunks(_deserialize_blocks(group.filter(~is_lookup))):
                joined = chunk.join(
                    lookup_table, on, join_type=join_type, use_threads=False
                )
                joined = _sort_table(joined.select(list(output_types)), sort_columns)
                yield from joined.to_batches(_OUTPUT_BATCH_ROWS)

        return blocks.groupBy("_group").applyInArrow(
            join_group, to_ddl_schema(output_types)
        )


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], distinct: bool
) -> Iterator[pa.RecordBatch]:
    chunks = _iter_chunks(map(pa.table, batches))
    for chunk in map(_deduplicate, chunks) if distinct else chunks:
        group_ids, rows = (
            chunk["_group"].to_numpy(),
            chunk.drop_columns("_group").combine_chunks(),
        )
        sort_indices = np.argsort(group_ids, kind="stable")
        unique_ids, offsets = np.unique(group_ids[sort_indices], return_index=True)
        blocks = [
            _block(rows.take(indices))
            for indices in np.split(sort_indices, offsets[1:])
        ]
        yield pa.record_batch({"_group": unique_ids, "block": blocks})


def _block(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    string_columns = [
        field.name for field in rows.schema if pa.types.is_string(field.type)
    ]
    encodings = dict.fromkeys(string_columns, "DELTA_LENGTH_BYTE_ARRAY")
    pq.write_table(rows, sink, column_encoding=encodings, **_BLOCK_WRITE_OPTIONS)
    return sink.getvalue().to_pybytes()


def _deserialize_blocks(blocks: pa.Table) -> Iterator[pa.Table]:
    return (
        pq.ParquetFile(block.as_buffer()).read(use_threads=False)
        for block in blocks["block"]
    )


def _iter_chunks(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for table in filter(len, tables):
        buffer.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def _deduplicate(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


def _sort_table(rows: pa.Table, order: Sequence[str]) -> pa.Table:
    return rows.sort_by([(name, "ascending") for name in order]) if order else rows


def _with_row_number(lookup: pa.Table, key: Sequence[str], column: str) -> pa.Table:
    lookup, row_index = _sort_table(lookup, key), np.arange(len(lookup), dtype=np.int32)
    is_first = row_index == 0
    for name in key:
        is_first[1:] |= pc.not_equal(lookup[name][1:], lookup[name][:-1]).to_numpy()
    return lookup.append_column(
        column, [row_index - np.maximum.accumulate(row_index * is_first) + 1]
    )
