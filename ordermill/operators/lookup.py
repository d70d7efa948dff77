"""Skew-tolerant joins between a large DataFrame and a lookup table.

A catch-all customer or a placeholder product can account for a third of all order lines, and a
plain shuffle join sends those to one task. Adaptive query execution does not split that task if the
lookup ends in an aggregation, as most do here, so hot keys are detected and salted explicitly.
"""

import math
from collections.abc import Sequence
from threading import Lock

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ordermill.operators.blocks import BlockJoiner
from ordermill.operators.sizes import (
    fits_broadcast,
    fits_hash_join,
    estimate_input_bytes,
    get_shuffle_partitions,
)
from ordermill.sources.workspace import materialize

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# Approximate amount of input sampled to detect hot keys.
_SAMPLE_BYTES = 4 * 1024 * 1024
_MIN_SAMPLE_FRACTION = 1e-4
# A key outside the top 1000 accounts for under 0.1% of the rows and is not salted.
_MAX_SALTED_KEYS = 1000
# Lower counts may be sampling noise.
_MIN_SAMPLE_OCCURRENCES = 5
_SOURCE_PARTITION_COLUMN = "_origin"

# Maps a salt count to the `xxhash64` hashes of the hot key values that use it.
Salts = dict[int, list[int]]


class HotKeys:
    """Detects key values in `df` that would each fill a quarter of an average shuffle partition.

    Detection runs lazily, in a single pass for all `keys`. Each value gets salts in proportion to
    its frequency, so total replication grows only with the number of partitions.
    """

    def __init__(self, df: DataFrame, *keys: Sequence[str]):
        self._rows = df
        self._keys = [tuple(key) for key in keys]
        self._salts: dict[tuple[str, ...], Salts] | None = None
        self._lock = Lock()

    def salts(self, key: Sequence[str]) -> Salts:
        with self._lock:
            if self._salts is None:
                self._salts = self._find()
        return self._salts[tuple(key)]

    def _find(self) -> dict[tuple[str, ...], Salts]:
        fraction = _SAMPLE_BYTES / max(estimate_input_bytes(self._rows), _SAMPLE_BYTES)
        sample = self._rows.sample(max(fraction, _MIN_SAMPLE_FRACTION), seed=0)
        sketches = (
            call_function("approx_top_k", xxhash64(*key), lit(_MAX_SALTED_KEYS))
            for key in self._keys
        )
        sample_count, *top_values = sample.agg(F.count("*"), *sketches).first()
        skew_threshold = sample_count / (4 * get_shuffle_partitions(self._rows))
        salts_by_key: dict[tuple[str, ...], Salts] = {key: {} for key in self._keys}
        for key, value_counts in zip(self._keys, top_values):
            for key_hash, count in value_counts or []:
                if count >= max(skew_threshold, _MIN_SAMPLE_OCCURRENCES):
                    # Round to powers of four to keep the salt count expression short.
                    num_salts = 4 ** (
                        1 + math.ceil(math.log(count / skew_threshold, 4))
                    )
                    salts_by_key[key].setdefault(num_salts, []).append(key_hash)
        return salts_by_key


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    sized_like: DataFrame | None = None,
    numbered_as: str | None = None,
    blocks: BlockJoiner | None = None,
) -> DataFrame:
    """Compute `df.join(lookup, on, how)` without sending all rows of a hot key to one task.

    The lookup is broadcast if its sources, or those of `sized_like`, are within the session's
    broadcast threshold; a lookup larger than its sources must be materialized first. Above the
    threshold the join is salted, which eagerly runs a job unless `hot` has cached the hot keys.
    If set, `numbered_as` names a column that numbers each row's matches from 1, with no extra
    shuffle. With `blocks`, an inner or left join shuffles compressed blocks when that is cheaper.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup join must be one of {_JOIN_TYPES}, not {how!r}")
    size_reference = lookup if sized_like is None else sized_like
    if fits_broadcast(size_reference):
        return df.join(
            broadcast(_with_row_number(lookup, on, numbered_as)), list(on), how
        )
    if any(df.schema[key].dataType != lookup.schema[key].dataType for key in on):
        raise TypeError(f"the keys {list(on)} must have the same types on both sides")
    salts = (hot or HotKeys(df, on)).salts(on)
    if blocks and blocks.pay_off():
        return blocks.join(
            df,
            lookup,
            on,
            how,
            _replication_factor(on, salts),
            _origin(df),
            numbered_as,
        )
    salted_df, replicated_lookup = _salt_hot_keys(df, lookup, on, salts)
    right_keys = [f"_lookup_{name}" for name in on]
    replicated_lookup = replicated_lookup.withColumnsRenamed(dict(zip(on, right_keys)))
    replicated_lookup = _with_row_number(
        replicated_lookup, ["_salt", *right_keys], numbered_as
    )
    if fits_hash_join(size_reference):
        replicated_lookup = replicated_lookup.hint("shuffle_hash")
    left_keys = [_salt(on), *map(col, on)]
    join_conditions = [
        left == col(right) for left, right in zip(left_keys, ["_salt", *right_keys])
    ]
    return salted_df.join(replicated_lookup, join_conditions, how).drop(
        "_copy", "_salt", *right_keys
    )


def with_source_partition(df: DataFrame, *lookups: DataFrame) -> DataFrame:
    """Record each row's partition ID before a chain of joins to `lookups`.

    Every `lookup_join` then salts by that ID. Otherwise it uses the partition ID from the previous
    join, and salt collisions concentrate a hot key in fewer tasks with each join.
    """
    if _SOURCE_PARTITION_COLUMN in df.columns or all(map(fits_broadcast, lookups)):
        return df
    return df.withColumn(_SOURCE_PARTITION_COLUMN, spark_partition_id())


def get_source_partition_columns(df: DataFrame) -> list[str]:
    """Return the column added by `with_source_partition`, if any, so projections can retain it."""
    return [_SOURCE_PARTITION_COLUMN] if _SOURCE_PARTITION_COLUMN in df.columns else []


def materialize_if_large(lookup: DataFrame) -> DataFrame:
    """Materialize `lookup` if its sources exceed the broadcast threshold.

    Use this for a lookup that may be far smaller than its sources, such as a total per product, so
    that `lookup_join` sees its actual size and avoids shuffling the large side unnecessarily.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def _with_row_number(
    lookup: DataFrame, key: Sequence[str], column: str | None
) -> DataFrame:
    if column is None:
        return lookup
    return lookup.withColumn(
        column, row_number().over(Window.partitionBy(*key).orderBy(*key))
    )


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], hot: Salts
) -> tuple[DataFrame, DataFrame]:
    """Add a replica index `_copy` to `df` and replicate the lookup rows of `hot` keys per `_salt`.

    The index is derived from the row's input partition. Unlike a random number it is stable across
    task retries, and unlike a row hash it also distributes identical rows.
    """
    num_replicas = _replication_factor(on, hot)
    source_partition = _origin(df)
    non_key_columns = (name for name in df.columns if name not in on)
    salted_df = df.withColumn(
        "_copy", source_partition % num_replicas if hot else lit(0)
    )
    salted_df = salted_df.select(
        *on, *(f"`{name.replace('`', '``')}`" for name in non_key_columns), "_copy"
    )
    replicated_lookup = lookup.withColumn(
        "_copy", explode(sequence(lit(0), num_replicas - 1))
    )
    return salted_df, replicated_lookup.withColumn("_salt", _salt(on)).drop("_copy")


def _replication_factor(on: Sequence[str], hot: Salts) -> Column:
    cases = (
        when(xxhash64(*on).isin(hashes), num_salts) for num_salts, hashes in hot.items()
    )
    return coalesce(*cases, lit(1))


def _origin(df: DataFrame) -> Column:
    return (
        col(_SOURCE_PARTITION_COLUMN)
        if get_source_partition_columns(df)
        else spark_partition_id()
    )


def _salt(on: Sequence[str]) -> Column:
    """Mix the key hash into the salt, since integers sort faster than ids with a long common prefix.

    Hashes do not compress, so the large side computes its salt both before and after the shuffle
    instead of storing it in a column.
    """
    return F.hash(*on).bitwiseXOR(col("_copy"))
