"""Helpers for creating and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, inline, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_totals(totals: Iterable[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge DataFrames of totals on `keys`, filling in 0 where a DataFrame lacks a key.

    Acts as a null-safe full outer join of any number of DataFrames in a single shuffle.
    """
    unioned_df = union_by_name(totals)
    measure_columns = [name for name in unioned_df.columns if name not in keys]
    return unioned_df.groupBy(*keys).agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in measure_columns)
    )


def create_literal_df(
    spark: SparkSession, column_types: Mapping[str, str], rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame, such as one row per batch, as a literal in the query plan.

    Unlike `createDataFrame`, this does not start a Python worker. Its size does not grow with the
    number of orders, so it is always safe to broadcast.
    """
    fields = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in column_types.items()
    )
    rows_json = json.dumps([dict(zip(column_types, row)) for row in rows])
    rows_array = from_json(lit(rows_json), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def collect_batch_dates(*dfs: DataFrame, column: str = "ingest_date") -> list[str]:
    """Collect the sorted, distinct batch dates. Their number grows with time, not data volume."""
    dates = union_by_name(df.select(column) for df in dfs).distinct()
    return sorted(row[0] for row in dates.collect())
