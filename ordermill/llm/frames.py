"""Shared DataFrame helpers for the corpus operators."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from ordermill.operators.sizes import estimate_input_bytes
from ordermill.session import default_settings
from ordermill.sources.workspace import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Sentinel that Spark reports when it cannot estimate the size of a source.
_UNKNOWN_BYTES = 2**63 - 1


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` and have executors delete its upstream shuffle files.

    Spark otherwise retains these until the next garbage collection, so a long job would need enough
    disk space for all of its stages at once.
    """
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def with_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Return an equivalent DataFrame that reuses its upstream shuffle output across actions.

    Unlike caching, this stores no extra copy. Lost shuffle files are recomputed as usual.
    """
    spark = df.sparkSession
    jdf = spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(jdf, spark)


def estimate_partition_count(df: DataFrame, partition_bytes: int) -> int:
    """Estimate how many partitions of about `partition_bytes` the sources of `df` require."""
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= _UNKNOWN_BYTES:
        return df.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(input_bytes / partition_bytes))
