"""Scratch storage in the cluster's shared checkpoint folder.

Returned DataFrames read these files lazily, so only files from completed steps are ever deleted.
"""

import re
import tempfile
from collections.abc import Sequence
from functools import cache
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from ordermill.sources.storage import Location

_materialized: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> Location:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return Location(spark, folder)
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Location(spark, _local_folder())


@cache
def _local_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='ordermill-')}"


def create_workspace(spark: SparkSession, prefix: str) -> Location:
    """Create an empty folder that no other job uses."""
    folder = get_checkpoint_folder(spark) / f"{prefix}-{uuid4().hex}"
    folder.make_folder()
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage, survives executor loss, and gives Spark accurate size statistics
    so that it picks the right strategy for later joins.
    """
    spark = df.sparkSession
    folder = get_checkpoint_folder(spark) / f"rows-{uuid4().hex}"
    df.write.parquet(folder.uri)
    materialized_df = spark.read.schema(df.schema).parquet(folder.uri)
    _materialized[materialized_df] = folder
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed.

    Loops and streams call this to avoid leaking a folder per iteration. Only folders created by
    this process are tracked, so nothing else can be deleted.
    """
    for df in dfs:
        _materialized.pop(df).remove()


def materialize_by_kind(
    df: DataFrame, kind: Column, kinds: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize `df` in one pass, partitioned by `kind`, and return a DataFrame per kind."""
    spark = df.sparkSession
    folder = get_checkpoint_folder(spark) / f"rows-{uuid4().hex}"
    df.withColumn("kind", kind).write.parquet(folder.uri, partitionBy="kind")
    paths = {
        name: [(folder / subdir).uri]
        for name, subdir in folder.partitions("kind").items()
    }
    return {
        name: spark.read.schema(df.schema).parquet(*paths.get(name, []))
        for name in kinds
    }
