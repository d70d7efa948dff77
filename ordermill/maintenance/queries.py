"""Queries that run the maintenance jobs batch by batch, from a folder of extracts to new tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from ordermill.maintenance.erasure import find_removed_customers, erase_names
from ordermill.maintenance.repair import repair_divergent_batches
from ordermill.operators.frames import collect_batch_dates, union_by_name
from ordermill.plans.batch import rerun_resent
from ordermill.plans.layers import GOLD_GROUP, GOLD_MEASURES
from ordermill.plans.shortcuts import build_full_lake, build_partial_lake, read_sales
from ordermill.sources.inputs import read_input, read_inputs, read_resent_orders
from ordermill.sources.tables import (
    CUSTOMERS,
    GOLD,
    PRODUCTS,
    QUARANTINE,
    SILVER,
    Table,
)
from ordermill.sources.workspace import materialize, create_workspace


def divergent_batch_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair batches that fail reconciliation and return Gold alongside its pre-repair revenue."""
    lake = build_full_lake(read_inputs(spark, data_dir))
    join_keys = ["data", *GOLD_GROUP]
    revenue = col("valor_total_vendas").alias("valor_antes")
    gold_before = materialize(lake.read(GOLD).select(*join_keys, revenue))
    is_repaired = col("data").isin(repair_divergent_batches(lake))
    return (
        lake.read(GOLD)
        .withColumn("reparado", is_repaired)
        .join(gold_before, join_keys, "left")
    )


def customer_name_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase removed customers' names from Raw and Silver and return the erasure counts."""
    inputs = read_inputs(spark, data_dir)
    return erase_names(
        build_full_lake(inputs), find_removed_customers(inputs.customers)
    )


def _load_snapshots(
    spark: SparkSession, data_dir: str, table: Table
) -> dict[str, DataFrame]:
    df = read_input(spark, data_dir, table)
    return {
        date: df.filter(col("ingest_date") == date) for date in collect_batch_dates(df)
    }
