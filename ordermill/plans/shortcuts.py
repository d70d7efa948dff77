"""Helpers that build a new lake or a single layer directly from the extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.frames import collect_batch_dates
from ordermill.plans.batch import store_batches
from ordermill.plans.layers import (
    get_hot_keys,
    plan_silver_joins,
    get_rejected_orders,
    rejects_and_sales,
    build_sales_fact,
    build_gold,
    build_gold_from_stored,
)
from ordermill.session import run_concurrently
from ordermill.sources.inputs import Inputs, read_inputs
from ordermill.sources.lake import Lake
from ordermill.sources.tables import GOLD, ORDERS, QUARANTINE, SILVER, Table


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver sales fact from the extracts without writing it to a lake."""
    return build_sales_fact(read_inputs(spark, data_dir))


def build_full_lake(inputs: Inputs) -> Lake:
    """Build a new lake with all layers for every batch."""
    lake = Lake.in_workspace(inputs.orders.sparkSession)
    store_batches(lake, inputs, collect_batch_dates(*inputs))
    return lake


def build_partial_lake(inputs: Inputs, *tables: Table) -> Lake:
    """Build a new lake with only `tables` (any of Raw orders, quarantine, Silver and Gold)."""
    lake = Lake.in_workspace(inputs.orders.sparkSession)
    hot_keys = get_hot_keys(inputs.orders)
    needs_sales = SILVER in tables or GOLD in tables

    def write_sales(sales: DataFrame) -> None:
        if SILVER in tables:
            lake.replace(SILVER, sales)
            if GOLD in tables:
                lake.replace(GOLD, build_gold_from_stored(lake.read(SILVER)))
        else:
            lake.replace(GOLD, build_gold(sales))

    def write_derived_layers() -> None:
        if QUARANTINE in tables and needs_sales:
            with rejects_and_sales(inputs) as (rejects, sales):
                write_rejects = partial(lake.replace, QUARANTINE, rejects)
                run_concurrently(lake.spark, write_rejects, partial(write_sales, sales))
        elif QUARANTINE in tables:
            lake.replace(QUARANTINE, get_rejected_orders(inputs, hot_keys))
        elif needs_sales:
            join_plan = plan_silver_joins(inputs) if SILVER in tables else None
            write_sales(build_sales_fact(inputs, hot_keys, join_plan))

    raw_writes = (
        [partial(lake.replace, ORDERS, inputs.orders)] if ORDERS in tables else []
    )
    run_concurrently(lake.spark, *raw_writes, write_derived_layers)
    return lake
