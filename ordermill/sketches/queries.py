"""Entry points that run the approximate reports on a directory of source extracts."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans.shortcuts import read_sales
from ordermill.sketches import distinct, distributions, screening
from ordermill.sources.inputs import read_input, read_inputs
from ordermill.sources.lake import Lake
from ordermill.sources.tables import ORDERS, Table


def approx_gold_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-batch sketches and estimate all-time distinct orders and buyers per Gold group."""
    sketches = distinct.build_group_sketches(read_sales(spark, data_dir))
    return distinct.estimate_distinct_counts(
        _write_and_read_back(distinct.GROUP_SKETCHES, sketches)
    )


def approx_returning_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-batch buyer sketches and estimate the buyer overlap for every pair of batches."""
    sketches = distinct.build_buyer_sketches(read_sales(spark, data_dir))
    return distinct.estimate_buyer_overlaps(
        _write_and_read_back(distinct.BUYER_SKETCHES, sketches)
    )


def approx_ticket_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per state."""
    return distributions.estimate_ticket_percentiles(read_sales(spark, data_dir))


def approx_dominant_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys, such as placeholder or catch-all IDs, that cover a large share of a batch."""
    return distributions.find_heavy_hitters(read_input(spark, data_dir, ORDERS))


def approx_customer_key_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter per customer snapshot and check the orders' customer IDs against it."""
    inputs = read_inputs(spark, data_dir)
    bloom_filters = _write_and_read_back(
        screening.CUSTOMER_FILTERS, screening.build_customer_filters(inputs.customers)
    )
    return screening.screen_customers(inputs.orders, bloom_filters)


def _write_and_read_back(table: Table, sketches: DataFrame) -> DataFrame:
    lake = Lake.in_workspace(sketches.sparkSession)
    lake.replace(table, sketches)
    return lake.read(table)
