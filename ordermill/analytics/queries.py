"""Sales report queries that run on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import customers, gold_views, prices, products
from ordermill.operators.lookup import HotKeys
from ordermill.plans.layers import build_joinable_sales
from ordermill.plans.shortcuts import build_partial_lake, read_sales
from ordermill.sources.inputs import read_input, read_inputs
from ordermill.sources.tables import GOLD, PRODUCTS


def gold_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold with subtotals by state and by category, plus a grand total per batch."""
    return gold_views.compute_subtotals(read_sales(spark, data_dir))


def gold_batch_over_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state and category with the previous batch, including new and missing groups."""
    return gold_views.compare_with_previous_batch(
        build_partial_lake(read_inputs(spark, data_dir), GOLD).read(GOLD)
    )


def gold_restated_latest_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate all Gold batches with the latest states and categories so periods are comparable."""
    inputs = read_inputs(spark, data_dir)
    return gold_views.restate_gold(inputs)


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per category with rolling 7-day and month-to-date totals."""
    return gold_views.compute_daily_trend(read_sales(spark, data_dir))


def top_products_by_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each state and category."""
    return products.get_top_products(read_sales(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue across the catalogue and classify them as A, B or C."""
    return products.assign_abc_classes(read_sales(spark, data_dir))


def product_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product price changes between snapshots."""
    return prices.detect_price_changes(read_input(spark, data_dir, PRODUCTS))


def sales_at_order_date_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each sale using the price as of its order date."""
    inputs = read_inputs(spark, data_dir)
    hot_keys = HotKeys(inputs.orders, ["product_id"])
    return prices.with_order_date_price(
        build_joinable_sales(inputs), inputs.products, hot_keys
    )


def price_elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return prices.estimate_price_elasticities(read_sales(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value."""
    return customers.compute_rfm_scores(read_sales(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for customer cohorts defined by week of first purchase."""
    return customers.compute_cohort_retention(read_sales(spark, data_dir))
