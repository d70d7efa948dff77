"""Entry points that run the data quality reports on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.frames import union_by_name
from ordermill.plans.layers import (
    validate_orders,
    get_hot_keys,
    build_joinable_sales,
    get_rejected_orders,
    build_sales_fact,
)
from ordermill.plans.shortcuts import build_partial_lake
from ordermill.quality import (
    accounts,
    balance,
    outliers,
    raw,
    redelivery,
    rejects,
    snapshots,
)
from ordermill.sources.inputs import read_input, read_inputs, read_resent_orders
from ordermill.sources.tables import CUSTOMERS, ENTITIES, GOLD, ORDERS, PRODUCTS, SILVER


def rejection_rate_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order lines each rule rejects per batch, in total and as the only reason."""
    return rejects.compute_rejection_rates(
        validate_orders(read_inputs(spark, data_dir))
    )


def unknown_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product ids referenced by orders but missing from the snapshots."""
    inputs = read_inputs(spark, data_dir)
    return rejects.find_unknown_keys(
        get_rejected_orders(inputs), inputs.customers, inputs.products
    )


def unknown_key_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for ids rejected only because of case or padding."""
    inputs = read_inputs(spark, data_dir)
    return rejects.suggest_key_repairs(
        get_rejected_orders(inputs), inputs.customers, inputs.products
    )


def rejected_revenue_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quarantined revenue by batch and combination of rejection reasons."""
    inputs = read_inputs(spark, data_dir)
    return rejects.estimate_rejected_revenue(
        get_rejected_orders(inputs), inputs.products
    )


def partly_rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with lines in both Silver and quarantine."""
    inputs = read_inputs(spark, data_dir)
    hot_keys = get_hot_keys(inputs.orders)
    return rejects.find_partially_rejected_orders(
        validate_orders(inputs, hot_keys), build_sales_fact(inputs, hot_keys)
    )


def quarantine_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of rejects per batch and combination of reasons."""
    return rejects.stratified_sample(
        get_rejected_orders(read_inputs(spark, data_dir)), size, seed
    )


def duplicate_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a snapshot, which cause reconciliation failures."""
    return balance.find_duplicate_snapshot_keys(read_inputs(spark, data_dir))


def order_level_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines were duplicated or dropped between Raw and downstream layers."""
    inputs = read_inputs(spark, data_dir)
    hot_keys = get_hot_keys(inputs.orders)
    sales = build_sales_fact(inputs, hot_keys)
    rejected = get_rejected_orders(inputs, hot_keys)
    return balance.find_unreconciled_orders(inputs.orders, sales, rejected)


def gold_silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile units and revenue between the stored Gold and Silver tables."""
    lake = build_partial_lake(read_inputs(spark, data_dir), SILVER, GOLD)
    return balance.reconcile_gold(lake.read(SILVER), lake.read(GOLD))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every Raw column in every batch."""
    return union_by_name(
        raw.profile_columns(read_input(spark, data_dir, t), t)
        for t in ENTITIES.values()
    )


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines, which inflate the totals."""
    return raw.find_duplicate_lines(read_input(spark, data_dir, ORDERS))


def inconsistent_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose lines have conflicting customers or order dates."""
    return raw.find_inconsistent_orders(read_input(spark, data_dir, ORDERS))


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per batch, including counts of missing and invalid order dates."""
    return raw.compute_arrival_lags(read_input(spark, data_dir, ORDERS))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row-level diff of each resent batch against its original delivery."""
    orders = read_input(spark, data_dir, ORDERS)
    return redelivery.diff_order_lines(orders, read_resent_orders(spark, data_dir))


def redelivery_gold_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold rows that would change if the resent batches replaced the originals."""
    inputs = read_inputs(spark, data_dir)
    return redelivery.diff_gold(inputs, read_resent_orders(spark, data_dir))


def snapshot_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with gaps in their snapshot history and the order lines rejected during the gaps."""
    return snapshots.find_snapshot_gaps(read_inputs(spark, data_dir))


def gold_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find state and category variants that split a Gold group, with the canonical spelling."""
    inputs = read_inputs(spark, data_dir)
    state_variants = snapshots.find_label_variants(inputs.customers, "uf")
    return state_variants.union(
        snapshots.find_label_variants(inputs.products, "categoria")
    )


def suspect_product_prices(
    spark: SparkSession, data_dir: str, factor: float = 5
) -> DataFrame:
    """Find prices that are missing, non-positive, or far from the product's typical price."""
    return snapshots.find_suspect_prices(read_input(spark, data_dir, PRODUCTS), factor)


def quantity_outliers(
    spark: SparkSession, data_dir: str, factor: float = 30
) -> DataFrame:
    """Find accepted order lines whose quantity exceeds `factor` times the product's median."""
    return outliers.find_quantity_outliers(
        build_joinable_sales(read_inputs(spark, data_dir)), factor
    )


def duplicate_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared name and state, transitively across name and state changes."""
    return accounts.find_duplicate_groups(read_input(spark, data_dir, CUSTOMERS))


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate accounts, tolerating typos and differences in accents or state."""
    return accounts.find_probable_duplicates(read_input(spark, data_dir, CUSTOMERS))
