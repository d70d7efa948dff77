"""Entry points that run each model on a directory of extracts."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.models import anomalies, categories, demand, repeat_buyers, segments
from ordermill.plans.shortcuts import read_sales
from ordermill.sources.inputs import read_input
from ordermill.sources.tables import PRODUCTS


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its name, using the other products as training data."""
    return categories.predict_categories(read_input(spark, data_dir, PRODUCTS))


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily orders per category for the latest week."""
    return demand.forecast_latest_week(read_sales(spark, data_dir))


def repeat_purchase_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase probability and actual outcome for the latest batch."""
    return repeat_buyers.predict_repeat_purchases(read_sales(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into four segments by orders, units and revenue."""
    return segments.segment_customers(read_sales(spark, data_dir))


def order_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score accepted orders for anomalous quantities, prices and products."""
    return anomalies.score_orders(read_sales(spark, data_dir))
