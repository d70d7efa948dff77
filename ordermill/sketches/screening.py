"""Check order customer IDs against Bloom filters (two bytes per customer) instead of snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ordermill.operators.bloom import build_filters, probe_filters
from ordermill.sources.tables import Table

CUSTOMER_FILTERS = Table(
    name="resumos_clientes",
    folder="summaries/resumos_clientes",
    format="parquet",
    partition="ingest_date",
    types={"words": "bigint", "word": "bigint", "bits": "bigint"},
)


def build_customer_filters(customers: DataFrame) -> DataFrame:
    """Build `CUSTOMER_FILTERS` rows: a Bloom filter of IDs per snapshot, sized to that snapshot."""
    return build_filters(customers, "ingest_date", "cliente_id")


def screen_customers(orders: DataFrame, bloom_filters: DataFrame) -> DataFrame:
    """Probe each batch's Bloom filter with the distinct customer IDs in that batch's orders.

    `talvez_conhecido` is true for every ID in the snapshot, so there are no false negatives.
    """
    customer_ids_df = (
        orders.filter(col("cliente_id") != "")
        .groupBy("ingest_date", "cliente_id")
        .agg(count("*").alias("linhas"))
    )
    return probe_filters(
        customer_ids_df, bloom_filters, "ingest_date", "cliente_id", "talvez_conhecido"
    )
