"""Readers for source system extracts, delivered as one Parquet table per entity in a directory."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ordermill.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, Table

CSV_RECORDS_SCHEMA = (
    "arquivo_id bigint, linha bigint, entidade string, ingest_date string, texto string"
)


class Inputs(NamedTuple):
    """Order lines with full customer and product snapshots. `ingest_date` identifies the batch."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame

    def only(self, dates: Sequence[str]) -> Inputs:
        """Return the inputs filtered to the given batch dates."""
        date_filter = col("ingest_date").isin(list(dates))
        return Inputs(*(df.filter(date_filter) for df in self))

    def dated(self, date: str) -> Inputs:
        """Return the inputs, adding an `ingest_date` column set to `date` to any that lack one."""

        def ensure_ingest_date(df: DataFrame) -> DataFrame:
            has_ingest_date = "ingest_date" in df.columns
            return df if has_ingest_date else df.withColumn("ingest_date", lit(date))

        return Inputs(*map(ensure_ingest_date, self))


def read_input(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the extract for one Raw table."""
    return spark.read.schema(table.schema).parquet(f"{folder}/{table.name}.parquet")


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    """Read the extracts for all three Raw tables."""
    return Inputs(
        *(read_input(spark, folder, table) for table in (ORDERS, CUSTOMERS, PRODUCTS))
    )


def read_delivery(spark: SparkSession, folder: str) -> Inputs:
    """Read the three extracts with inferred schemas, which might not include `ingest_date`."""
    tables = (ORDERS, CUSTOMERS, PRODUCTS)
    return Inputs(
        *(spark.read.parquet(f"{folder}/{table.name}.parquet") for table in tables)
    )


def read_resent_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read redelivered orders. Each redelivery replaces all orders in its batch."""
    return spark.read.schema(ORDERS.schema).parquet(f"{folder}/pedidos_reenvio.parquet")


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read delivered CSV files as one row per unparsed record. Record 0 is the file's header."""
    return spark.read.schema(CSV_RECORDS_SCHEMA).parquet(
        f"{folder}/registros_csv.parquet"
    )
