"""Erase customer names from all stored batches, leaving sales and totals unchanged."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from ordermill.functions.text import empty_to_null
from ordermill.operators.bloom import split_by_bloom_filter
from ordermill.operators.frames import create_literal_df, union_by_name
from ordermill.operators.lookup import lookup_join
from ordermill.operators.sizes import fits_broadcast
from ordermill.session import run_concurrently
from ordermill.sources.lake import Lake
from ordermill.sources.tables import CUSTOMERS, SILVER, Table
from ordermill.sources.workspace import materialize, release_materialized

PII_TABLES = (CUSTOMERS, SILVER)
_REPORT_TYPES = {
    **dict.fromkeys(["tabela", "data"], "string"),
    **dict.fromkeys(
        ["linhas", "nomes_restantes", "nomes_apagados", "clientes_afetados"], "bigint"
    ),
}


class NamesRemain(RuntimeError):
    """Raised when the lake still contains, or may contain, names that should have been erased."""


def erase_names(lake: Lake, customers: DataFrame) -> DataFrame:
    """Set the name to null in Raw customers and Silver for each `cliente_id` in `customers`.

    Returns per-batch counts of rows, remaining names, erased names and affected customers. Ids are
    matched exactly, and null or empty ids are ignored. Only batches with names to erase are
    rewritten, using the table's own columns, and they are read back to verify the erasure. The job
    is therefore idempotent, and the next run completes an interrupted one.

    The library never deletes stored data, so erasure is not complete until the lake's owner removes
    the folders returned by `find_stale_copies`. Downstream tables are not modified either.
    """
    lake.require_root()
    ids = (
        customers.select(empty_to_null("cliente_id").alias("cliente_id"))
        .dropna()
        .distinct()
    )
    ids = materialize(ids)
    reports = run_concurrently(
        lake.spark, *(partial(_erase_from_table, lake, t, ids) for t in PII_TABLES)
    )
    release_materialized(ids)
    return create_literal_df(
        lake.spark, _REPORT_TYPES, (row for rows in reports for row in rows)
    )


def find_stale_copies(lake: Lake) -> list[str]:
    """List folders of superseded or partially written batches that may contain erased names."""
    return [copy.uri for table in PII_TABLES for copy in lake.unused_copies(table)]


def find_removed_customers(snapshots: DataFrame) -> DataFrame:
    """Return each `cliente_id` that appears in an earlier snapshot but not in the latest."""
    latest_date = snapshots.agg(F.max("ingest_date")).first()[0]
    last_seen = snapshots.groupBy("cliente_id").agg(F.max("ingest_date").alias("last"))
    return last_seen.filter(col("last") != latest_date).select("cliente_id").dropna()


def _erase_from_table(lake: Lake, table: Table, ids: DataFrame) -> list[tuple]:
    lake.finish_swap(table)
    name = col("nome_cliente")
    flagged_ids = ids.withColumn("to_erase", lit(True))
    needs_erasure = col("to_erase").isNotNull() & name.isNotNull()

    def read_with_flag(dates: list[str] | None) -> DataFrame:
        df = lake.read(table, dates)
        # If the ids are too large to broadcast, a Bloom filter avoids shuffling unrelated rows.
        candidates, *unmatched = (
            [df]
            if fits_broadcast(ids)
            else split_by_bloom_filter(df, ids, ["cliente_id"])
        )
        return union_by_name(
            [lookup_join(candidates, flagged_ids, ["cliente_id"], "left"), *unmatched]
        )

    def collect_batch_stats(dates: list[str] | None) -> dict:
        batch_stats = (
            read_with_flag(dates)
            .groupBy(table.partition)
            .agg(
                count("*").alias("rows"),
                count(name).alias("names"),
                count_if(needs_erasure).alias("due"),
                count_distinct(when(needs_erasure, col("cliente_id"))).alias(
                    "customers"
                ),
            )
        )
        return {stats[table.partition]: stats for stats in batch_stats.collect()}

    stats_before = stats_after = collect_batch_stats(None)
    if dates := [date for date, stats in stats_before.items() if stats.due]:
        lake.replace(
            table,
            read_with_flag(dates).withColumn(
                "nome_cliente", when(~needs_erasure, name)
            ),
            dates,
        )
        stats_after = stats_before | collect_batch_stats(dates)
    if failed_dates := sorted(date for date, stats in stats_after.items() if stats.due):
        raise NamesRemain(
            f"{table.name} still has names to erase in {', '.join(failed_dates)}"
        )
    return [
        (
            table.name,
            date,
            stats_after[date].rows,
            stats_after[date].names,
            stats.due,
            stats.customers,
        )
        for date, stats in sorted(stats_before.items())
    ]
