"""Audits and reports on stored data, read directly from the lake or through the catalog."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from ordermill.functions.money import sum_money
from ordermill.operators.frames import create_literal_df, merge_totals, union_by_name
from ordermill.session import run_concurrently
from ordermill.sources.catalog import Catalog
from ordermill.sources.lake import Lake
from ordermill.sources.storage import Location
from ordermill.sources.tables import GOLD, ORDERS, QUARANTINE, SILVER, Table

Source = Lake | Catalog

COUNT_COLUMNS = {
    ORDERS: "total_raw",
    SILVER: "total_validos",
    QUARANTINE: "total_rejeitados",
    GOLD: "linhas_gold",
}
FILE_AUDITS = {
    "file_audit_raw": ORDERS,
    "file_audit_silver": SILVER,
    "file_audit_gold": GOLD,
}


def count_layer_rows(
    source: Source, tables: Sequence[Table], dates: Sequence[str] | None = None
) -> DataFrame:
    """Count each table's rows per batch, for all `dates` or, by default, all non-empty batches.

    Tables are counted independently, so one cannot mask a missing or stale batch in another.
    """
    count_dfs = [
        source.read(table, dates)
        .groupBy(col(table.partition).alias("data"))
        .agg(count("*").alias(COUNT_COLUMNS[table]))
        for table in tables
    ]
    if dates:
        count_dfs.append(
            create_literal_df(source.spark, {"data": "string"}, zip(dates))
        )
    return merge_totals(count_dfs, ["data"])


def compute_batch_metrics(
    source: Source, dates: Sequence[str] | None = None
) -> DataFrame:
    """Return the row counts of all four layers and the Gold revenue for each batch."""
    revenue = sum_money("valor_total_vendas").alias("valor_total_vendas")
    metric_dfs = [
        count_layer_rows(source, list(COUNT_COLUMNS), dates),
        source.read(GOLD, dates).groupBy("data").agg(revenue),
    ]
    return merge_totals(metric_dfs, ["data"]).withColumn(
        "valor_total_vendas", col("valor_total_vendas").cast("double")
    )


def compute_layer_sizes(source: Source, dates: Sequence[str]) -> DataFrame:
    """Return the row count and total quantity of all four layers (`tabela`) for each of `dates`."""
    size_dfs = [
        source.read(table, dates)
        .groupBy(col(table.partition).alias("data"), lit(table.name).alias("tabela"))
        .agg(
            count("*").alias("linhas"),
            F.sum("quantidade_total" if table is GOLD else "quantidade").alias(
                "quantidade"
            ),
        )
        for table in COUNT_COLUMNS
    ]
    key_schema = {"data": "string", "tabela": "string"}
    all_keys_df = create_literal_df(
        source.spark, key_schema, ((d, t.name) for d in dates for t in COUNT_COLUMNS)
    )
    return merge_totals([*size_dfs, all_keys_df], list(key_schema))


def describe_columns(catalog: Catalog, table: Table) -> DataFrame:
    """Return each column's catalog metadata and non-null count, with the table's row count."""
    catalog_columns = catalog.spark.catalog.listColumns(catalog.name(table))
    descriptions = (
        struct(
            lit(table.name).alias("tabela"),
            lit(column.name).alias("coluna"),
            lit(position).alias("posicao"),
            lit(column.dataType).alias("tipo"),
            lit(column.isPartition).alias("de_particao"),
            count("*").alias("linhas"),
            count(column.name).alias("preenchidos"),
        )
        for position, column in enumerate(catalog_columns, start=1)
    )
    return (
        catalog.read(table).agg(array(*descriptions).alias("all")).select(inline("all"))
    )


def verdict(is_reconciled: Column) -> Column:
    """Map a reconciliation result to the standard status label, `OK` or `DIVERGENCIA`."""
    return when(is_reconciled, "OK").otherwise("DIVERGENCIA")


def reconciliation_status() -> Column:
    """Check that Raw orders equal Silver plus quarantine, using the `count_layer_rows` columns."""
    return verdict(col("total_raw") == col("total_validos") + col("total_rejeitados"))


def reconcile(source: Source, dates: Sequence[str] | None = None) -> DataFrame:
    """Reconcile each batch's Raw order count against its Silver and quarantine row counts."""
    return count_layer_rows(source, (ORDERS, SILVER, QUARANTINE), dates).withColumns(
        {
            "total_processado": col("total_validos") + col("total_rejeitados"),
            "conciliacao": reconciliation_status(),
        }
    )


def list_stored_files(
    source: Source, table: Table, dates: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per non-empty data file, with its batch, path, size and row count."""
    return union_by_name(
        scan_df.groupBy(
            col(table.partition).alias("data"),
            col("_metadata.file_path").alias("caminho_s3"),
            col("_metadata.file_size").alias("tamanho_bytes"),
        ).agg(count("*").alias("linhas"))
        for scan_df in source.scans(table, dates)
    )


def list_files_by_batch(
    source: Source, table: Table, dates: Sequence[str] | None = None
) -> DataFrame:
    """Aggregate `list_stored_files` to one row per batch, with totals and a list of files."""
    return (
        list_stored_files(source, table, dates)
        .groupBy(lit(table.name).alias("tabela"), "data")
        .agg(
            F.sum("linhas").alias("linhas"),
            count("*").alias("qtd_arquivos"),
            F.sum("tamanho_bytes").alias("total_bytes"),
            sort_array(collect_list(struct("caminho_s3", "tamanho_bytes"))).alias(
                "arquivos"
            ),
        )
    )


def read_sorted_batch(source: Source, table: Table, date: str) -> DataFrame:
    """Read a full batch, sorted by state and category for Gold and by ID otherwise, nulls last."""
    sort_keys = ["uf", "categoria"] if table is GOLD else table.columns[:1]
    # Break ties by scan position so the lines of a very large order are not all sorted in one task.
    df = source.read(table, [date]).withColumn("_place", monotonically_increasing_id())
    return df.orderBy(*map(asc_nulls_last, sort_keys), "_place").drop("_place")


def read_rejected_orders(source: Source, date: str) -> DataFrame:
    """Read the validated columns and failure reasons of a batch's rejects, sorted by order ID."""
    report_columns = [
        "pedido_id",
        "quantidade",
        "cliente_id",
        "product_id",
        "motivo_rejeicao",
    ]
    return read_sorted_batch(source, QUARANTINE, date).select(*report_columns)


def rank_by_revenue(source: Source, date: str) -> DataFrame:
    """Return a batch's state and category totals in descending order of revenue."""
    gold_df = source.read(GOLD, [date]).select(*GOLD.columns)
    return gold_df.orderBy(desc("valor_total_vendas"), "uf", "categoria")


def build_audit_reports(source: Source, date: str) -> dict[str, DataFrame]:
    """Build the ten audit reports for a batch, keyed by report name."""
    file_reports = {
        name: list_stored_files(source, table, [date])
        .drop("data", "linhas")
        .orderBy("caminho_s3")
        for name, table in FILE_AUDITS.items()
    }
    return {
        "browse_raw_orders": read_sorted_batch(source, ORDERS, date),
        "browse_quarantine": read_sorted_batch(source, QUARANTINE, date),
        "browse_silver": read_sorted_batch(source, SILVER, date),
        "browse_gold": read_sorted_batch(source, GOLD, date),
        **file_reports,
        "reconciliation_report": reconcile(source, [date]),
        "rejection_report": read_rejected_orders(source, date),
        "gold_revenue_ranking": rank_by_revenue(source, date),
    }


def run_audit(catalog: Catalog, date: str, output_dir: Location) -> DataFrame:
    """Write each audit report to `output_dir/<report>` as zstd Parquet and count the written rows.

    Reading a report's files in name order preserves its sort order. An existing audit in
    `output_dir` is part of the audit trail and is never overwritten.
    """

    def write_report(name: str, report_df: DataFrame) -> DataFrame:
        report_df.write.parquet((output_dir / name).uri, compression="zstd")
        written_df = catalog.spark.read.schema(report_df.schema).parquet(
            (output_dir / name).uri
        )
        count_column = "qtd_arquivos" if name in FILE_AUDITS else "linhas"
        return written_df.agg(
            lit(name).alias("consulta"), count("*").alias(count_column)
        )

    jobs = (
        partial(write_report, *item)
        for item in build_audit_reports(catalog, date).items()
    )
    return union_by_name(run_concurrently(catalog.spark, *jobs))
