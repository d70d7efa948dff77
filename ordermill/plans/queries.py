"""Pipeline and audit entry points that load a directory of extracts into a new lake.

Each function runs end to end and returns the result as read back from storage.
"""

from contextlib import suppress
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ordermill.operators.frames import (
    collect_batch_dates,
    create_literal_df,
    merge_totals,
    union_by_name,
)
from ordermill.plans import audit, batch, deliveries, layers
from ordermill.plans.backfill import BackfillStopped, backfill, get_completed_batches
from ordermill.plans.shortcuts import build_full_lake, build_partial_lake
from ordermill.sources.catalog import Catalog
from ordermill.sources.inputs import (
    Inputs,
    read_csv_records,
    read_inputs,
    read_resent_orders,
)
from ordermill.sources.lake import Lake
from ordermill.sources.tables import (
    CATALOG_TABLES,
    ENTITIES,
    ENTITY_TYPES,
    GOLD,
    ORDERS,
    QUARANTINE,
    SILVER,
    Table,
)
from ordermill.sources.workspace import materialize, create_workspace


def sales_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline for every batch and return per-batch counts and status."""
    inputs = read_inputs(spark, data_dir)
    return batch.run_batches(
        Lake.in_workspace(spark), inputs, collect_batch_dates(*inputs)
    )


def raw_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the three entities as date-partitioned CSV and read them back as one DataFrame."""
    inputs = read_inputs(spark, data_dir)
    lake = Lake.in_workspace(spark)
    batch.land_raw(lake, inputs, collect_batch_dates(*inputs))
    raw_dfs = (
        lake.read(t).withColumn("entidade", lit(name)) for name, t in ENTITIES.items()
    )
    return union_by_name(raw_dfs).select("entidade", "ingest_date", *ENTITY_TYPES)


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid order lines to quarantine as JSON Lines, with all rejection reasons."""
    return build_partial_lake(read_inputs(spark, data_dir), QUARANTINE).read(QUARANTINE)


def accepted_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines that pass validation (the complement of quarantine), unmodified."""
    return layers.get_valid_orders(read_inputs(spark, data_dir))


def silver_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver: valid order lines enriched with customer, product and line total."""
    return build_partial_lake(read_inputs(spark, data_dir), SILVER).read(SILVER)


def gold_state_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold: units, revenue, orders and average order value by batch, state and category."""
    return build_partial_lake(read_inputs(spark, data_dir), GOLD).read(GOLD)


def batch_rerun_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all batches, rerun the resent ones, and return metrics for the stored layers."""
    lake = build_full_lake(read_inputs(spark, data_dir))
    rerun_dates = batch.rerun_resent(lake, read_resent_orders(spark, data_dir))
    metrics = audit.compute_batch_metrics(lake)
    was_rerun = col("data").isin(rerun_dates).alias("reprocessado")
    return metrics.select("data", was_rerun, *metrics.columns[1:])


def batch_replace_without_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash during each rerun's Silver partition swap.

    Returns layer sizes before the rerun, after the crash and after a successful retry.
    """
    lake = build_full_lake(read_inputs(spark, data_dir))
    resent = read_resent_orders(spark, data_dir)
    dates = collect_batch_dates(resent)

    def capture_layer_sizes(phase: str, batch_dates: list[str]) -> DataFrame:
        sizes = materialize(audit.compute_layer_sizes(lake, batch_dates))
        return sizes.toDF("data", "tabela", f"linhas_{phase}", f"quantidade_{phase}")

    all_dates = sorted({*dates, *lake.batch_folders(ORDERS)})
    size_dfs = [capture_layer_sizes("antes", all_dates)]
    for date in dates:
        failing_lake = Lake(
            spark, lake.root.uri, partial(_simulate_crash_in_silver, date)
        )
        with suppress(_SimulatedCrash):
            batch.rerun_resent(failing_lake, resent.filter(col("ingest_date") == date))
        size_dfs.append(capture_layer_sizes("parada", [date]))
    size_dfs.append(
        capture_layer_sizes("parada", [date for date in all_dates if date not in dates])
    )
    batch.rerun_resent(lake, resent)
    return merge_totals(
        [*size_dfs, capture_layer_sizes("depois", all_dates)], ["data", "tabela"]
    )


def backfill_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a backfill before the middle batch's Silver write, resume, and return batch metrics."""
    inputs = read_inputs(spark, data_dir)
    lake = Lake.in_workspace(spark)
    dates = collect_batch_dates(inputs.orders)
    middle_index = len(dates) // 2
    middle_date = dates[middle_index] if dates else None
    with suppress(BackfillStopped):
        backfill(
            lake,
            inputs,
            last=middle_date,
            batches_per_step=max(middle_index, 1),
            should_stop=lambda step_dates, table: middle_date in step_dates
            and table is SILVER,
        )
    backfill(lake, inputs)

    schema = {"data": "string", "execucao": "int"}
    runs = create_literal_df(spark, schema, get_completed_batches(lake).items())
    return runs.join(audit.compute_batch_metrics(lake), "data")


def lake_catalog_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the six external tables and count rows per partition through the catalog."""
    catalog = _register_catalog(build_full_lake(read_inputs(spark, data_dir)))
    return union_by_name(
        catalog.read(table)
        .groupBy(
            lit(table.name).alias("tabela"),
            col(table.partition).alias("particao"),
            lit(table.format).alias("formato"),
            lit(table.partition).alias("coluna_particao"),
        )
        .agg(count("*").alias("linhas"))
        for table in CATALOG_TABLES
    )


def catalog_partition_discovery(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Write one batch (latest by default) to registered tables and discover its partitions."""
    inputs = read_inputs(spark, data_dir)
    lake = Lake.in_workspace(spark)
    date = date or _get_latest_batch_date(inputs)
    batch.store_batches(
        lake, inputs, [other for other in collect_batch_dates(*inputs) if other != date]
    )
    catalog = _register_catalog(lake)

    def count_rows(table: Table) -> DataFrame:
        return catalog.read(table).agg(
            lit(table.name).alias("tabela"),
            count_if(col(table.partition) == date).alias("linhas_lote"),
            count("*").alias("linhas_depois"),
        )

    counts_before = materialize(
        union_by_name(map(count_rows, CATALOG_TABLES)).selectExpr(
            "tabela", "linhas_depois AS linhas_antes"
        )
    )
    batch.store_batches(lake, inputs, [date])
    catalog.discover_batches()
    return merge_totals([counts_before, *map(count_rows, CATALOG_TABLES)], ["tabela"])


def catalog_reopen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the tables, drop them from the session catalog, then reopen and describe them."""
    lake = build_full_lake(read_inputs(spark, data_dir))
    _register_catalog(lake).forget()
    catalog = Catalog.reopen(Lake(spark, lake.root.uri))
    return union_by_name(
        audit.describe_columns(catalog, table) for table in CATALOG_TABLES
    )


def reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored row counts per batch: Raw orders must equal Silver plus quarantine."""
    return audit.reconcile(
        build_partial_lake(read_inputs(spark, data_dir), ORDERS, QUARANTINE, SILVER)
    )


def lake_audit_run(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Audit one batch (latest by default) through the catalog and save the ten reports."""
    inputs = read_inputs(spark, data_dir)
    catalog = _register_catalog(build_full_lake(inputs))
    return audit.run_audit(
        catalog,
        date or _get_latest_batch_date(inputs),
        create_workspace(spark, "audit"),
    )


def file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List data file paths and sizes for each batch of Raw orders, Silver and Gold."""
    tables = list(audit.FILE_AUDITS.values())
    lake = build_partial_lake(read_inputs(spark, data_dir), *tables)
    return union_by_name(audit.list_files_by_batch(lake, table) for table in tables)


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered CSV records using each file's header and flag malformed records."""
    return deliveries.parse_records(read_csv_records(spark, data_dir)).drop("texto")


def csv_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered CSV file before it is loaded."""
    return deliveries.validate_files(read_csv_records(spark, data_dir))


def csv_delivery_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on delivered CSV records and return the stored Gold table."""
    lake = Lake.in_workspace(spark)
    deliveries.load_delivery(lake, read_csv_records(spark, data_dir))
    return lake.read(GOLD)


def csv_delivery_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load delivered CSV records and reconcile order record counts per batch."""
    return deliveries.load_delivery(
        Lake.in_workspace(spark), read_csv_records(spark, data_dir)
    )


def browse_raw_orders(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Return one batch of Raw orders (latest by default), sorted by order id."""
    lake, date = _build_single_batch_lake(spark, data_dir, ORDERS, date)
    return audit.read_sorted_batch(lake, ORDERS, date)


def browse_quarantine(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Return one quarantine batch (latest by default), sorted by order id."""
    lake, date = _build_single_batch_lake(spark, data_dir, QUARANTINE, date)
    return audit.read_sorted_batch(lake, QUARANTINE, date)


def browse_silver(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Return one Silver batch (latest by default), sorted by order id."""
    lake, date = _build_single_batch_lake(spark, data_dir, SILVER, date)
    return audit.read_sorted_batch(lake, SILVER, date)


def browse_gold(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Return one Gold batch (latest by default), sorted by state and category."""
    lake, date = _build_single_batch_lake(spark, data_dir, GOLD, date)
    return audit.read_sorted_batch(lake, GOLD, date)


def rejection_report(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Return rejected lines for one batch (latest by default) with validated fields and reasons."""
    return audit.read_rejected_orders(
        *_build_single_batch_lake(spark, data_dir, QUARANTINE, date)
    )


def gold_revenue_ranking(
    spark: SparkSession, data_dir: str, date: str | None = None
) -> DataFrame:
    """Rank states and categories by revenue for one batch (latest by default).

    This is the pipeline's main report.
    """
    return audit.rank_by_revenue(*_build_single_batch_lake(spark, data_dir, GOLD, date))


def _get_latest_batch_date(inputs: Inputs) -> str:
    """Return the latest batch date with orders, or today's date if there are no orders."""
    return inputs.orders.agg(F.max("ingest_date")).first()[0] or batch.today()


def _build_single_batch_lake(
    spark: SparkSession, data_dir: str, table: Table, date: str | None
) -> tuple[Lake, str]:
    inputs = read_inputs(spark, data_dir)
    date = date or _get_latest_batch_date(inputs)
    return build_partial_lake(inputs.only([date]), table), date


class _SimulatedCrash(Exception):
    """Raised to simulate a job crash at the worst-case failure point."""


def _simulate_crash_in_silver(crash_date: str, table: Table, date: str) -> None:
    if table is SILVER and date == crash_date:
        raise _SimulatedCrash


def _register_catalog(lake: Lake) -> Catalog:
    catalog = Catalog(lake.spark, f"sales_{uuid4().hex}")
    catalog.register(lake)
    return catalog
