"""The batch job: land Raw, write quarantine, Silver and Gold, and reconcile order counts.

Every write overwrites whole batches, so the job is idempotent. To recover from a partial run,
rerun the same date.
"""

import datetime
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from ordermill.functions.money import MONEY_DECIMAL_LIMIT
from ordermill.operators.frames import collect_batch_dates
from ordermill.plans.audit import count_layer_rows, reconciliation_status
from ordermill.plans.layers import (
    has_gold_group,
    rejects_and_sales,
    build_gold_from_stored,
)
from ordermill.session import run_concurrently
from ordermill.sources.inputs import Inputs
from ordermill.sources.lake import Lake
from ordermill.sources.tables import (
    CUSTOMERS,
    GOLD,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    SILVER,
    Table,
)
from ordermill.sources.workspace import materialize


class BatchFailed(RuntimeError):
    """Raised when a batch's final status is not OK. `summary` is its row from `run_batches`."""

    def __init__(self, summary: Row):
        super().__init__(
            f"batch {summary.data} ended with {summary.status}: {summary.asDict()}"
        )
        self.summary = summary


class BatchRefused(ValueError):
    """Raised before any write when a load would overwrite data it is not meant to replace."""


class RevenueOverflow(ArithmeticError):
    """Raised when the revenue for `dates` is too large to sum exactly. They have no Gold rows."""

    def __init__(self, dates: list[str]):
        super().__init__(
            f"the revenue of these batches is out of range: {', '.join(dates)}"
        )
        self.dates = dates


def today() -> str:
    """Return today's date in ISO format, used as the default batch date."""
    return datetime.date.today().isoformat()


def land_raw(lake: Lake, inputs: Inputs, dates: Sequence[str]) -> None:
    """Write the three inputs for `dates` as CSV, without validation or transformation."""
    table_inputs = zip((ORDERS, CUSTOMERS, PRODUCTS), inputs.only(dates))
    run_concurrently(
        lake.spark,
        *(partial(lake.replace, table, df, dates) for table, df in table_inputs),
    )


def store_gold(lake: Lake, dates: Sequence[str]) -> None:
    """Rebuild Gold for `dates` from the stored Silver data.

    If an extreme price overflows some batches, write the others, then raise `RevenueOverflow`.
    """
    sales_df = lake.read(SILVER, dates)
    try:
        lake.replace(GOLD, build_gold_from_stored(sales_df), dates)
    except (PySparkException, Py4JJavaError) as exc:
        abs_revenue = F.sum(F.abs("valor_total")).alias("volume")
        abs_revenue_df = (
            sales_df.filter(has_gold_group()).groupBy("data").agg(abs_revenue)
        )
        overflow_dates = collect_batch_dates(
            abs_revenue_df.filter(col("volume") >= MONEY_DECIMAL_LIMIT), column="data"
        )
        if not overflow_dates:
            raise
        lake.replace(
            GOLD,
            build_gold_from_stored(sales_df.filter(~col("data").isin(overflow_dates))),
            dates,
        )
        raise RevenueOverflow(overflow_dates) from exc


def refine(
    lake: Lake,
    dates: Sequence[str],
    before_write: Callable[[Table], None] = lambda table: None,
    orders: DataFrame | None = None,
) -> None:
    """Rebuild quarantine, Silver and Gold for `dates` from the stored Raw files.

    `before_write` is called before each table is written and may raise to abort that write. Pass
    `orders` if the Raw orders are already parsed, to avoid parsing the files twice.
    """
    if not dates:
        return

    def write_quarantine() -> None:
        before_write(QUARANTINE)
        lake.replace(QUARANTINE, rejected_df, dates)

    def write_silver_and_gold() -> None:
        before_write(SILVER)
        lake.replace(SILVER, sales_df, dates)
        before_write(GOLD)
        store_gold(lake, dates)

    with (
        _parsed_orders(lake, dates) if orders is None else nullcontext(orders)
    ) as parsed_df:
        raw_inputs = Inputs(
            parsed_df, lake.read(CUSTOMERS, dates), lake.read(PRODUCTS, dates)
        )
        with rejects_and_sales(raw_inputs) as (rejected_df, sales_df):
            run_concurrently(lake.spark, write_quarantine, write_silver_and_gold)


@contextmanager
def _parsed_orders(lake: Lake, dates: Sequence[str]) -> Iterator[DataFrame]:
    orders_df = lake.read(ORDERS, dates).persist()
    try:
        yield orders_df
    finally:
        orders_df.unpersist()


def store_batches(lake: Lake, inputs: Inputs, dates: Sequence[str]) -> None:
    """Write all layers for `dates`. Lines with a null quantity are quarantined without failing."""
    lake.require_root()
    land_raw(lake, inputs, dates)
    refine(lake, dates)


def run_batches(lake: Lake, inputs: Inputs | None, dates: Sequence[str]) -> DataFrame:
    """Run the job for `dates` and return one row per batch with its row counts and status.

    - `FALHA`: an order line has a null quantity, so the delivery is invalid. Only Raw is written.
      A batch also fails, with no Gold output, if its revenue sum overflows.
    - `DIVERGENCIA`: all layers are written, but Raw orders do not equal Silver plus quarantine.
    - `OK`: otherwise.

    Batches share Spark jobs, but their outcomes are independent. If `inputs` is None, the job
    starts from the existing Raw files.
    """
    lake.require_root()
    if inputs is not None:
        land_raw(lake, inputs, dates)
    with _parsed_orders(lake, dates) as orders_df:
        raw_counts_df = materialize(
            orders_df.groupBy(col("ingest_date").alias("data")).agg(
                count("*").alias("total_raw"),
                count("quantidade").alias("com_quantidade"),
            )
        )
        failed_dates = collect_batch_dates(
            raw_counts_df.filter("com_quantidade < total_raw"), column="data"
        )
        valid_dates = [date for date in dates if date not in failed_dates]
        try:
            refine(
                lake,
                valid_dates,
                orders=orders_df.filter(col("ingest_date").isin(valid_dates)),
            )
        except RevenueOverflow as exc:
            failed_dates += exc.dates

    layer_counts_df = count_layer_rows(lake, (SILVER, QUARANTINE, GOLD), valid_dates)
    counts_df = (
        raw_counts_df.drop("com_quantidade")
        .join(layer_counts_df, "data", "full")
        .fillna({"total_raw": 0})
    )
    status = when(col("data").isin(failed_dates), "FALHA").otherwise(
        reconciliation_status()
    )
    return counts_df.withColumn("status", status)


def run_batch(lake: Lake, inputs: Inputs | None, date: str | None = None) -> Row:
    """Run the job for one batch, today's by default, and raise `BatchFailed` unless it is OK.

    An input without an `ingest_date` column is assigned entirely to that batch. Inputs with no
    rows for an existing batch are treated as a mistake and raise `BatchRefused`.
    """
    date = date or today()
    inputs = inputs and inputs.dated(date)
    batch_exists = any(lake.versions(table, [date]) for table in (ORDERS, SILVER))
    if inputs and batch_exists and not collect_batch_dates(*inputs.only([date])):
        raise BatchRefused(
            f"the inputs have no rows for {date}, which would empty that batch"
        )
    summary = run_batches(lake, inputs, [date]).first()
    if summary.status != "OK":
        raise BatchFailed(summary)
    return summary


def rerun_resent(lake: Lake, resent_orders_df: DataFrame) -> list[str]:
    """Overwrite the Raw orders of resent batches, reprocess them and return their dates.

    The existing customer and product snapshots are left unchanged.
    """
    lake.require_root()
    dates = collect_batch_dates(resent_orders_df)
    lake.replace(ORDERS, resent_orders_df, dates)
    refine(lake, dates)
    return dates
