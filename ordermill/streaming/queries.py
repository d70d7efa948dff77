"""Entry points that run the streaming jobs against a folder of extracts.

The batches are written as files in two rounds. A job processes the first and stops, then restarts
from its checkpoint for the second. Each function returns the final stored result.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from ordermill.operators.frames import collect_batch_dates, union_by_name
from ordermill.session import run_concurrently
from ordermill.sources.inputs import read_input, read_inputs
from ordermill.sources.lake import Lake
from ordermill.sources.tables import CUSTOMERS, GOLD, ORDERS, QUARANTINE, SILVER, Table
from ordermill.sources.workspace import create_workspace
from ordermill.streaming.alerts import RejectionAlerts
from ordermill.streaming.copies import OrderDeduplicator
from ordermill.streaming.increments import MICRO_BATCH_BYTES, read_file_stream
from ordermill.streaming.late_customers import HeldOrders
from ordermill.streaming.layers import route_orders, update_customer_master, update_gold
from ordermill.streaming.sessions import PurchaseSessions


def stream_order_routing(
    spark: SparkSession, data_dir: str, increment_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Route each line of each incoming Raw order file to Silver or to quarantine."""
    inputs = read_inputs(spark, data_dir)
    lake = Lake.in_workspace(spark)
    for dates in _split_in_half(collect_batch_dates(inputs.orders)):
        lake.replace(ORDERS, inputs.only(dates).orders, dates)
        route_orders(
            lake, inputs.only, increment_bytes=increment_bytes
        ).awaitTermination()
    outputs = {"silver": SILVER, "quarentena": QUARANTINE}
    routed = union_by_name(
        lake.read(t).withColumn("destino", lit(name)) for name, t in outputs.items()
    )
    return routed.select(
        "destino",
        "data",
        *ORDERS.columns,
        "uf",
        "categoria",
        "valor_total",
        "motivo_rejeicao"
    )


def stream_gold_totals(
    spark: SparkSession, data_dir: str, increment_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Update Gold incrementally from the order stream."""
    inputs = read_inputs(spark, data_dir)
    lake = Lake.in_workspace(spark)
    start_query = partial(update_gold, lake, snapshots=inputs.only)
    _replay_extracts({ORDERS: inputs.orders}, start_query, increment_bytes)
    return lake.read(GOLD)


def stream_order_dedup(
    spark: SparkSession, data_dir: str, increment_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Deduplicate streaming order lines within and across batches."""
    deduplicator = OrderDeduplicator(create_workspace(spark, "distinct-orders"))
    _replay_extracts(
        {ORDERS: read_input(spark, data_dir, ORDERS)},
        deduplicator.start,
        increment_bytes,
    )
    return deduplicator.read()


def stream_rejection_alerts(
    spark: SparkSession, data_dir: str, increment_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Monitor the rejection rate over sliding three-day windows and flag spikes."""
    inputs = read_inputs(spark, data_dir)
    alerts = RejectionAlerts(create_workspace(spark, "alerts"))
    start_query = partial(alerts.start, snapshots=inputs.only)
    _replay_extracts({ORDERS: inputs.orders}, start_query, increment_bytes)
    return alerts.read()


def stream_late_customer_release(
    spark: SparkSession, data_dir: str, increment_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Hold orders with an unknown customer, releasing them if it appears within two weeks."""
    inputs = read_inputs(spark, data_dir)
    held_orders = HeldOrders(create_workspace(spark, "held-orders"))
    extracts = {ORDERS: inputs.orders, CUSTOMERS: inputs.customers}
    _replay_extracts(extracts, held_orders.start, increment_bytes, batch_by_batch=True)
    return held_orders.read()


def stream_purchase_sessions(
    spark: SparkSession, data_dir: str, increment_bytes: int = MICRO_BATCH_BYTES
) -> DataFrame:
    """Sessionize each customer's streaming purchases by the gaps between order dates."""
    inputs = read_inputs(spark, data_dir)
    sessions = PurchaseSessions(create_workspace(spark, "sessions"))
    start_query = partial(sessions.start, snapshots=inputs.only)
    _replay_extracts({ORDERS: inputs.orders}, start_query, increment_bytes)
    return sessions.read()


def _split_in_half(dates: Sequence[str]) -> list[Sequence[str]]:
    middle = len(dates) // 2
    return [half for half in (dates[:middle], dates[middle:]) if half]


def _replay_extracts(
    extracts: dict[Table, DataFrame],
    start_query: Callable[..., StreamingQuery],
    increment_bytes: int,
    newest_first: bool = False,
    batch_by_batch: bool = False,
) -> None:
    """Write `extracts` to Parquet landing folders in two rounds, running the query after each.

    Batches in a round share files, unless `batch_by_batch` is set to write them one at a time.
    """
    spark = next(iter(extracts.values())).sparkSession
    landing_dir = create_workspace(spark, "inbox")

    def write_batches(table: Table, dates: Sequence[str]) -> None:
        for date_group in zip(dates) if batch_by_batch else [dates]:
            batch_df = extracts[table].filter(col("ingest_date").isin(list(date_group)))
            batch_df.write.parquet((landing_dir / table.name).uri, "append")

    for dates in _split_in_half(
        sorted(collect_batch_dates(*extracts.values()), reverse=newest_first)
    ):
        run_concurrently(
            spark, *(partial(write_batches, table, dates) for table in extracts)
        )
        streams = (
            read_file_stream(landing_dir / t.name, t, "parquet", increment_bytes)
            for t in extracts
        )
        start_query(*streams).awaitTermination()
