"""Streaming updates to quarantine, Silver, Gold and the customer master."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.maintenance.rollups import RunningGold
from ordermill.maintenance.upserts import CustomerMaster
from ordermill.plans.layers import rejects_and_sales, build_sales_fact
from ordermill.session import run_concurrently
from ordermill.sources.inputs import Inputs
from ordermill.sources.lake import Lake
from ordermill.sources.tables import GOLD, ORDERS, QUARANTINE, SILVER
from ordermill.streaming.increments import (
    MICRO_BATCH_BYTES,
    SnapshotLoader,
    read_file_stream,
    for_each_micro_batch,
    for_each_order_micro_batch,
)


def route_orders(
    lake: Lake,
    snapshots: SnapshotLoader,
    interval: str | None = None,
    increment_bytes: int = MICRO_BATCH_BYTES,
) -> StreamingQuery:
    """Append each line of each new Raw order file to Silver or to quarantine, exactly once.

    This replaces the batch job: a lake's orders must be processed by only one of the two.
    A batch's snapshots must be stored before its orders arrive.
    """
    lake.require_root()

    def route_micro_batch(inputs: Inputs, change_id: str) -> None:
        with rejects_and_sales(inputs) as (rejects, sales):
            run_concurrently(
                lake.spark,
                partial(lake.append_once, QUARANTINE, rejects, f"routing-{change_id}"),
                partial(lake.append_once, SILVER, sales, f"routing-{change_id}"),
            )

    orders = read_file_stream(
        lake.folder(ORDERS), ORDERS, ORDERS.format, increment_bytes
    )
    folder = lake.root / "_streams/routing"
    return for_each_order_micro_batch(
        orders, snapshots, folder, route_micro_batch, interval
    )


def update_gold(
    lake: Lake,
    orders: DataFrame,
    snapshots: SnapshotLoader,
    interval: str | None = None,
) -> StreamingQuery:
    """Overwrite the Gold partitions affected by each micro-batch of `orders`."""
    lake.require_root()
    folder = lake.root / "_streams/gold"
    running_gold = RunningGold(folder, period="data")

    def merge_micro_batch(inputs: Inputs, change_id: str) -> None:
        running_gold.merge(build_sales_fact(inputs), change_id)
        dates = sorted(running_gold.periods().get(change_id, ()))
        lake.replace(GOLD, running_gold.read(dates), dates)

    return for_each_order_micro_batch(
        orders, snapshots, folder, merge_micro_batch, interval
    )


def update_customer_master(
    master: CustomerMaster, customers: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Upsert each micro-batch of customer snapshots, which may arrive in any order."""
    return for_each_micro_batch(customers, master.table.folder, master.merge, interval)
