"""Test that streaming results are consistent across micro-batches, crashes and restarts."""

import datetime
from functools import partial

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from ordermill.plans.batch import land_raw
from ordermill.plans.layers import get_rejected_orders, build_sales_fact
from ordermill.sources.lake import Lake
from ordermill.sources.storage import Journal
from ordermill.sources.tables import CUSTOMERS, GOLD, ORDERS, QUARANTINE, SILVER
from ordermill.streaming.alerts import RejectionAlerts
from ordermill.streaming.copies import OrderDeduplicator
from ordermill.streaming.increments import read_file_stream
from ordermill.streaming.late_customers import HeldOrders
from ordermill.streaming.layers import route_orders, update_gold
from ordermill.streaming.sessions import PurchaseSessions
from tests import shop
from tests.comparing import EXTRACTS, assert_same_rows
from tests.shop import DAY, NEXT_DAY


class Inbox:
    """A landing directory that tests append Parquet files to and read as a file stream."""

    def __init__(self, folder, table):
        self.folder = folder / f"inbox-{table.name}"
        self.table = table

    def drop(self, rows_by_date: dict[str, list]) -> None:
        df = shop.batches(self.folder.spark, self.table, rows_by_date)
        df.coalesce(1).write.parquet(self.folder.uri, "append")

    def stream(self):
        return read_file_stream(self.folder, self.table, "parquet")


@pytest.fixture
def orders(folder) -> Inbox:
    return Inbox(folder, ORDERS)


@pytest.fixture
def run_with_crash(monkeypatch):
    """Crash a query between its first write and the checkpoint commit, then restart it."""

    def run(start_query) -> None:
        original_append = Journal.append

        def append_and_crash(journal, record):
            original_append(journal, record)
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch:
            patch.setattr(Journal, "append", append_and_crash)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def september(day: int) -> datetime.date:
    return datetime.date(2026, 9, day)


def test_routing_recovers_from_crash_between_quarantine_and_silver_writes(
    spark, lake, crash_once
):
    inputs = shop.make_inputs(spark, dates=[DAY, NEXT_DAY])
    start_query = partial(route_orders, lake, lake.raw_inputs)
    start_query().awaitTermination()
    land_raw(lake, inputs, [NEXT_DAY])
    crash_once(Lake, "append_once", lambda _, table, *args: table is SILVER)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_query().awaitTermination()
    assert lake.read(QUARANTINE).count() == 5 and lake.read(SILVER).isEmpty()

    land_raw(lake, inputs, [DAY])
    start_query().awaitTermination()
    assert_same_rows(lake.read(SILVER), build_sales_fact(inputs))
    assert_same_rows(lake.read(QUARANTINE), get_rejected_orders(inputs))


def test_routing_one_file_per_micro_batch_matches_batch_results(spark, lake):
    inputs = shop.make_inputs(spark, dates=[DAY, NEXT_DAY])
    lake.replace(ORDERS, inputs.orders)
    query = route_orders(lake, inputs.only, increment_bytes=1)
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    assert_same_rows(lake.read(SILVER), build_sales_fact(inputs))
    assert_same_rows(lake.read(QUARANTINE), get_rejected_orders(inputs))


def test_routing_processes_batches_landed_after_query_start(lake, sample):
    query = route_orders(lake, lake.raw_inputs, interval="200 milliseconds")
    try:
        land_raw(lake, sample._replace(orders=sample.orders.limit(0)), [DAY])
        lake.append_once(ORDERS, sample.orders.coalesce(1), "delivery")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(lake.read(SILVER), build_sales_fact(sample))


def test_gold_counts_each_order_once_across_micro_batches(
    lake, sample, orders, run_with_crash
):
    def start_query():
        return update_gold(lake, orders.stream(), sample.only)

    orders.drop({DAY: [("P1", "C001", "PR002", 1, None)]})
    start_query().awaitTermination()
    orders.drop({DAY: shop.INVALID_ORDERS})
    start_query().awaitTermination()
    orders.drop(
        {DAY: [("P1", "C001", "PR002", 2, None), ("P2", "C004", "PR002", 1, None)]}
    )
    run_with_crash(start_query)
    assert_same_rows(lake.read(GOLD), [("SP", "Informatica", 4, 480.0, 2, 240.0, DAY)])


def test_deduplicates_orders_after_crash(folder, orders, run_with_crash):
    deduplicator = OrderDeduplicator(folder / "distinct")
    line = ("P1", None, "", 1, None)
    changed_line = ("P1", None, "", 2, None)
    null_id_line = (None, "C", "A", 1, None)
    orders.drop({DAY: [line, line, null_id_line, null_id_line]})
    run_with_crash(lambda: deduplicator.start(orders.stream()))
    assert_same_rows(deduplicator.read(), [line, null_id_line, null_id_line])
    orders.drop({NEXT_DAY: [line, changed_line, null_id_line]})
    deduplicator.start(orders.stream()).awaitTermination()
    assert_same_rows(deduplicator.read(), [line, changed_line, *[null_id_line] * 3])


def test_late_reject_triggers_alerts_in_overlapping_windows(
    folder, sample, orders, run_with_crash
):
    alerts = RejectionAlerts(folder / "alerts")
    good = ("P", "C001", "PR001", 1, "2026-09-20")
    bad = ("P", "C001", "PR001", 0, "2026-09-20")
    orders.drop({DAY: [good] * 17 + [bad] * 3})
    alerts.start(orders.stream(), sample.only).awaitTermination()
    assert_same_rows(
        alerts.read(), [(september(day), 20, 3, 0.15, False) for day in (18, 19, 20)]
    )
    orders.drop({DAY: [bad, (*bad[:4], "2026-08-27")]})
    run_with_crash(lambda: alerts.start(orders.stream(), sample.only))
    assert_same_rows(
        alerts.read(), [(september(day), 21, 4, 4 / 21, True) for day in (18, 19, 20)]
    )


@pytest.mark.parametrize("arrival", [(0, 1, 2, 3), (1, 2, 3, 0), (3, 0, 1, 2)])
def test_held_orders_are_independent_of_arrival_order(
    folder, orders, run_with_crash, arrival
):
    held_orders = HeldOrders(folder / "held")
    customers = Inbox(folder, CUSTOMERS)
    buyers = [
        "known",
        "known late",
        "in time",
        "in time",
        "too late",
        "never",
        "",
        None,
    ]

    def make_customers(*ids: str) -> list[tuple]:
        return [(customer_id, None, None) for customer_id in ids]

    customer_deliveries = [
        (customers, {"2026-09-01": make_customers("known")}),
        (
            customers,
            {
                "2026-09-01": make_customers("known late"),
                "2026-09-15": make_customers("in time", "in time"),
            },
        ),
        (customers, {"2026-09-16": make_customers("in time", "too late")}),
    ]
    order_delivery = (
        orders,
        {"2026-09-01": [("P", buyer, "A", 1, None) for buyer in buyers]},
    )
    for index in arrival:
        inbox, rows_by_date = [order_delivery, *customer_deliveries][index]
        inbox.drop(rows_by_date)
        run_with_crash(lambda: held_orders.start(orders.stream(), customers.stream()))
    assert_same_rows(
        held_orders.read().select("cliente_id", "liberado_em"),
        [*[("in time", "2026-09-15")] * 2, ("too late", None), ("never", None)],
    )
    parts_before = held_orders.held.parts()
    customers.drop({"2026-09-16": make_customers("never")})
    held_orders.start(orders.stream(), customers.stream()).awaitTermination()
    assert held_orders.held.parts() == parts_before


def test_late_order_merges_two_sessions(folder, sample, orders, run_with_crash):
    sessions = PurchaseSessions(folder / "sessions")

    def make_order_batch(*lines: tuple) -> dict:
        return {
            DAY: [
                (order, "C001", "PR002", 1, str(september(day))) for order, day in lines
            ]
        }

    orders.drop(make_order_batch(("P0", 1), ("P1", 10), ("P1", 14), ("P1", 20)))
    sessions.start(orders.stream(), sample.only).awaitTermination()
    assert sessions.read().count() == 4
    parts_before = sessions.sessions.parts()
    orders.drop(make_order_batch(("P2", 12), (None, 12)))
    run_with_crash(lambda: sessions.start(orders.stream(), sample.only))
    rewritten_parts = dict(sessions.sessions.parts().items() - parts_before.items())
    assert sessions.sessions.read(rewritten_parts).count() == 1
    assert_same_rows(
        sessions.read().drop("cliente_id"),
        [
            (september(1), september(1), 1, 1, 120.0),
            (september(10), september(14), 4, 2, 480.0),
            (september(20), september(20), 1, 1, 120.0),
        ],
    )


@pytest.fixture(scope="module")
def scattered_dir(data_root, tmp_path_factory) -> str:
    """Write the first three batches of the smallest extracts, shuffled into two files per table."""
    output_dir = tmp_path_factory.mktemp("scattered")
    for name in (f"{extract}.parquet" for extract in EXTRACTS):
        date_filter = [("ingest_date", "<=", "2025-03-24")]
        table = pq.read_table(data_root / "sf0.001" / name, filters=date_filter)
        shuffled_indices = np.random.default_rng(1).permutation(len(table))
        (output_dir / name).mkdir()
        for i in range(2):
            pq.write_table(
                table.take(shuffled_indices[i::2]), output_dir / name / f"{i}.parquet"
            )
    return str(output_dir)
