"""Late-arriving customers: hold orders until their customer appears in the customer stream."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    date_from_unix_date,
    lit,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import strict_date
from ordermill.operators.frames import collect_batch_dates, union_by_name
from ordermill.operators.lookup import lookup_join
from ordermill.sources.state import StateTable, part_name, split_part_name
from ordermill.sources.storage import Location
from ordermill.sources.tables import ORDERS
from ordermill.streaming.increments import for_each_micro_batch


class HeldOrders:
    """Order lines whose customer is missing from the snapshot of their own batch.

    `liberado_em` is the date of the first snapshot within `wait_days` with the customer, or null.

    A snapshot can span many files and has no completion marker, so a line's status is never final.
    Lines and snapshot entries are partitioned by day, and new snapshot rows cause the days they can
    affect to be recomputed. The table is therefore correct for all data received, however it was
    ordered or split, and a micro-batch touches only the affected days.
    """

    def __init__(self, folder: Location, wait_days: int = 14):
        self.folder = folder
        self.wait_days = wait_days
        self.listings = StateTable(
            folder / "listings", {"cliente_id": "string", "day": "int"}
        )
        self.held = StateTable(
            folder / "held",
            {**ORDERS.types, "ingest_date": "string", "liberado_em": "string"},
        )

    def start(
        self, orders: DataFrame, customers: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Process both streams in one query so that they share a checkpoint."""
        combined = union_by_name(
            [
                orders.withColumn("is_order", lit(True)),
                customers.select(
                    "cliente_id", "ingest_date", lit(False).alias("is_order")
                ),
            ]
        )
        valid = combined.filter(
            (col("cliente_id") != "") & strict_date("ingest_date").isNotNull()
        )
        return for_each_micro_batch(valid, self.folder, self._settle, interval)

    def read(self) -> DataFrame:
        return self.held.read()

    def _settle(self, micro_batch: DataFrame, change_id: str) -> None:
        if change_id in self.held.changes():
            return
        day = col("day")
        batch_day = unix_date(strict_date("ingest_date"))
        micro_batch = micro_batch.withColumn("day", batch_day)
        if change_id not in self.listings.changes():
            customers = micro_batch.filter(~col("is_order"))
            self.listings.write_parts(
                change_id, customers, part_name(lit(change_id), day)
            )

        new_orders = micro_batch.filter("is_order")
        part_keys = {part: split_part_name(part) for part in self.listings.parts()}
        snapshot_days = {
            int(d) for part_change, d in part_keys.values() if part_change == change_id
        }
        affected_days = self._within_reach(snapshot_days, -1).union(
            collect_batch_dates(new_orders, column="day")
        )
        lookup_days = self._within_reach(affected_days, 1)
        affected_parts = set(map(str, affected_days))
        listings = self.listings.read(
            {p for p, (_, d) in part_keys.items() if int(d) in lookup_days}
        )
        days_listed = listings.groupBy("cliente_id").agg(
            collect_set("day").alias("days_listed")
        )

        days_in_window = F.filter(
            "days_listed", lambda d: d.between(day, day + self.wait_days)
        )
        orders = union_by_name(
            [self.held.read(affected_parts).withColumn("day", batch_day), new_orders]
        )
        held_orders = (
            lookup_join(orders, days_listed, ["cliente_id"], "left")
            .withColumn("first", array_min(days_in_window))
            .filter(~col("first").eqNullSafe(day))
            .withColumn("liberado_em", date_from_unix_date("first").cast("string"))
        )
        self.held.write_parts(
            change_id, held_orders, day, affected_parts, gathered=True
        )

    def _within_reach(self, days: Iterable[int], direction: int) -> set[int]:
        return {
            day + direction * offset
            for day in days
            for offset in range(self.wait_days + 1)
        }
