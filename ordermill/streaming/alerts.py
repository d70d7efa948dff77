"""Rejection rate monitoring over sliding windows of order dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, date_sub, datediff, explode
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.dates import order_day, strict_date
from ordermill.operators.frames import merge_totals
from ordermill.plans.layers import validate_orders
from ordermill.sources.inputs import Inputs
from ordermill.sources.state import StateTable
from ordermill.sources.storage import Location
from ordermill.streaming.increments import SnapshotLoader, for_each_order_micro_batch

_COUNT_TYPES = {"inicio": "date", "linhas": "bigint", "rejeitadas": "bigint"}


class RejectionAlerts:
    """Daily sliding windows, with `alerta` set while the rejection rate exceeds `alert_percent`.

    A line is dropped as late if it is dated more than `late_days` before its own batch. Unlike a
    watermark, this cutoff does not depend on what other data has arrived.
    """

    def __init__(
        self,
        folder: Location,
        window_days: int = 3,
        late_days: int = 28,
        alert_percent: int = 15,
    ):
        self.table = StateTable(
            folder, {**_COUNT_TYPES, "taxa": "double", "alerta": "boolean"}
        )
        self.window_days = window_days
        self.late_days = late_days
        self.alert_percent = alert_percent

    def start(
        self, orders: DataFrame, snapshots: SnapshotLoader, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that publishes the updated windows after each micro-batch of `orders`."""
        return for_each_order_micro_batch(
            orders, snapshots, self.table.folder, self._add, interval
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _add(self, inputs: Inputs, change_id: str) -> None:
        if change_id in self.table.changes():
            return
        window_starts = array(
            *(date_sub("dia", offset) for offset in range(self.window_days))
        )
        new_counts = (
            validate_orders(inputs)
            .groupBy("data", "data_pedido")
            .agg(
                count("*").alias("linhas"), count("motivo_rejeicao").alias("rejeitadas")
            )
            .withColumn("dia", order_day())
            .filter(datediff(strict_date("data"), "dia") <= self.late_days)
            .select(explode(window_starts).alias("inicio"), "linhas", "rejeitadas")
        )
        total = col("linhas")
        rejected = col("rejeitadas")
        windows = merge_totals(
            [self.table.read().select(*_COUNT_TYPES), new_counts], ["inicio"]
        )
        metrics = {
            "taxa": rejected / total,
            "alerta": rejected * 100 > total * self.alert_percent,
        }
        self.table.write(change_id, windows.withColumns(metrics))
