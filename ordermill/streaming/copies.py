"""Streaming deduplication of order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from ordermill.session import default_settings
from ordermill.sources.state import StateTable
from ordermill.sources.storage import Location
from ordermill.sources.tables import ORDERS
from ordermill.streaming.increments import for_each_micro_batch

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class OrderDeduplicator:
    """Deduplicates order lines with no time limit. Lines with a null order id are always kept.

    Seen lines are tracked in Spark's state store, so a micro-batch's cost depends only on its size.
    The state never expires, so it is kept off-heap in RocksDB unless the session overrides this.
    """

    def __init__(self, folder: Location):
        self.table = StateTable(folder, ORDERS.types)

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start a query that appends the first occurrence of each line in `orders`.

        A streaming `dropDuplicates` shuffles every duplicate, so a heavily repeated line overloads
        one task. An aggregation combines duplicates before the shuffle. It tracks each line's first
        and last micro-batch timestamps, which are equal only while the line is new.
        """
        has_order_id = col("pedido_id").isNotNull()
        first_seen = (
            orders.filter(has_order_id)
            .withColumn("arrival", current_timestamp())
            .groupBy(*ORDERS.columns)
            .agg((F.min("arrival") == F.max("arrival")).alias("is_new"))
            .filter("is_new")
        )
        deduped = first_seen.drop("is_new").union(
            orders.filter(~has_order_id).select(*ORDERS.columns)
        )
        with default_settings(orders.sparkSession, _ROCKSDB_STATE_SETTINGS):
            return for_each_micro_batch(
                deduped, self.table.folder, self._append, interval
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(self, micro_batch: DataFrame, change_id: str) -> None:
        if change_id in self.table.changes():
            # A replayed micro-batch must still be computed, or its state would not be committed.
            micro_batch.write.format("noop").mode("append").save()
        else:
            self.table.write(change_id, micro_batch, part=change_id)
