"""File stream sources and `foreachBatch` helpers for idempotent micro-batch processing."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.operators.frames import collect_batch_dates
from ordermill.sources.inputs import Inputs
from ordermill.sources.storage import Location
from ordermill.sources.tables import Table

# Loads customers and products for the given batch dates, e.g. `Lake.raw_inputs` or `Inputs.only`.
SnapshotLoader = Callable[[Sequence[str]], Inputs]

# Approximate micro-batch size when processing a backlog. Limits reprocessing after a crash.
MICRO_BATCH_BYTES = 256 * 1024**3


def read_file_stream(
    folder: Location,
    table: Table,
    file_format: str,
    increment_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Return a stream that reads each new file in `folder` once."""
    folder.make_folder()
    # By default Spark skips files more than a week older than the newest file it has seen.
    options = {"maxBytesPerTrigger": increment_bytes, "maxFileAge": "36500d"}
    reader = folder.spark.readStream.options(**options)
    return replace(table, format=file_format).load(reader, folder.uri)


def for_each_micro_batch(
    stream: DataFrame,
    folder: Location,
    handler: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `handler` with each micro-batch and its change id.

    On restart, an interrupted micro-batch is replayed with the same id. The checkpoint is stored
    in `folder`. The query triggers at each `interval`, such as "1 minute"; without one, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: handler(df, f"increment-{batch_id}"))
        .trigger(**trigger)
        .start(checkpointLocation=(folder / "checkpoint").uri)
    )


def for_each_order_micro_batch(
    orders: DataFrame,
    snapshots: SnapshotLoader,
    folder: Location,
    handler: Callable[[Inputs, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Run `for_each_micro_batch` on order lines, loading the snapshots for their batch dates.

    A stream-static join would scan every stored snapshot for each micro-batch, miss snapshots that
    land after the query starts, and send all rows for a hot customer key to one task.
    """

    def process_with_snapshots(micro_batch: DataFrame, change_id: str) -> None:
        # Cache to parse the files once for date collection, hot key detection and the handler.
        micro_batch.persist()
        try:
            handler(
                snapshots(collect_batch_dates(micro_batch))._replace(
                    orders=micro_batch
                ),
                change_id,
            )
        finally:
            micro_batch.unpersist()

    return for_each_micro_batch(orders, folder, process_with_snapshots, interval)
