"""Join and partitioning heuristics based on input size. None of them triggers a Spark job."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

# Compressed files in this range hold many rows, but Spark reads them in only one or a few tasks.
_SMALL_INPUT_BYTES_RANGE = range(1024 * 1024, 16 * 1024 * 1024)
_MAX_SMALL_INPUT_PARTITIONS = 32
# Hash joins cannot spill, so cap the total build side at this multiple of the broadcast threshold.
_HASH_JOIN_THRESHOLD_MULTIPLIER = 12


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the files and other sources of `rows` from plan statistics."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_large(rows: DataFrame) -> bool:
    """Return whether the sources of `rows` are large enough to keep many tasks busy."""
    return estimate_input_bytes(rows) >= _SMALL_INPUT_BYTES_RANGE.stop


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the total input size of `rows` is within the broadcast threshold."""
    return estimate_input_bytes(rows) <= _broadcast_threshold(rows)


def fits_hash_join(rows: DataFrame) -> bool:
    """Return whether a partition of `rows` fits in task memory, even with a third of the data."""
    multiplier = min(get_shuffle_partitions(rows), _HASH_JOIN_THRESHOLD_MULTIPLIER)
    return estimate_input_bytes(rows) <= multiplier * _broadcast_threshold(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Evenly repartition an input that is too small to be split but too large for one core.

    Rows read directly from Parquet are partitioned by row index, avoiding the sort that round-robin
    partitioning needs to be deterministic. Inputs of any other size are returned without a shuffle.
    """
    if estimate_input_bytes(rows) not in _SMALL_INPUT_BYTES_RANGE:
        return rows
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism, _MAX_SMALL_INPUT_PARTITIONS
    )
    metadata_columns = rows._jdf.queryExecution().analyzed().metadataOutput()
    if (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().catalogString()
    ):
        return rows.repartition(num_partitions, shiftright("_metadata.row_index", 8))
    return rows.repartition(num_partitions)


def _broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
