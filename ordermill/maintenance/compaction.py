"""Compact Silver batches that appends have fragmented into many small files."""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from ordermill.functions.money import sum_money
from ordermill.operators.frames import create_literal_df, union_by_name
from ordermill.plans.audit import list_files_by_batch
from ordermill.sources.lake import Lake
from ordermill.sources.tables import SILVER

TARGET_BYTES = 128 * 1024 * 1024


def compact_silver(lake: Lake, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact each batch that has at least twice the target file count for its size.

    Returns each batch's row count, order count and revenue after compaction, along with its file
    counts before and after.

    New files are staged and their row counts validated before they are swapped in. The old files
    are kept under `_superseded`. Readers see every row even if a run is interrupted. There must be
    no concurrent writes to Silver.
    """
    lake.require_root()
    lake.finish_swap(SILVER)
    stats_before = _sizes(lake)
    target_counts = {
        date: math.ceil(stats.total_bytes / target_bytes)
        for date, stats in stats_before.items()
    }
    fragmented = {
        date: n
        for date, n in target_counts.items()
        if stats_before[date].qtd_arquivos >= 2 * n
    }
    stats_after = dict(stats_before)
    if fragmented:
        coalesced = {
            date: _dealt_into_files(lake, {date: n}) for date, n in fragmented.items()
        }
        staged = lake.stage_rewrites(SILVER, coalesced)
        staged_stats = _sizes(lake.staging(staged))
        for date in fragmented:
            if (
                date not in staged_stats
                or staged_stats[date].linhas != stats_before[date].linhas
            ):
                raise RuntimeError(
                    f"the compacted copy of {date} has another number of rows"
                )
        lake.swap_in(SILVER, staged)
        stats_after |= staged_stats

    file_counts = create_literal_df(
        lake.spark,
        {"data": "string", "arquivos_antes": "bigint", "arquivos_depois": "bigint"},
        (
            (date, stats.qtd_arquivos, stats_after[date].qtd_arquivos)
            for date, stats in stats_before.items()
        ),
    )
    batch_totals = (
        lake.read(SILVER)
        .groupBy("data")
        .agg(
            F.count("*").alias("linhas"),
            count_distinct("pedido_id").alias("qtd_pedidos"),
            sum_money("valor_total").cast("double").alias("receita"),
        )
    )
    return batch_totals.join(file_counts, "data")


def _sizes(lake: Lake) -> dict[str, Row]:
    return {
        stats.data: stats
        for stats in list_files_by_batch(lake, SILVER).drop("arquivos").collect()
    }


def _dealt_into_files(lake: Lake, file_counts: dict[str, int]) -> DataFrame:
    """Read the given batches, coalescing each to at most `file_counts[date]` partitions.

    Each partition reads a group of existing files sequentially, which avoids a shuffle.
    """
    return union_by_name(
        lake.read(SILVER, [date]).coalesce(count) for date, count in file_counts.items()
    )
