"""Tests for compaction and repair, including reruns and recovery after interruption."""

import datetime

import pytest
from ordermill.maintenance import compaction
from ordermill.maintenance.repair import StillDivergent, repair_divergent_batches
from ordermill.plans.audit import compute_batch_metrics
from ordermill.plans.batch import rerun_resent, store_batches
from ordermill.sources.lake import Lake
from ordermill.sources.storage import Location
from ordermill.sources.tables import GOLD, QUARANTINE, SILVER
from tests import shop
from tests.comparing import assert_same_rows
from tests.shop import DAY, NEXT_DAY, THIRD_DAY


@pytest.fixture
def fragmented(spark, lake) -> list:
    """Append three times to two batches and once to a third, then return the stored rows."""
    for index, dates in enumerate(
        [[DAY, NEXT_DAY, THIRD_DAY], [DAY, NEXT_DAY], [DAY, NEXT_DAY]]
    ):
        rows = [
            {"data": date, "pedido_id": order_id}
            for date in dates
            for order_id in ("P1", None)
        ]
        lake.append_once(SILVER, shop.make_sales(spark, rows), f"append-{index}")
    return lake.read(SILVER).collect()


def test_compaction_preserves_rows_and_skips_compact_batches(lake, fragmented):
    mtimes_before = shop.get_file_mtimes(lake.batch_folders(SILVER)[THIRD_DAY].uri)
    assert_same_rows(
        compaction.compact_silver(lake),
        [
            (DAY, 6, 1, 60.0, 3, 1),
            (NEXT_DAY, 6, 1, 60.0, 3, 1),
            (THIRD_DAY, 2, 1, 20.0, 1, 1),
        ],
    )
    assert_same_rows(lake.read(SILVER), fragmented)
    assert len(lake.read(SILVER).inputFiles()) == 3
    assert (
        shop.get_file_mtimes(lake.batch_folders(SILVER)[THIRD_DAY].uri) == mtimes_before
    )


def test_large_batch_is_compacted_into_multiple_files(spark, lake, tmp_path):
    sales_df = shop.make_sales(spark, [{"pedido_id": f"P{n}"} for n in range(6000)])
    sales_df.repartition(12).write.parquet(lake.folder(SILVER).uri, partitionBy="data")
    stored_bytes = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    report = compaction.compact_silver(lake, target_bytes=stored_bytes // 3 + 1).first()
    assert (report.arquivos_antes, report.arquivos_depois) == (12, 3)
    assert_same_rows(lake.read(SILVER), sales_df)


def test_compaction_interrupted_between_renames_preserves_rows(
    lake, fragmented, crash_once
):
    crash_once(
        Location, "move_to", lambda _, target: f"{SILVER.folder}/data=" in target.uri
    )
    with pytest.raises(InterruptedError):
        compaction.compact_silver(lake)
    assert_same_rows(lake.read(SILVER), fragmented)
    compaction.compact_silver(lake)
    assert_same_rows(lake.read(SILVER), fragmented)
    assert len(lake.read(SILVER).inputFiles()) == 3


def test_compaction_keeps_original_files_on_row_count_mismatch(
    lake, fragmented, monkeypatch
):
    def drop_rows(lake: Lake, file_counts: dict):
        return lake.read(SILVER).dropna(subset="pedido_id")

    monkeypatch.setattr(compaction, "_dealt_into_files", drop_rows)
    with pytest.raises(RuntimeError, match="number of rows"):
        compaction.compact_silver(lake)
    assert_same_rows(lake.read(SILVER), fragmented)


def test_compaction_retry_preserves_intervening_batch_rerun(
    lake, sample, fragmented, crash_once
):
    crash_once(
        Location, "move_to", lambda _, target: f"{SILVER.folder}/data=" in target.uri
    )
    with pytest.raises(InterruptedError):
        compaction.compact_silver(lake)
    store_batches(lake, sample, [DAY])
    compaction.compact_silver(lake)
    assert_same_rows(compute_batch_metrics(lake, [DAY]), [(DAY, 15, 10, 5, 8, 28960.0)])
    assert lake.read(SILVER, [NEXT_DAY]).count() == 6


def test_repair_resumes_after_interruption_and_raises_on_missing_rows(
    spark, lake, crash_once
):
    store_batches(
        lake, shop.make_inputs(spark, customers=shop.CUSTOMER_ROWS * 2), [DAY]
    )
    crash_once(Lake, "replace", lambda _, table, *args: table is GOLD)
    with pytest.raises(InterruptedError):
        repair_divergent_batches(lake)
    assert repair_divergent_batches(lake) == [DAY]
    assert_same_rows(compute_batch_metrics(lake), [(DAY, 15, 10, 5, 8, 28960.0)])
    mtimes_before_rerun = shop.get_file_mtimes(lake.root.uri)
    assert (
        repair_divergent_batches(lake) == []
        and shop.get_file_mtimes(lake.root.uri) == mtimes_before_rerun
    )

    lake.replace(QUARANTINE, lake.read(QUARANTINE).limit(1), [DAY])
    with pytest.raises(StillDivergent):
        repair_divergent_batches(lake)
