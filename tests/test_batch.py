"""Tests for the batch job, reruns and backfills."""

import pytest

from ordermill.plans.audit import compute_batch_metrics
from ordermill.plans.backfill import BackfillStopped, backfill, get_completed_batches
from ordermill.plans.batch import (
    BatchFailed,
    BatchRefused,
    land_raw,
    rerun_resent,
    run_batch,
    run_batches,
    store_batches,
    today,
)
from ordermill.sources.inputs import Inputs
from ordermill.sources.lake import Lake
from ordermill.sources.tables import GOLD, ORDERS, PRODUCTS, QUARANTINE, SILVER
from tests import shop
from tests.comparing import assert_same_rows
from tests.shop import DAY, NEXT_DAY, THIRD_DAY

SAMPLE_METRICS = (15, 10, 5, 8, 28960.0)


def get_batch_file_mtimes(root, date: str) -> dict[str, int]:
    return {
        path: mtime
        for path, mtime in shop.get_file_mtimes(root).items()
        if f"={date}/" in path
    }


def test_undated_inputs_default_to_current_date(lake, sample):
    summary = run_batch(lake, Inputs(*(df.drop("ingest_date") for df in sample)))
    assert tuple(summary) == (today(), 15, 10, 5, 8, "OK")
    assert_same_rows(lake.read(GOLD).drop("data"), shop.GOLD_BY_REVENUE)


def test_missing_root_fails_before_any_write(spark, sample, tmp_path):
    with pytest.raises(FileNotFoundError):
        run_batch(Lake(spark, str(tmp_path / "mistyped")), sample, DAY)
    assert not list(tmp_path.iterdir())


def test_null_quantity_fails_batch_after_raw_ingestion(spark, lake, tmp_path):
    inputs = shop.make_inputs(
        spark, [*shop.ORDER_ROWS, ("P016", "C001", "PR001", None, None)]
    )
    with pytest.raises(BatchFailed) as exc_info:
        run_batch(lake, inputs, DAY)
    assert tuple(exc_info.value.summary) == (DAY, 16, None, None, None, "FALHA")
    assert sorted(path.name for path in tmp_path.iterdir()) == ["_staging", "raw"]
    assert {file.suffix for file in tmp_path.rglob("part-*")} == {".csv"}


def test_external_raw_files_allow_integer_quantities_in_decimal_format(
    lake, sample, tmp_path
):
    land_raw(lake, sample._replace(orders=sample.orders.limit(0)), [DAY])
    file = tmp_path / f"raw/pedidos/ingest_date={DAY}/pedidos.csv"
    file.parent.mkdir(parents=True)
    file.write_text(f"{','.join(ORDERS.columns)}\nP1,C001,PR002,2.0,\n")
    assert tuple(run_batch(lake, None, DAY)) == (DAY, 1, 1, 0, 1, "OK")
    assert lake.read(SILVER).first().valor_total == 240.0

    file.write_text(f"{','.join(ORDERS.columns)}\nP1,C001,PR002,2.7,\n")
    with pytest.raises(BatchFailed, match="FALHA"):
        run_batch(lake, None, DAY)


def test_duplicate_customer_fails_batch_but_keeps_written_layers(spark, lake):
    inputs = shop.make_inputs(
        spark, customers=shop.CUSTOMER_ROWS + shop.CUSTOMER_ROWS[:1]
    )
    with pytest.raises(BatchFailed) as exc_info:
        run_batch(lake, inputs, DAY)
    assert tuple(exc_info.value.summary) == (DAY, 15, 12, 5, 8, "DIVERGENCIA")
    assert lake.read(SILVER).count() == 12


def test_batch_without_orders_succeeds(lake, sample):
    assert tuple(run_batch(lake, sample, NEXT_DAY)) == (NEXT_DAY, 0, 0, 0, 0, "OK")


def test_inputs_missing_batch_date_do_not_overwrite_stored_batch(spark, lake, sample):
    run_batch(lake, sample, DAY)
    with pytest.raises(BatchRefused):
        run_batch(lake, shop.make_inputs(spark, dates=[NEXT_DAY]), DAY)
    assert_same_rows(compute_batch_metrics(lake), [(DAY, *SAMPLE_METRICS)])


def test_out_of_range_price_fails_only_affected_batch(spark, lake):
    overflow_rows = [(*row[:3], 1e37) for row in shop.PRODUCT_ROWS]
    products_df = shop.batches(
        spark, PRODUCTS, {DAY: overflow_rows, NEXT_DAY: shop.PRODUCT_ROWS}
    )
    inputs = shop.make_inputs(spark, dates=[DAY, NEXT_DAY])._replace(
        products=products_df
    )
    assert_same_rows(
        run_batches(lake, inputs, [DAY, NEXT_DAY]),
        [(DAY, 15, 10, 5, 0, "FALHA"), (NEXT_DAY, 15, 10, 5, 8, "OK")],
    )


def test_rerun_replaces_only_resent_batches(spark, lake, tmp_path):
    dates = [DAY, NEXT_DAY, THIRD_DAY]
    store_batches(lake, shop.make_inputs(spark, dates=dates), dates)
    mtimes_before = get_batch_file_mtimes(tmp_path, THIRD_DAY)
    resent_df = shop.batches(
        spark, ORDERS, {DAY: shop.VALID_ORDERS, NEXT_DAY: shop.INVALID_ORDERS}
    )
    for _ in range(2):
        assert rerun_resent(lake, resent_df) == [DAY, NEXT_DAY]
        assert_same_rows(
            compute_batch_metrics(lake),
            [
                (DAY, 10, 10, 0, 8, 28960.0),
                (NEXT_DAY, 5, 0, 5, 0, 0.0),
                (THIRD_DAY, *SAMPLE_METRICS),
            ],
        )
    assert get_batch_file_mtimes(tmp_path, THIRD_DAY) == mtimes_before


def test_interrupted_backfill_resumes_from_persisted_state(spark, lake, tmp_path):
    dates = [DAY, NEXT_DAY, THIRD_DAY]
    inputs = shop.make_inputs(spark, dates=["2026-01-01", *dates])
    with pytest.raises(BackfillStopped):
        backfill(
            lake,
            inputs,
            first=DAY,
            batches_per_step=1,
            should_stop=lambda step_dates, table: NEXT_DAY in step_dates
            and table is SILVER,
        )
    assert list(lake.batch_folders(QUARANTINE)) == [DAY, NEXT_DAY]
    assert list(lake.batch_folders(SILVER)) == [DAY]
    completed_batch_mtimes = get_batch_file_mtimes(tmp_path, DAY)

    restarted_lake = Lake(spark, str(tmp_path))
    assert backfill(restarted_lake, inputs, first=DAY) == [NEXT_DAY, THIRD_DAY]
    assert get_completed_batches(restarted_lake) == {DAY: 1, NEXT_DAY: 2, THIRD_DAY: 2}
    assert_same_rows(
        compute_batch_metrics(restarted_lake),
        [(date, *SAMPLE_METRICS) for date in dates],
    )
    assert get_batch_file_mtimes(tmp_path, DAY) == completed_batch_mtimes

    mtimes_before_rerun = shop.get_file_mtimes(tmp_path)
    assert backfill(restarted_lake, inputs, first=DAY) == []
    assert shop.get_file_mtimes(tmp_path) == mtimes_before_rerun
