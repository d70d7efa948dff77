"""Tests that erasure removes only the requested customers' names. All names are synthetic."""

from pathlib import Path

import pytest

from ordermill.cli import main
from ordermill.maintenance.erasure import NamesRemain, find_stale_copies, erase_names
from ordermill.plans.batch import store_batches
from ordermill.plans.layers import build_sales_fact
from ordermill.sources.lake import Lake
from ordermill.sources.tables import (
    CUSTOMERS,
    GOLD,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    SILVER,
)
from tests import shop
from tests.comparing import assert_same_rows
from tests.shop import DAY, NEXT_DAY

NAME = 'Ana, "a"\nLima'
SAME_NAME_CUSTOMERS = [("C002", NAME, "RJ"), ("c001", NAME, "MG"), (None, NAME, "PR")]
SNAPSHOTS = {
    DAY: [("C001", NAME, "SP"), ("C001", None, "SC"), *SAME_NAME_CUSTOMERS],
    NEXT_DAY: SAME_NAME_CUSTOMERS,
}


@pytest.fixture
def filled(spark, lake) -> Lake:
    inputs = shop.make_inputs(spark, dates=list(SNAPSHOTS))
    customers_df = shop.batches(spark, CUSTOMERS, SNAPSHOTS)
    store_batches(lake, inputs._replace(customers=customers_df), list(SNAPSHOTS))
    return lake


@pytest.fixture
def ids(spark):
    return shop.make_df(
        spark, "cliente_id string", [("C001",), ("C001",), ("",), (None,), ("C9",)]
    )


def test_erases_only_names_of_requested_customers(filled, ids, tmp_path):
    unaffected_folders = [
        filled.folder(table) for table in (ORDERS, PRODUCTS, QUARANTINE, GOLD)
    ]
    unaffected_folders += [
        filled.batch_folders(table)[NEXT_DAY] for table in (CUSTOMERS, SILVER)
    ]
    mtimes_before = [shop.get_file_mtimes(folder.uri) for folder in unaffected_folders]

    expected_report = [
        ("clientes_raw", DAY, 5, 3, 1, 1),
        ("clientes_raw", NEXT_DAY, 3, 3, 0, 0),
        ("fato_vendas", DAY, 6, 2, 2, 1),
        ("fato_vendas", NEXT_DAY, 2, 2, 0, 0),
    ]
    assert_same_rows(erase_names(filled, ids), expected_report)
    expected_customers = [
        ("C001", None, "SP"),
        ("C001", None, "SC"),
        *SAME_NAME_CUSTOMERS,
    ]
    assert_same_rows(
        filled.read(CUSTOMERS, [DAY]).drop("ingest_date"), expected_customers
    )
    assert_same_rows(filled.read(SILVER), build_sales_fact(filled.raw_inputs()))
    assert [
        shop.get_file_mtimes(folder.uri) for folder in unaffected_folders
    ] == mtimes_before

    mtimes_before_rerun = shop.get_file_mtimes(tmp_path)
    assert_same_rows(
        erase_names(filled, ids), [(*row[:4], 0, 0) for row in expected_report]
    )
    assert shop.get_file_mtimes(tmp_path) == mtimes_before_rerun


def test_cli_resumes_interrupted_erasure_and_lists_stale_copies(
    spark, filled, ids, tmp_path, crash_once, capsys
):
    ids.write.parquet(str(tmp_path / "ids"))
    crash_once(Lake, "swap_in", lambda lake, table, *args: table is CUSTOMERS)
    with pytest.raises(InterruptedError):
        erase_names(filled, ids)

    assert main(["erase", f"--root={tmp_path}", f"--customers={tmp_path / 'ids'}"]) == 1
    stale_copies = find_stale_copies(filled)
    assert len(stale_copies) == 3
    assert capsys.readouterr().err.splitlines()[-3:] == stale_copies
    [original_file] = [
        file for file in tmp_path.rglob("*.csv") if 'C001,"Ana' in file.read_text()
    ]
    assert set(original_file.parents) & set(map(Path, stale_copies))


def test_noop_rewrite_raises_incomplete_erasure_error(filled, ids, monkeypatch):
    monkeypatch.setattr(Lake, "replace", lambda *args: None)
    with pytest.raises(NamesRemain, match=DAY):
        erase_names(filled, ids)
