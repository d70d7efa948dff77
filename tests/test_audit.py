"""Tests for the catalog and for audits and reports on stored layers."""

import os
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from ordermill.plans import audit, queries
from ordermill.plans.batch import rerun_resent, store_batches
from ordermill.quality.balance import reconcile_gold, find_unreconciled_orders
from ordermill.sources.catalog import Catalog
from ordermill.sources.lake import Lake
from ordermill.sources.tables import GOLD, ORDERS, QUARANTINE, SILVER
from tests import shop
from tests.comparing import assert_same_rows, select
from tests.shop import DAY, NEXT_DAY


@pytest.fixture
def catalog(spark, lake, sample) -> Catalog:
    store_batches(lake, sample, [DAY])
    registered_catalog = Catalog(spark, f"test_{uuid4().hex}")
    registered_catalog.register(lake)
    return registered_catalog


def local_path(uri: str) -> Path:
    return Path(unquote(urlparse(uri).path))


def test_reregistering_and_dropping_tables_preserves_files(
    spark, lake, catalog, tmp_path
):
    mtimes_before = shop.get_file_mtimes(tmp_path)
    catalog.register(lake)
    tables = spark.catalog.listTables(catalog.namespace)
    assert [table.tableType for table in tables] == ["EXTERNAL"] * 6
    assert catalog.read(ORDERS).count() == 15
    spark.sql(f"DROP NAMESPACE {catalog.namespace} CASCADE")
    assert shop.get_file_mtimes(tmp_path) == mtimes_before


def test_registers_relative_root_with_special_characters(spark, sample, tmp_path):
    root = tmp_path / "the shop's lake"
    root.mkdir()
    lake = Lake(spark, os.path.relpath(root))
    catalog = Catalog(spark, "relative")
    lake.replace(ORDERS, sample.orders)
    catalog.register(lake)
    assert_same_rows(catalog.read(ORDERS), sample.orders)


def test_partition_discovery_finds_new_and_replaced_batches(spark, lake, catalog):
    store_batches(lake, shop.make_inputs(spark, dates=[NEXT_DAY]), [NEXT_DAY])
    assert_same_rows(audit.reconcile(catalog), [(DAY, 15, 10, 5, 15, "OK")])
    rerun_resent(lake, shop.batches(spark, ORDERS, {DAY: shop.INVALID_ORDERS}))
    catalog.discover_batches()
    assert_same_rows(
        audit.reconcile(catalog),
        [(DAY, 5, 0, 5, 5, "OK"), (NEXT_DAY, 15, 10, 5, 15, "OK")],
    )


def test_all_reconciliations_detect_missing_silver_rows(lake, sample):
    store_batches(lake, sample, [DAY])
    lake.replace(SILVER, lake.read(SILVER).filter("pedido_id <> 'P002'"))
    sales_df = lake.read(SILVER)
    assert_same_rows(
        audit.reconcile(lake, [DAY, NEXT_DAY]),
        [(DAY, 15, 9, 5, 14, "DIVERGENCIA"), (NEXT_DAY, 0, 0, 0, 0, "OK")],
    )
    unreconciled_df = find_unreconciled_orders(
        lake.read(ORDERS), sales_df, lake.read(QUARANTINE)
    )
    assert_same_rows(unreconciled_df, [(DAY, "P002", 1, 0, 0, -1)])
    assert (
        reconcile_gold(sales_df, lake.read(GOLD)).first().conciliacao == "DIVERGENCIA"
    )


def test_orders_are_sorted_by_code_point_with_nulls_last(spark, lake):
    ids = ["10", "9", "B", "a", "é", "\uff21", "🛒", None]
    rows = [(order_id, "C", "A", 1, None) for order_id in reversed(ids)]
    lake.replace(ORDERS, shop.batches(spark, ORDERS, {DAY: rows, NEXT_DAY: rows}))
    assert [
        row.pedido_id for row in audit.read_sorted_batch(lake, ORDERS, DAY).collect()
    ] == ids


def test_audit_writes_ten_sorted_reports_without_modifying_layers(
    catalog, folder, tmp_path, as_if_large
):
    layer_mtimes = shop.get_file_mtimes(tmp_path)
    counts = {
        row[0]: row[1:]
        for row in audit.run_audit(catalog, DAY, folder / "results").collect()
    }
    assert len(counts) == 10 and counts["browse_silver"] == (10, None)
    assert layer_mtimes.items() <= shop.get_file_mtimes(tmp_path).items()

    def read_report(report: str) -> list[tuple]:
        files = sorted((tmp_path / "results" / report).glob("*.parquet"))
        return [
            tuple(row.values())
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]

    assert read_report("gold_revenue_ranking") == shop.GOLD_BY_REVENUE
    assert read_report("browse_gold") == [
        (*row, DAY) for row in sorted(shop.GOLD_BY_REVENUE)
    ]
    assert read_report("browse_raw_orders") == [(*row, DAY) for row in shop.ORDER_ROWS]
    assert [row[0] for row in read_report("rejection_report")] == [
        row[0] for row in shop.INVALID_ORDERS
    ]
    assert read_report("reconciliation_report") == [(DAY, 15, 10, 5, 15, "OK")]
    for report, table in audit.FILE_AUDITS.items():
        files = sorted((tmp_path / table.folder).glob("*/part-*"))
        assert [(local_path(uri), size) for uri, size in read_report(report)] == [
            (file, file.stat().st_size) for file in files
        ]
        assert counts[report] == (None, len(files))


def test_audit_run_counts_rows_in_latest_batch(spark, rough_dir):
    [(raw_count, silver_count, rejected_count, gold_count)] = select(
        rough_dir, "SELECT * EXCLUDE (data) FROM batches WHERE data = (FROM newest)"
    )
    counts_df = queries.lake_audit_run(spark, rough_dir).select("consulta", "linhas")
    assert dict(counts_df.collect()) == {
        "browse_raw_orders": raw_count,
        "browse_quarantine": rejected_count,
        "browse_silver": silver_count,
        "browse_gold": gold_count,
        "rejection_report": rejected_count,
        "gold_revenue_ranking": gold_count,
        "reconciliation_report": 1,
        **dict.fromkeys(audit.FILE_AUDITS),
    }


def test_file_audit_matches_storage(spark, rough_dir):
    batches = queries.file_audit(spark, rough_dir).collect()
    row_counts = select(
        rough_dir, "SELECT tabela, data, count(*) FROM stored_rows GROUP BY ALL"
    )
    audited_tables = {table.name for table in audit.FILE_AUDITS.values()}
    assert_same_rows(
        [batch[:3] for batch in batches],
        [row for row in row_counts if row[0] in audited_tables],
    )
    for batch in batches:
        files = [local_path(file.caminho_s3) for file in batch.arquivos]
        sizes = [file.stat().st_size for file in files]
        assert files == sorted(files[0].parent.glob("part-*"))
        assert [file.tamanho_bytes for file in batch.arquivos] == sizes
        assert (batch.qtd_arquivos, batch.total_bytes) == (len(files), sum(sizes))
