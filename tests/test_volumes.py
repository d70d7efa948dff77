"""Test that query plans avoid unnecessary joins, shuffles and broadcasts on large inputs."""

import io
import random
from contextlib import redirect_stdout
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from ordermill.analytics.gold_views import compute_subtotals
from ordermill.analytics.queries import sales_at_order_date_price
from ordermill.maintenance.compaction import compact_silver
from ordermill.models import anomalies
from ordermill.operators.bloom import bloom_prefilter, split_by_bloom_filter
from ordermill.operators.lookup import HotKeys, lookup_join
from ordermill.plans.batch import store_gold
from ordermill.plans.layers import (
    get_rejected_orders,
    rejects_and_sales,
    build_sales_fact,
)
from ordermill.plans.shortcuts import build_partial_lake
from ordermill.quality.queries import rejected_revenue_estimate
from ordermill.sources.tables import GOLD, QUARANTINE, SILVER
from ordermill.sources.workspace import materialize
from ordermill.streaming.sessions import PurchaseSessions
from tests import shop
from tests.comparing import assert_same_rows
from tests.shop import DAY, NEXT_DAY


def explain_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def find_shuffles(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "- Exchange " in line]


@pytest.fixture
def written(monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__
    lock = Lock()

    def init_spy(writer, df):
        with lock:
            plans.append(explain_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", init_spy)
    return plans


@pytest.fixture
def sampled(monkeypatch) -> list[str]:
    """Record the physical plan of every DataFrame evaluated for hot key detection."""
    plans, original_find = [], HotKeys._find

    def find_spy(hot_keys):
        plans.append(explain_plan(hot_keys._rows))
        return original_find(hot_keys)

    monkeypatch.setattr(HotKeys, "_find", find_spy)
    return plans


@pytest.fixture
def broadcast(monkeypatch) -> list[int]:
    """Record the row count of every DataFrame passed to `F.broadcast`."""
    row_counts, original_broadcast = [], F.broadcast

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    return row_counts


def make_sales_from_orders(spark, orders: list[tuple[str, list[str]]]):
    order_lines = [
        {"pedido_id": f"P{n}", "cliente_id": customer_id, "product_id": product_id}
        for n, (customer_id, product_ids) in enumerate(orders)
        for product_id in product_ids
    ]
    return shop.make_sales(spark, order_lines)


def test_bloom_filter_split_preserves_all_rows(spark):
    candidates, unmatched = split_by_bloom_filter(
        spark.range(20_000), spark.range(5000), ["id"]
    )
    assert_same_rows(candidates.union(unmatched), spark.range(20_000))
    assert unmatched.filter("id < 5000").isEmpty() and candidates.count() < 5050


def test_compaction_neither_shuffles_nor_sorts(spark, lake, written):
    dates = [DAY, NEXT_DAY, "1/2: 3%"]
    sales = shop.make_sales(
        spark, [{"pedido_id": f"P{n}", "data": dates[n % 3]} for n in range(90)]
    )
    sales.repartition(4).write.parquet(lake.folder(SILVER).uri, partitionBy="data")
    written.clear()
    report = compact_silver(lake)
    assert written and not [
        plan for plan in written if find_shuffles(plan) or "Sort" in plan
    ]
    assert_same_rows(
        report.select("data", "arquivos_depois"), [(date, 1) for date in dates]
    )
    assert_same_rows(lake.read(SILVER), sales)


def test_new_lake_reuses_cached_joins_for_quarantine_and_silver(
    sample, as_if_large, written
):
    lake = build_partial_lake(sample, QUARANTINE, SILVER)
    assert len(written) == 2 and all("InMemoryTableScan" in plan for plan in written)
    assert_same_rows(lake.read(QUARANTINE), get_rejected_orders(sample))
    assert_same_rows(lake.read(SILVER), build_sales_fact(sample))


def test_each_snapshot_is_shuffled_once(sample, as_if_large):
    with rejects_and_sales(sample) as (_, sales):
        assert len(find_shuffles(explain_plan(sales))) == 4


def test_repricing_does_not_recompute_joins(spark, rough_dir, as_if_large, sampled):
    sales_at_order_date_price(spark, rough_dir)
    assert sampled and not any("Join" in plan for plan in sampled)


def test_bloom_prefilter_broadcasts_far_fewer_rows_than_keys(spark, broadcast):
    candidates = bloom_prefilter(
        spark.range(2_999_000, 3_010_000), spark.range(3_000_000), ["id"]
    )
    assert 1000 == candidates.filter("id < 3000000").count() > candidates.count() - 50
    assert max(broadcast) < 600_000


def test_subtotals_do_not_expand_rows_per_grouping_set(spark):
    rows = [{}, {}, {"categoria": "Luz"}, {"uf": "RJ", "pedido_id": None}, {"uf": None}]
    totals = compute_subtotals(shop.make_sales(spark, rows))
    assert "Expand" not in explain_plan(totals)
    assert_same_rows(
        totals.drop("data"),
        [
            ("uf_categoria", "SP", "Casa", 2, 20.0, 1, 20.0),
            ("uf_categoria", "SP", "Luz", 1, 10.0, 1, 10.0),
            ("uf_categoria", "RJ", "Casa", 1, 10.0, 0, None),
            ("uf", "SP", None, 3, 30.0, 1, 30.0),
            ("uf", "RJ", None, 1, 10.0, 0, None),
            ("categoria", None, "Casa", 3, 30.0, 1, 30.0),
            ("categoria", None, "Luz", 1, 10.0, 1, 10.0),
            ("total", None, None, 4, 40.0, 1, 40.0),
        ],
    )


def test_salted_join_does_not_shuffle_extra_hash_column(spark, as_if_large):
    df = spark.range(1000).select("id", greatest("id", lit(500)).alias("key"))
    joined = lookup_join(df, spark.range(1000).toDF("key"), ["key"])
    assert "hashpartitioning((hash(key" in find_shuffles(explain_plan(joined))[0]
    assert_same_rows(joined, df.select("key", "id"))


def test_scored_lines_are_materialized_without_product_statistics(spark, monkeypatch):
    materialized_types = []

    def materialize_spy(df):
        if "pedido_id" in df.columns:
            materialized_types.extend(dtype for _, dtype in df.dtypes)
        return materialize(df)

    monkeypatch.setattr(anomalies, "materialize", materialize_spy)
    rows = [{"pedido_id": f"P{n}", "quantidade": 1 if n else 500} for n in range(20)]
    scores = anomalies.score_orders(shop.make_sales(spark, rows))
    assert_same_rows(
        scores.filter("suspeito").select("pedido_id", "motivo"), [("P0", "quantidade")]
    )
    assert materialized_types and not any(
        t.startswith("struct") for t in materialized_types
    )


def test_sessionization_shuffles_by_order_id_once(spark, folder):
    schema = (
        "cliente_id string, pedido_id string, dia string, linhas bigint, receita double"
    )
    days = [
        ("P1", "2026-09-01"),
        ("P1", "2026-09-01"),
        ("P1", "2026-09-03"),
        (None, "2026-09-04"),
    ]
    ledger = shop.make_df(spark, schema, [("C1", *day, 1, 5.0) for day in days])
    ledger = materialize(ledger.withColumn("dia", col("dia").cast("date")))
    sessions = PurchaseSessions(folder)._group(ledger)
    assert (
        sum("pedido_id" in shuffle for shuffle in find_shuffles(explain_plan(sessions)))
        == 1
    )
    assert_same_rows(sessions.drop("inicio", "fim"), [("C1", 4, 1, 20.0)])


def test_rejected_revenue_estimate_does_not_recompute_joins(
    spark, rough_dir, as_if_large, sampled
):
    rejected_revenue_estimate(spark, rough_dir)
    assert sampled and not any("Join" in plan for plan in sampled)


def test_store_gold_shuffles_order_ids_without_partial_sums(spark, lake, written):
    lake.replace(
        SILVER, shop.make_sales(spark, [{}, {}, {"uf": "RJ", "pedido_id": None}])
    )
    store_gold(lake, [DAY])
    nodes = [line.partition("functions=") for line in written[-1].splitlines()]
    assert not [
        keys
        for keys, _, functions in nodes
        if "pedido_id" in keys and "sum" in functions
    ]
    assert_same_rows(
        lake.read(GOLD),
        [("SP", "Casa", 2, 20.0, 1, 20.0, DAY), ("RJ", "Casa", 1, 10.0, 0, None, DAY)],
    )


def test_customer_join_runs_before_product_join(sample, as_if_large):
    with rejects_and_sales(sample) as (_, sales):
        last, first = [
            line for line in explain_plan(sales).splitlines() if "SortMergeJoin" in line
        ]
    assert "cliente_id" in first and "product_id" in last
