"""Tests that large batches are written with little shuffle and spill. IDs and names are synthetic."""

import random
from collections.abc import Callable
from itertools import groupby
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, spark_partition_id

from ordermill.maintenance.erasure import erase_names
from ordermill.maintenance.repair import repair_divergent_batches
from ordermill.operators import blocks
from ordermill.operators.lookup import lookup_join
from ordermill.plans import queries
from ordermill.plans.audit import run_audit
from ordermill.plans.batch import store_batches, store_gold
from ordermill.plans.layers import (
    get_rejected_orders,
    rejects_and_sales,
    build_sales_fact,
    build_gold,
    build_gold_from_stored,
)
from ordermill.plans.shortcuts import build_partial_lake
from ordermill.sources.inputs import Inputs, read_inputs
from ordermill.sources.tables import GOLD, ORDERS, QUARANTINE, SILVER
from ordermill.streaming.layers import route_orders
from tests import shop
from tests.comparing import assert_same_rows
from tests.shop import DAY, NEXT_DAY

LINE_COUNT = 120_000


@pytest.fixture
def large(spark, as_if_large) -> Inputs:
    """Return one batch in which each of 20,000 customers orders six of 5,000 products."""

    def generate_df(row_count: int, **columns: str):
        select_exprs = (f"{expr} AS {name}" for name, expr in columns.items())
        return spark.range(row_count, numPartitions=2).selectExpr(
            *select_exprs, f"'{DAY}' AS ingest_date"
        )

    return Inputs(
        generate_df(
            LINE_COUNT,
            pedido_id="concat('P', id div 2)",
            cliente_id="concat('C', id div 2 * 7919 % 20000)",
            product_id="concat('PR', pmod(hash(id), 5000))",
            quantidade="1",
            data_pedido=f"'{DAY}'",
        ),
        generate_df(
            20_000,
            cliente_id="concat('C', id)",
            nome_cliente="concat('Ana ', id)",
            uf="'SP'",
        ),
        generate_df(
            5000,
            product_id="concat('PR', id)",
            nome_produto="'M'",
            categoria="'L'",
            preco="2d",
        ),
    )


@pytest.fixture
def in_blocks(monkeypatch, as_if_large) -> list[str]:
    """Force block joins for small batches and return a list recording each join's ID column."""
    monkeypatch.setattr(blocks, "_BATCH_ROWS", range(1, LINE_COUNT))
    monkeypatch.setattr(blocks, "_GROUP_ROWS", 100)
    monkeypatch.setattr(blocks, "_CHUNK_BYTES", 4000)
    join_keys = []
    original_join = blocks.BlockJoiner.join

    def spy_join(joiner, df, lookup_df, on, *args):
        join_keys.append(on[-1])
        return original_join(joiner, df, lookup_df, on, *args)

    monkeypatch.setattr(blocks.BlockJoiner, "join", spy_join)
    return join_keys


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for d in local_dirs
            for file in Path(d.getPath()).glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    job()
    return sum(file.stat().st_size for file in list_shuffle_files() - files_before)


def test_large_batch_write_stays_within_shuffle_budget(spark, lake, large):
    assert (
        measure_shuffle_bytes(spark, lambda: store_batches(lake, large, [DAY]))
        < 35 * LINE_COUNT
    )
    assert lake.read(SILVER).count() == LINE_COUNT


def test_block_join_produces_same_quarantine_and_silver(spark, rough_dir, in_blocks):
    inputs = read_inputs(spark, rough_dir)
    with rejects_and_sales(inputs) as (rejected_df, sales_df):
        assert_same_rows(rejected_df, get_rejected_orders(inputs))
        assert_same_rows(sales_df, build_sales_fact(inputs))
    assert in_blocks == ["cliente_id", "product_id"]


def test_block_join_distributes_skewed_key_and_matches_regular_join(spark, in_blocks):
    key_col = F.expr(
        "CASE WHEN id % 10 > 1 THEN 'hot' WHEN id % 10 = 1 THEN string(id) END"
    )
    batch_col = F.expr(
        f"CASE WHEN id > 20 THEN '{DAY}' WHEN id > 10 THEN '{NEXT_DAY}' END"
    )
    df = spark.range(2000, numPartitions=8).select(
        batch_col.alias("batch"), key_col.alias("key"), "id"
    )
    lookup_rows = [
        (DAY, "hot", 1),
        (DAY, "hot", 2),
        (DAY, "31", None),
        (DAY, None, 3),
        (None, "1", 4),
    ]
    lookup_df = shop.make_df(spark, "batch string, key string, n int", lookup_rows)
    join_keys = ["batch", "key"]
    joiner = blocks.BlockJoiner([df, lookup_df], "batch")
    joined_df = lookup_join(df, lookup_df, join_keys, "left", blocks=joiner)
    assert_same_rows(joined_df, df.join(lookup_df, join_keys, "left"))
    assert (
        joined_df.filter("key = 'hot'").select(spark_partition_id()).distinct().count()
        > 3
    )


def test_erasure_does_not_shuffle_sales_of_other_customers(spark, lake, large):
    lake.replace(SILVER, build_sales_fact(large), [DAY])
    customer_ids_df = shop.make_df(spark, "cliente_id string", [("C7",)])
    assert (
        measure_shuffle_bytes(spark, lambda: erase_names(lake, customer_ids_df))
        < LINE_COUNT
    )
    grouped_sales = lake.read(SILVER).groupBy(
        col("cliente_id") == "C7", isnull("nome_cliente")
    )
    assert_same_rows(
        grouped_sales.count(), [(True, True, 6), (False, False, LINE_COUNT - 6)]
    )


def test_repair_rebuilds_silver_with_block_joins(spark, lake, sample, in_blocks):
    store_batches(
        lake, shop.make_inputs(spark, customers=shop.CUSTOMER_ROWS * 2), [DAY]
    )
    in_blocks.clear()
    assert repair_divergent_batches(lake) == [DAY]
    assert in_blocks == ["cliente_id", "product_id"]
    assert_same_rows(lake.read(SILVER), build_sales_fact(sample))


@pytest.mark.parametrize("batches", [16, 40])
def test_large_write_uses_concurrent_writers_to_avoid_sort(
    spark, lake, monkeypatch, batches
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_save = DataFrameWriter.save

    def spy_save(writer, *args, **kwargs):
        writer_limits.append(int(writer._spark.conf.get(conf_key)))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    data_cols = (
        col("id").cast(data_type).alias(name)
        for name, data_type in ORDERS.types.items()
    )
    partition_col = (col("id") % batches).cast("string").alias("ingest_date")
    orders_df = (
        spark.range(3_000_000).filter("id < 200").select(*data_cols, partition_col)
    )
    lake.replace(ORDERS, orders_df)
    assert writer_limits[0] > 16 and spark.conf.get(conf_key, None) is None
    assert_same_rows(lake.read(ORDERS), orders_df)


def test_silver_without_quarantine_uses_block_joins(sample, in_blocks):
    lake = build_partial_lake(sample, ORDERS, SILVER, GOLD)
    assert in_blocks == ["cliente_id", "product_id"]
    assert_same_rows(lake.read(SILVER), build_sales_fact(sample))
    assert_same_rows(lake.read(GOLD).drop("data"), shop.GOLD_BY_REVENUE)


def test_large_batch_audit_stays_within_shuffle_budget(spark, large, monkeypatch):
    monkeypatch.setattr(queries, "read_inputs", lambda *args: large)
    reports = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: reports.append(queries.lake_audit_run(spark, ""))
    )
    assert shuffle_bytes < 60 * LINE_COUNT
    full_batch_reports_df = (
        reports[0].filter(col("linhas") == LINE_COUNT).select("consulta")
    )
    assert_same_rows(
        full_batch_reports_df, [("browse_raw_orders",), ("browse_silver",)]
    )


def test_streaming_order_routing_uses_block_joins(lake, sample, in_blocks):
    lake.replace(ORDERS, sample.orders, [DAY])
    route_orders(lake, sample.only).awaitTermination()
    assert in_blocks == ["cliente_id", "product_id"]
    assert_same_rows(lake.read(QUARANTINE), get_rejected_orders(sample))
    assert_same_rows(lake.read(SILVER), build_sales_fact(sample))


def test_partition_discovery_finds_block_joined_batch(spark, in_blocks, monkeypatch):
    inputs = shop.make_inputs(spark, dates=[DAY, NEXT_DAY])
    monkeypatch.setattr(queries, "read_inputs", lambda *args: inputs)
    monkeypatch.setattr("ordermill.sources.lake.is_large", lambda df: True)
    counts_df = queries.catalog_partition_discovery(spark, "")
    assert in_blocks == ["cliente_id", "product_id"] * 2
    assert_same_rows(
        counts_df.drop("tabela"), [(n, n, 2 * n) for n in (6, 5, 15, 5, 10, 8)]
    )


def test_large_gold_distinct_order_count_stays_within_shuffle_budget(
    spark, lake, large
):
    lake.replace(SILVER, build_sales_fact(large), [DAY])
    assert (
        measure_shuffle_bytes(spark, lambda: store_gold(lake, [DAY])) < 4 * LINE_COUNT
    )
    assert_same_rows(
        lake.read(GOLD),
        [("SP", "L", LINE_COUNT, 2.0 * LINE_COUNT, LINE_COUNT // 2, 4.0, DAY)],
    )


def test_block_aggregation_deduplicates_orders_across_tasks_and_chunks(
    spark, in_blocks, monkeypatch
):
    monkeypatch.setattr(blocks, "_CHUNK_BYTES", 200)
    sales_df = spark.range(3000, numPartitions=3).selectExpr(
        f"if(id % 7 = 0, '{NEXT_DAY}', '{DAY}') AS data",
        "array('SP', 'sp', '', NULL, 'RJ')[id % 5] AS uf",
        "array('Casa', 'Luz', NULL)[id % 3] AS categoria",
        "CASE WHEN id % 5 = 4 THEN NULL WHEN id % 2 = 0 THEN '' ELSE 'é' || id % 41 END pedido_id",
        "1L AS quantidade",
        "2.5d AS valor_total",
    )
    assert_same_rows(build_gold_from_stored(sales_df), build_gold(sales_df))


def test_audit_reports_are_saved_with_zstd(lake, folder, sample, tmp_path):
    store_batches(lake, sample, [DAY])
    run_audit(queries._register_catalog(lake), DAY, folder / "results")
    footers = map(pq.read_metadata, tmp_path.glob("results/browse_*/*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_routed_silver_is_clustered_by_product(lake, sample, in_blocks, tmp_path):
    lake.replace(ORDERS, sample.orders, [DAY])
    route_orders(lake, sample.only).awaitTermination()
    [file] = (tmp_path / SILVER.folder).glob("*/*.parquet")
    product_ids = pq.ParquetFile(file).read()["product_id"].to_pylist()
    assert len(list(groupby(product_ids))) == len(set(product_ids)) < len(product_ids)


def test_small_block_of_names_serializes_compactly_and_round_trips():
    rng = random.Random(3)
    syllables = ["ba", "ção", "del", "fi", "gon", "lu", "mar", "nês"]
    words = ["".join(rng.choices(syllables, k=rng.randrange(2, 5))) for _ in range(200)]
    names = [
        None,
        "",
        "\n🛒",
        *(" ".join(rng.choices(words, k=3)) for _ in range(2997)),
    ]
    arrow_table = pa.table(
        {"nome_cliente": names, "uf": pa.nulls(len(names), pa.string())}
    )
    block = blocks._block(arrow_table)
    assert list(blocks._deserialize_blocks(pa.table({"block": [block]}))) == [
        arrow_table
    ]
    assert len(block) < 8 * len(arrow_table)
