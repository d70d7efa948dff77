"""Tests for file formats, batch overwrites and appends, persisted state and checkpointing."""

import gzip
import itertools
import json
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error
from ordermill.sources.storage import Location
from ordermill.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, QUARANTINE, SILVER
from ordermill.sources.workspace import (
    materialize,
    release_materialized,
    get_checkpoint_folder,
)
from tests import shop
from tests.comparing import assert_same_rows
from tests.shop import DAY, NEXT_DAY


def test_csv_round_trip_preserves_text(spark, lake):
    alphabet = ['"', ",", "\\", "\n", "\r", " ", "a", "#", "\0", "\ufeff", "🛒"]
    texts = [
        "".join(chars)
        for n in (1, 2, 3, 4)
        for chars in itertools.product(alphabet, repeat=n)
    ]
    rows = [(text, text, text) for text in [*texts, None, "NA", "007", "x" * 100_000]]
    customers_df = shop.batches(
        spark, CUSTOMERS, {DAY: [*rows, tuple(CUSTOMERS.columns)]}
    )
    lake.replace(CUSTOMERS, customers_df)
    assert_same_rows(lake.read(CUSTOMERS), customers_df)


def test_csv_round_trip_preserves_prices(spark, lake):
    prices = [
        0.1 + 0.2,
        1e-320,
        1e308,
        -0.0,
        float("nan"),
        float("inf"),
        float("-inf"),
        None,
    ]
    lake.replace(
        PRODUCTS,
        shop.batches(spark, PRODUCTS, {DAY: [("A", "", "", p) for p in prices]}),
    )
    stored_rows = lake.read(PRODUCTS).collect()
    assert sorted(repr(row.preco) for row in stored_rows) == sorted(map(repr, prices))
    assert {row.categoria for row in stored_rows} == {None}


def test_csv_has_header_and_doubled_quotes(spark, lake, tmp_path):
    lake.replace(
        CUSTOMERS, shop.batches(spark, CUSTOMERS, {DAY: [("007", 'São "Z", \\', None)]})
    )
    [file] = tmp_path.glob(f"raw/clientes/ingest_date={DAY}/*.csv")
    assert (
        file.read_text("utf-8") == 'cliente_id,nome_cliente,uf\n007,"São ""Z"", \\",\n'
    )


@pytest.mark.parametrize(
    "text, error",
    [
        # Intentionally malformed files: a missing column and a non-numeric quantity.
        ("cliente_id,product_id,quantidade,data_pedido\nC,A,1,\n", "header"),
        (f"{','.join(ORDERS.columns)}\nP,C,A,abc,\n", "FAILED_READ_FILE"),
    ],
)
def test_malformed_raw_file_raises_on_read(lake, tmp_path, text, error):
    partition_dir = tmp_path / f"raw/pedidos/ingest_date={DAY}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "pedidos.csv").write_text(text)
    with pytest.raises(Exception, match=error):
        lake.read(ORDERS).collect()


def test_each_raw_file_is_parsed_with_its_own_header(spark, lake, tmp_path):
    lake.replace(
        CUSTOMERS, shop.batches(spark, CUSTOMERS, {DAY: [("C0", "Zero", "SP")]})
    )
    files = {
        "cr lf.csv": '"uf",nome_cliente,cliente_id\r\nRJ,"a\r\nb\nc",C1\r\n'.encode(
            "utf-8-sig"
        ),
        "extra[1].csv": b"cliente_id,loja,uf,nome_cliente\nC2,7,MG,Dois\n",
        "packed.csv.gz": gzip.compress(b"uf,cliente_id,nome_cliente\nPR,C3,\n"),
        "empty.csv": b"",
    }
    for name, content in files.items():
        (tmp_path / f"raw/clientes/ingest_date={DAY}" / name).write_bytes(content)
    assert_same_rows(
        lake.read(CUSTOMERS).drop("ingest_date"),
        [
            ("C0", "Zero", "SP"),
            ("C1", "a\r\nb\nc", "RJ"),
            ("C2", "Dois", "MG"),
            ("C3", None, "PR"),
        ],
    )


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_replace_is_atomic_for_readers(spark, lake, crash_once, renames):
    old_df = shop.make_sales(spark, [{"data": DAY}, {"data": NEXT_DAY}])
    new_df = shop.make_sales(spark, [{"pedido_id": "new"}])
    call_counter = itertools.count()
    lake.replace(SILVER, old_df)
    crash_once(Location, "move_to", lambda *_: next(call_counter) == renames)
    with pytest.raises(InterruptedError):
        lake.replace(SILVER, new_df, [DAY, NEXT_DAY])
    expected_df = new_df if renames else old_df
    mtimes_before = shop.get_file_mtimes(lake.root.uri)
    assert_same_rows(lake.read(SILVER), expected_df)
    assert shop.get_file_mtimes(lake.root.uri) == mtimes_before

    lake.append_once(SILVER, new_df, "later")
    assert_same_rows(lake.read(SILVER), expected_df.union(new_df))


def test_quarantine_is_json_lines_with_explicit_nulls(spark, lake, tmp_path):
    rejected_row = ("Pé 🛒", None, "A", None, None, "quantidade invalida")
    lake.replace(QUARANTINE, shop.batches(spark, QUARANTINE, {DAY: [rejected_row]}))
    [file] = tmp_path.glob(f"quarantine/pedidos_rejeitados/data={DAY}/*.json")
    text = file.read_text("utf-8")
    assert "Pé 🛒" in text
    assert json.loads(text) == dict(zip(QUARANTINE.columns, rejected_row))


def test_silver_is_snappy_parquet_with_columns_in_schema_order(spark, lake, tmp_path):
    lake.replace(
        SILVER, shop.make_sales(spark, [{}]).select(*reversed(SILVER.columns), "data")
    )
    [file] = tmp_path.glob(f"processed/fato_vendas/data={DAY}/*.parquet")
    assert pq.read_schema(file).names == SILVER.columns
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


@pytest.mark.parametrize(
    "table", [ORDERS, QUARANTINE, SILVER], ids=lambda table: table.format
)
def test_replace_with_empty_dataframe_clears_only_target_partition(spark, lake, table):
    null_row = (None,) * len(table.columns)
    df = shop.batches(spark, table, {DAY: [null_row], NEXT_DAY: [null_row]})
    lake.replace(table, df)
    mtimes_before = shop.get_file_mtimes(lake.batch_folders(table)[NEXT_DAY].uri)
    lake.replace(table, df.limit(0), [DAY])
    assert_same_rows(lake.read(table), [(*null_row, NEXT_DAY)])
    assert (
        shop.get_file_mtimes(lake.batch_folders(table)[NEXT_DAY].uri) == mtimes_before
    )


def test_replace_archives_old_batch_and_failed_write_preserves_data(
    spark, lake, tmp_path
):
    lake.replace(SILVER, shop.make_sales(spark, [{"pedido_id": "first"}]))
    replacement_df = shop.make_sales(spark, [{"pedido_id": "second"}])
    failing_df = replacement_df.withColumn(
        "uf", raise_error("broken on purpose").cast("string")
    )
    with pytest.raises(Exception, match="broken on purpose"):
        lake.replace(SILVER, failing_df)
    assert lake.read(SILVER).first().pedido_id == "first"

    lake.replace(SILVER, replacement_df)
    assert_same_rows(lake.read(SILVER), replacement_df)
    [archived_file] = tmp_path.glob(f"_superseded/*/data={DAY}/*.parquet")
    assert pq.read_table(archived_file)["pedido_id"].to_pylist() == ["first"]


def test_partition_values_round_trip_as_strings(spark, lake):
    values = ["", "007", "a/b=c%20 [é]"]
    lake.replace(SILVER, shop.make_sales(spark, [{"data": value} for value in values]))
    assert [lake.read(SILVER, [value]).first().data for value in values] == values


def test_batch_read_prunes_other_partitions(spark, lake):
    assert lake.read(SILVER).isEmpty()
    lake.replace(SILVER, shop.make_sales(spark, [{"data": DAY}, {"data": NEXT_DAY}]))
    [file] = lake.read(SILVER, [DAY]).inputFiles()
    assert f"data={DAY}" in file
    assert lake.read(SILVER, ["1999-01-01"]).isEmpty()


@pytest.mark.parametrize("method", ["write_text", "move_to"])
def test_retrying_interrupted_append_is_idempotent(spark, lake, crash_once, method):
    sales_df = shop.make_sales(spark, [{"data": DAY}, {"data": NEXT_DAY}])
    crash_once(Location, method, lambda location, _: f"data={DAY}" not in location.uri)
    with pytest.raises(InterruptedError):
        lake.append_once(SILVER, sales_df, "first")
    for token in ("first", "first", "second"):
        lake.append_once(SILVER, sales_df, token)
    assert_same_rows(lake.read(SILVER), sales_df.union(sales_df))


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_only_materialized_dataframes_can_be_released(spark):
    materialized_df = materialize(spark.range(1, numPartitions=1))
    [file] = materialized_df.inputFiles()
    with pytest.raises(KeyError):
        release_materialized(spark.read.parquet(file))
    release_materialized(materialized_df)
    assert not Location(spark, file).exists()


def test_cluster_without_checkpoint_dir_raises():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
