"""Tests for the CLI as invoked by a scheduler."""

from ordermill.cli import main
from ordermill.plans.batch import land_raw, run_batch
from ordermill.sources.catalog import Catalog
from ordermill.sources.inputs import CSV_RECORDS_SCHEMA
from ordermill.sources.tables import ENTITIES, SILVER
from tests import shop
from tests.comparing import assert_same_rows
from tests.shop import DAY, NEXT_DAY


def test_failed_batch_returns_nonzero_exit_code(spark, rough_dir, tmp_path, capsys):
    assert (
        main(
            [
                "run",
                f"--root={tmp_path}",
                f"--extracts={rough_dir}",
                "--date=2025-03-17",
            ]
        )
        == 1
    )
    assert "FALHA" in capsys.readouterr().err


def test_named_query_writes_output(spark, rough_dir, tmp_path):
    output_dir = tmp_path / "lags"
    command = [
        "query",
        "order_arrival_lag",
        f"--extracts={rough_dir}",
        f"--output={output_dir}",
    ]
    assert main(command) == 0
    assert "faixa" in spark.read.parquet(str(output_dir)).columns


def test_refine_and_audit_accept_external_files(spark, lake, sample, tmp_path, capsys):
    land_raw(lake, sample, [DAY])
    csv_text = "quantidade,product_id,cliente_id,pedido_id,data_pedido\r\n2.0,PR002,C001,P016,\r\n"
    (tmp_path / f"raw/pedidos/ingest_date={DAY}/loja.csv").write_bytes(
        csv_text.encode()
    )
    root_arg = f"--root={tmp_path}"
    date_arg = f"--date={DAY}"
    results_dir = tmp_path / "results"
    assert main(["refine", root_arg, date_arg]) == 0
    assert (
        main(
            [
                "audit",
                root_arg,
                date_arg,
                "--namespace=foreign",
                f"--results={results_dir}",
            ]
        )
        == 0
    )
    report_df = spark.read.parquet(str(results_dir / "reconciliation_report"))
    assert_same_rows(report_df, [(DAY, 16, 11, 5, 16, "OK")])
    files = list(tmp_path.glob("raw/pedidos/*/*.csv"))
    assert spark.read.parquet(str(results_dir / "file_audit_raw")).count() == len(files)

    assert main(["register", root_arg, "--namespace=foreign"]) == 0
    assert "ends with the command" in capsys.readouterr().out
    Catalog(spark, "foreign").forget()
    assert main(["sql", "SELECT sum(valor_total) FROM fato_vendas", root_arg]) == 0
    assert "29200.0" in capsys.readouterr().out


def test_load_csv_fails_on_existing_batch_or_reconciliation_mismatch(
    spark, lake, sample, tmp_path
):
    run_batch(lake, sample, DAY)
    bodies = {
        "pedidos": ["P,C,A,1,"],
        "clientes": ["C,Um,SP"] * 2,
        "produtos": ["A,Mesa,Casa,1"],
    }
    for date in (DAY, NEXT_DAY):
        records = [
            (file_id, line_number, entity, date, text)
            for file_id, (entity, body) in enumerate(bodies.items())
            for line_number, text in enumerate(
                [",".join(ENTITIES[entity].columns), *body]
            )
        ]
        delivery_df = shop.make_df(spark, CSV_RECORDS_SCHEMA, records)
        delivery_df.write.parquet(str(tmp_path / date / "registros_csv.parquet"))
        assert (
            main(["load-csv", f"--root={tmp_path}", f"--extracts={tmp_path / date}"])
            == 1
        )
    assert_same_rows(
        lake.read(SILVER).groupBy("data").count(), [(DAY, 10), (NEXT_DAY, 2)]
    )
