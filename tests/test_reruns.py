"""Test queries that simulate reruns, interruptions and session loss against full SQL rebuilds."""

import pytest
from ordermill.plain_sql import with_layer_ctes
from ordermill.plans import queries as plans
from ordermill.sources.tables import CATALOG_TABLES
from tests.comparing import assert_same_rows, connect_duckdb

LAYER_SIZES_SQL = with_layer_ctes(
    """SELECT data, tabela, count(*), coalesce(sum(quantidade), 0) FROM (
           SELECT data, 'pedidos_raw' AS tabela, quantidade FROM pedidos
           UNION ALL SELECT data, 'pedidos_rejeitados', quantidade FROM quarantine
           UNION ALL SELECT data, 'fato_vendas', quantidade FROM silver
           UNION ALL SELECT data, 'vendas_uf_categoria', quantidade_total FROM gold
       ) GROUP BY ALL"""
)


@pytest.fixture
def database(rough_dir):
    with connect_duckdb(rough_dir) as connection:
        yield connection


def apply_redeliveries(connection) -> None:
    """Replace the original order batches in `pedidos_raw` with their redelivered versions."""
    connection.execute("""CREATE TABLE delivered AS
           FROM pedidos_raw WHERE ingest_date NOT IN (SELECT ingest_date FROM pedidos_reenvio)
           UNION ALL BY NAME FROM pedidos_reenvio""")
    connection.execute("DROP VIEW pedidos_raw")
    connection.execute("CREATE VIEW pedidos_raw AS FROM delivered")


def test_each_layer_is_replaced_atomically_when_rerun_is_interrupted(
    spark, rough_dir, database
):
    def get_layer_sizes() -> dict:
        return {row[:2]: row[2:] for row in database.sql(LAYER_SIZES_SQL).fetchall()}

    before = get_layer_sizes()
    apply_redeliveries(database)
    after = get_layer_sizes()
    rows = plans.batch_replace_without_gap(spark, rough_dir).collect()
    assert len(rows) == 4 * len({date for date, _ in after})
    for row in rows:
        assert (row[2:4], row[6:]) == (
            before.get(row[:2], (0, 0)),
            after.get(row[:2], (0, 0)),
        )
        assert row[4:6] in (row[2:4], row[6:])


def test_reopened_catalog_preserves_schemas_and_row_counts(spark, rough_dir, database):
    expected = []
    layers = ("clientes", "produtos", "pedidos", "quarantine", "silver", "gold")
    for table, layer in zip(CATALOG_TABLES, layers):
        count_exprs = ", ".join(
            f"count({column})" for column in [*table.columns, "data"]
        )
        [counts] = database.sql(
            with_layer_ctes(f"SELECT {count_exprs} FROM {layer}")
        ).fetchall()
        column_types = {**table.types, table.partition: "string"}
        expected += [
            (
                table.name,
                name,
                index + 1,
                dtype,
                name == table.partition,
                counts[-1],
                counts[index],
            )
            for index, (name, dtype) in enumerate(column_types.items())
        ]
    assert_same_rows(plans.catalog_reopen(spark, rough_dir), expected)
