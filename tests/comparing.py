"""Helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermill.plain_sql import with_layer_ctes

EXTRACTS = (
    "pedidos_raw",
    "clientes_raw",
    "produtos_raw",
    "pedidos_reenvio",
    "registros_csv",
)
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB and create a view of each extract, which may be a file or a folder."""
    conn = duckdb.connect()
    for name in EXTRACTS:
        path = Path(data_dir, f"{name}.parquet")
        conn.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return conn


def select(data_dir: str, query: str) -> list[tuple]:
    """Run `query` in DuckDB against the layers derived from the extracts and return its rows."""
    with connect_duckdb(data_dir) as conn:
        return conn.sql(with_layer_ctes(query)).fetchall()


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    left = _sorted_rows(actual)
    right = _sorted_rows(expected)
    mismatches = [pair for pair in zip(left, right) if not _same_row(*pair)]
    assert (
        len(left) == len(right) and not mismatches
    ), f"{len(left)} rows for {len(right)}; first differences: {str(mismatches[:2])[:1500]}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that `df` matches the columns, types and rows of a self-contained DuckDB query."""
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(query)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())
        schema = conn.sql(f"DESCRIBE {query}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
        ]
        assert df.dtypes == dtypes


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same_row(left: tuple, right: tuple) -> bool:
    return left == right or (
        len(left) == len(right) and all(map(_same_value, left, right))
    )


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-15, abs_tol=1e-11)
    return left == right
