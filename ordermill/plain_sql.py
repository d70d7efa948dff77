"""Reference implementations of the queries in plain SQL for DuckDB.

Each package has one file per query in its `sql` folder. The statements ignore storage, incremental
processing and skew, so they are short enough to review. Tests compare the Spark jobs against them.
"""

from collections.abc import Callable
from importlib import import_module, resources


def get_query_sql(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has none.

    Statements read views named after the extracts and may use the CTEs in `plans/sql/layers.sql`.
    """
    package = import_module(query.__module__).__package__
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    return with_layer_ctes(sql_file.read_text(encoding="utf-8"))


def with_layer_ctes(statement: str) -> str:
    """Prepend the layer CTEs to `statement`."""
    layers_file = resources.files("ordermill.plans") / "sql" / "layers.sql"
    return f"{layers_file.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
