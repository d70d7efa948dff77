"""Golden dataset for a fictitious shop, small enough to verify results by hand."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ordermill.sources.inputs import Inputs
from ordermill.sources.tables import CUSTOMERS, ORDERS, PRODUCTS, SILVER, Table

DAY = "2026-09-25"
NEXT_DAY = "2026-09-26"
THIRD_DAY = "2026-09-27"

CUSTOMER_ROWS = [
    (f"C00{number}", f"Cliente {number}", state)
    for number, state in enumerate(["SP", "RJ", "MG", "SP", "PR", "SC"], start=1)
]
PRODUCT_ROWS = [
    ("PR001", "Notebook", "Informatica", 3500.0),
    ("PR002", "Mouse", "Informatica", 120.0),
    ("PR003", "Cadeira", "Escritorio", 850.0),
    ("PR004", "Monitor", "Informatica", 1100.0),
    ("PR005", "Mesa", "Escritorio", 650.0),
]
VALID_ORDERS = [
    ("P001", "C001", "PR001", 2, "2026-09-20"),
    ("P002", "C002", "PR002", 1, "2026-09-20"),
    ("P003", "C003", "PR003", 5, "2026-09-21"),
    ("P004", "C004", "PR004", 3, "2026-09-21"),
    ("P005", "C005", "PR005", 4, "2026-09-22"),
    ("P006", "C006", "PR001", 1, "2026-09-22"),
    ("P007", "C001", "PR004", 2, "2026-09-23"),
    ("P008", "C002", "PR005", 1, "2026-09-23"),
    ("P009", "C003", "PR002", 2, "2026-09-24"),
    ("P010", "C004", "PR003", 6, "2026-09-24"),
]
INVALID_ORDERS = [
    ("P011", "C001", "PR001", 0, "2026-09-24"),
    ("P012", "C002", "PR002", -2, "2026-09-24"),
    ("P013", "C003", "PR999", 1, "2026-09-24"),
    ("P014", "C999", "PR003", 1, "2026-09-24"),
    ("P015", "C999", "PR999", -1, "2026-09-24"),
]
ORDER_ROWS = VALID_ORDERS + INVALID_ORDERS
GOLD_BY_REVENUE = [
    ("SP", "Informatica", 7, 12500.0, 3, 4166.67),
    ("SP", "Escritorio", 6, 5100.0, 1, 5100.0),
    ("MG", "Escritorio", 5, 4250.0, 1, 4250.0),
    ("SC", "Informatica", 1, 3500.0, 1, 3500.0),
    ("PR", "Escritorio", 4, 2600.0, 1, 2600.0),
    ("RJ", "Escritorio", 1, 650.0, 1, 650.0),
    ("MG", "Informatica", 2, 240.0, 1, 240.0),
    ("RJ", "Informatica", 1, 120.0, 1, 120.0),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as "a string, b int"."""
    fields = [field.replace("`", "").split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def batches(
    spark: SparkSession, table: Table, rows_by_date: dict[str, list]
) -> DataFrame:
    dated_rows = [(*row, date) for date, rows in rows_by_date.items() for row in rows]
    return make_df(spark, table.schema, dated_rows)


def make_inputs(
    spark: SparkSession,
    orders=ORDER_ROWS,
    customers=CUSTOMER_ROWS,
    products=PRODUCT_ROWS,
    dates=(DAY,),
) -> Inputs:
    """Create pipeline inputs with the same rows for each batch date in `dates`."""
    rows_by_table = {ORDERS: orders, CUSTOMERS: customers, PRODUCTS: products}
    return Inputs(
        *(
            batches(spark, t, dict.fromkeys(dates, rows))
            for t, rows in rows_by_table.items()
        )
    )


def make_sales(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a silver DataFrame, applying each dict in `rows` as overrides to a default sale."""
    values = (
        "P1",
        "2026-09-20",
        "C1",
        "Cliente",
        "SP",
        "PR1",
        "Mesa",
        "Casa",
        1,
        10.0,
        10.0,
        DAY,
    )
    defaults = dict(zip([*SILVER.columns, "data"], values))
    return make_df(
        spark, SILVER.schema, [tuple((defaults | row).values()) for row in rows]
    )


def get_file_mtimes(folder) -> dict[str, int]:
    """Map each file path under a local directory to its modification time in nanoseconds."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()
    }
