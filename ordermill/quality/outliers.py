"""Detect quantity outliers in accepted order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from ordermill.operators.lookup import lookup_join, materialize_if_large
from ordermill.operators.ranking import running_totals
from ordermill.sources.workspace import materialize


def compute_median_quantities(sales: DataFrame) -> DataFrame:
    """Compute each product's exact lower median quantity from a histogram instead of all rows."""
    histogram = materialize(sales.groupBy("product_id", "quantidade").count())
    cumulative = running_totals(
        histogram,
        order=["quantidade"],
        amounts={"lines": col("count")},
        group=["product_id"],
        stretch=shiftright("quantidade", 16),
    )
    upper_half = cumulative.filter(2 * col("lines") >= col("lines_all"))
    return upper_half.groupBy("product_id").agg(F.min("quantidade").alias("mediana"))


def find_quantity_outliers(sales: DataFrame, factor: float = 30) -> DataFrame:
    """Return Silver rows whose quantity exceeds `factor` times the product's median."""
    output_cols = [
        "data",
        "pedido_id",
        "cliente_id",
        "product_id",
        "quantidade",
        "valor_total",
    ]
    with_median = lookup_join(
        sales, materialize_if_large(compute_median_quantities(sales)), ["product_id"]
    )
    return with_median.filter(col("quantidade") > factor * col("mediana")).select(
        *output_cols, "mediana"
    )
