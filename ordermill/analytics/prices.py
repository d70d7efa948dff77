"""Price analytics: changes between snapshots and their effect on sales."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    lag,
    log,
    try_divide,
    var_pop,
    when,
)

from ordermill.functions.dates import order_day
from ordermill.functions.money import is_finite, line_total, safe_ratio
from ordermill.operators.latest import as_of_snapshot
from ordermill.operators.lookup import HotKeys, get_source_partition_columns
from ordermill.plans.layers import get_snapshot_prices


def detect_price_changes(products: DataFrame) -> DataFrame:
    """Return each price change relative to the product's previous snapshot with a price."""
    product_window = Window.partitionBy("product_id").orderBy("ingest_date")
    price = col("preco")
    previous_price = col("preco_anterior")
    return (
        get_snapshot_prices(products)
        .select(
            "product_id",
            "ingest_date",
            lag("ingest_date").over(product_window).alias("lote_anterior"),
            lag(price).over(product_window).alias("preco_anterior"),
            price,
        )
        .filter(price != previous_price)
        .withColumn("variacao", safe_ratio(price - previous_price, previous_price))
    )


def with_order_date_price(
    sales: DataFrame, products: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return every sale with its value at the price as of its order date, where available.

    If `sales` is not materialized, pass the skewed product ids of the underlying order lines as
    `hot_keys`.
    """
    output_cols = [
        "data",
        "pedido_id",
        "product_id",
        "data_pedido",
        "quantidade",
        "valor_total",
    ]
    lines = sales.select(*output_cols, *get_source_partition_columns(sales))
    prices = get_snapshot_prices(products).toDF(
        "product_id", "lote_preco", "preco_na_data"
    )
    as_of_date = when(order_day().isNotNull(), col("data_pedido"))
    priced = as_of_snapshot(
        lines, prices, "product_id", "lote_preco", at=as_of_date, hot=hot_keys
    )
    revalued = priced.withColumn(
        "valor_na_data", line_total("quantidade", "preco_na_data")
    )
    return revalued.drop(*get_source_partition_columns(sales))


def estimate_price_elasticities(sales: DataFrame) -> DataFrame:
    """Estimate the slope of log units on log price per category, within repriced products.

    Demeaning by product (fixed effects) prevents cheap bestsellers from biasing the estimate. The
    centred sums come from each product's covariance and variance, so no join to the means is needed.
    """
    observations = (
        sales.filter(
            col("categoria").isNotNull() & is_finite("preco") & (col("preco") > 0)
        )
        .groupBy("categoria", "product_id", "data", "preco")
        .agg(log("preco").alias("x"), log(F.sum("quantidade")).alias("y"))
    )
    row_count = count("*")
    repriced_products = (
        observations.groupBy("categoria", "product_id")
        .agg(
            row_count.alias("observacoes"),
            (covar_pop("x", "y") * row_count).alias("xy"),
            (var_pop("x") * row_count).alias("xx"),
            (F.min("preco") < F.max("preco")).alias("repriced"),
        )
        .filter("repriced")
    )
    return repriced_products.groupBy("categoria").agg(
        row_count.alias("produtos"),
        F.sum("observacoes").alias("observacoes"),
        try_divide(F.sum("xy"), F.sum("xx")).alias("elasticidade"),
    )
