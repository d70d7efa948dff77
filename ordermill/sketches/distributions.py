"""Approximate order value percentiles and per-batch heavy hitter detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    percentile_approx,
)

from ordermill.functions.money import sum_money

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2000
# With this many counters, the error in an ID's count is less than 0.05% of the batch's row count.
_MAX_TRACKED_IDS = 6000


def estimate_ticket_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per state, without interpolating between orders."""
    order_totals_df = (
        sales.dropna(subset=["uf", "pedido_id"])
        .groupBy("data", "uf", "pedido_id")
        .agg(sum_money("valor_total").cast("double").alias("valor"))
    )
    percentiles = percentile_approx(
        "valor", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    percentile_columns = (
        percentiles[index].alias(name) for index, name in enumerate(_PERCENTILES)
    )
    return order_totals_df.groupBy("uf").agg(
        count("*").alias("qtd_pedidos"), *percentile_columns
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Find customer and product IDs on approximately `min_share` or more of a batch's order lines.

    Each task keeps a frequent-items sketch per batch and column, so no IDs are shuffled. By default
    every ID on at least 1% of the lines is guaranteed to be reported, and none on less than 0.5%.
    """
    ids_df = orders.unpivot(
        "ingest_date", ["cliente_id", "product_id"], "coluna", "valor"
    )
    top_k = int(1 / min_share) + 2
    frequent_items = call_function(
        "approx_top_k",
        col("valor"),
        lit(top_k),
        lit(max(_MAX_TRACKED_IDS, top_k)),
    )
    return (
        ids_df.groupBy("ingest_date", "coluna")
        .agg(frequent_items.alias("commonest"), count("*").alias("total_raw"))
        .select("ingest_date", "coluna", inline("commonest"), "total_raw")
        .filter(
            col("item").isNotNull() & (col("count") >= min_share * col("total_raw"))
        )
        .withColumnsRenamed({"item": "valor", "count": "linhas_aprox"})
    )
