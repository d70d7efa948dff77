"""Quality checks for customer and product snapshot errors that reject valid orders or skew Gold."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    get,
    lag,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from ordermill.functions.money import is_finite
from ordermill.functions.text import normalize_case_and_spaces
from ordermill.operators.frames import (
    collect_batch_dates,
    create_literal_df,
    union_by_name,
)
from ordermill.operators.lookup import lookup_join, materialize_if_large
from ordermill.plans.layers import get_snapshot_prices
from ordermill.sources.inputs import Inputs


def find_snapshot_gaps(inputs: Inputs) -> DataFrame:
    """Return one row per gap where an ID is missing from one or more snapshots and then reappears.

    A gap usually indicates an export error rather than a real deletion. `linhas_pedido` counts the
    order lines that referenced the ID during the gap, all of which were rejected.
    """

    def find_entity_gaps(snapshots: DataFrame, key: str) -> DataFrame:
        column_types = {"number": "int", "ingest_date": "string"}
        batch_index_df = create_literal_df(
            snapshots.sparkSession,
            column_types,
            enumerate(collect_batch_dates(snapshots)),
        )
        event_dfs = [
            snapshots.select(key, "ingest_date").join(
                broadcast(batch_index_df), "ingest_date"
            ),
            inputs.orders.select(key, "ingest_date", lit(1).alias("line")),
        ]
        # Each ID has at most one row per batch in this window.
        key_window = Window.partitionBy(key).orderBy("ingest_date")
        return (
            union_by_name(event_dfs)
            .filter(col(key) != "")
            .groupBy(key, "ingest_date")
            .agg(F.max("number").alias("number"), count("line").alias("lines"))
            .withColumn("lines", F.sum("lines").over(key_window))
            .withColumn("before", lag("lines").over(key_window))
            .dropna(subset="number")
            .select(
                lit(key).alias("coluna"),
                col(key).alias("valor"),
                lag("ingest_date").over(key_window).alias("visto_em"),
                col("ingest_date").alias("voltou_em"),
                (col("number") - lag("number").over(key_window) - 1).alias(
                    "lotes_ausente"
                ),
                (col("before") - lag("lines").over(key_window)).alias("linhas_pedido"),
            )
            .filter(col("lotes_ausente") > 0)
        )

    return find_entity_gaps(inputs.customers, "cliente_id").union(
        find_entity_gaps(inputs.products, "product_id")
    )


def find_label_variants(snapshots: DataFrame, column: str) -> DataFrame:
    """Find values of `column` that differ only in case or whitespace from a more frequent value.

    The most frequent variant is returned as `sugestao`. Gold groups by exact string match, so every
    other variant splits sales off from the correct group.
    """
    variants_df = materialize_if_large(
        snapshots.groupBy(col(column).alias("valor"))
        .agg(count("*").alias("linhas"), F.max("ingest_date").alias("ultimo_lote"))
        .withColumn("label", normalize_case_and_spaces("valor"))
    )
    most_frequent = F.min(struct(-col("linhas"), "valor"))["valor"].alias("sugestao")
    return (
        lookup_join(
            variants_df, variants_df.groupBy("label").agg(most_frequent), ["label"]
        )
        .filter(col("valor") != col("sugestao"))
        .select(
            lit(column).alias("coluna"), "valor", "sugestao", "linhas", "ultimo_lote"
        )
    )


def find_suspect_prices(products: DataFrame, factor: float = 5) -> DataFrame:
    """Find invalid or outlier snapshot prices that Silver would use without validation.

    `motivo` is `ausente` (null or not finite), `nao_positivo`, or `alto` or `baixo` for a price
    more than `factor` times above or below `preco_usual`, the lower median of the product's
    positive snapshot prices.
    """
    prices_by_product = (
        get_snapshot_prices(products).filter(col("preco") > 0).groupBy("product_id")
    )
    sorted_prices = sort_array(collect_list("preco"))
    median = get(sorted_prices, shiftright(size(sorted_prices) - 1, 1)).alias(
        "preco_usual"
    )
    price = col("preco")
    baseline_price = col("preco_usual")
    reason = (
        when(price.isNull() | ~is_finite(price), "ausente")
        .when(price <= 0, "nao_positivo")
        .when(price > baseline_price * factor, "alto")
        .when(price * factor < baseline_price, "baixo")
    )
    products_with_id = products.filter(col("product_id") != "")
    return (
        lookup_join(
            products_with_id,
            materialize_if_large(prices_by_product.agg(median)),
            ["product_id"],
            "left",
        )
        .select(
            "ingest_date", "product_id", price, baseline_price, reason.alias("motivo")
        )
        .dropna(subset="motivo")
    )
