"""Score accepted orders for anomalies that the data quality rules cannot detect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    lower,
    sqrt,
    struct,
    trim,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from ordermill.functions.money import sum_money, is_finite
from ordermill.operators.lookup import (
    HotKeys,
    lookup_join,
    materialize_if_large,
    get_source_partition_columns,
    with_source_partition,
)
from ordermill.sources.workspace import materialize

# Minimum standard deviation of each feature across a customer's or a product's order lines.
# Without these floors, any change would look extreme after a short or constant history.
_MIN_STDDEV = {
    ("cliente_id", "log_quantity"): 0.6,
    ("product_id", "log_quantity"): 0.6,
    ("cliente_id", "log_price"): 0.9,
    ("product_id", "log_price"): 0.2,
    ("cliente_id", "surprise"): 1.8,
}
# Score assigned to a missing, zero or negative price.
_INVALID_PRICE_SCORE = 6.0


def score_orders(sales: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Score every order in every batch. A customer's lines without an order id count as one order.

    Three scores are computed in standard deviations, each as the maximum over the order's lines:

    - `nota_quantidade`: quantity deviation from both the customer's and the product's other lines,
      so that wholesalers and products sold in bulk are not flagged.
    - `nota_preco`: price deviation from either the product's or the customer's other lines.
    - `nota_produto`: product surprisal relative to the customer's other lines. Surprisal is higher
      for products that rarely sell and for categories that the customer rarely buys.

    `pontuacao` is their Euclidean norm, `motivo` names the highest score, and `suspeito` is true
    when `pontuacao` is at least `threshold`.
    """
    category = coalesce(lower(trim("categoria")), lit("")).alias("shelf")
    base_cols = [
        "data",
        "pedido_id",
        "cliente_id",
        "quantidade",
        "preco",
        "valor_total",
    ]
    lines = materialize(sales.select(*base_cols, "product_id", category))
    category_counts = lines.groupBy("cliente_id", "shelf").agg(
        count("*").alias("on_shelf")
    )
    hot_keys = HotKeys(lines, ["cliente_id", "shelf"], ["cliente_id"], ["product_id"])
    features = ["log_quantity", "log_price"]
    product_moments = (_moments("product_id", feature) for feature in features)
    product_stats = lines.groupBy("product_id").agg(*product_moments)
    enriched = lookup_join(
        with_source_partition(lines, lines),
        category_counts,
        ["cliente_id", "shelf"],
        hot=hot_keys,
    )
    enriched = lookup_join(
        enriched, materialize_if_large(product_stats), ["product_id"], hot=hot_keys
    )
    enriched = materialize(
        enriched.select(
            *base_cols,
            *get_source_partition_columns(enriched),
            "on_shelf",
            col("product_id_log_quantity.lines").alias("sold"),
            *(
                F.abs(_leave_one_out_zscore("product_id", f)).alias(f"off_{f}")
                for f in features
            ),
        )
    )
    customer_moments = (
        _moments("cliente_id", feature) for feature in [*features, "surprise"]
    )
    customer_stats = enriched.groupBy("cliente_id").agg(*customer_moments)
    enriched = lookup_join(
        enriched, customer_stats, ["cliente_id"], hot=hot_keys, sized_like=lines
    )

    quantity_zscores, price_zscores = (
        [F.abs(_leave_one_out_zscore("cliente_id", feature)), col(f"off_{feature}")]
        for feature in features
    )
    is_invalid_price = _log_feature("log_price").isNull()
    line_scores = {
        "quantidade": least(*quantity_zscores),
        "preco": when(is_invalid_price, _INVALID_PRICE_SCORE).otherwise(
            greatest(*price_zscores)
        ),
        "produto": greatest(_leave_one_out_zscore("cliente_id", "surprise"), lit(0.0)),
    }
    orders = enriched.groupBy("data", "pedido_id", "cliente_id").agg(
        count("*").alias("linhas"),
        sum_money("valor_total").cast("double").alias("valor"),
        *(
            zeroifnull(F.max(score)).alias(f"nota_{name}")
            for name, score in line_scores.items()
        ),
    )
    scores = {name: col(f"nota_{name}") for name in line_scores}
    score_norm = sqrt(sum(score * score for score in scores.values()))
    named_scores = (
        struct(s.alias("score"), lit(name).alias("name")) for name, s in scores.items()
    )
    top_score = greatest(*named_scores)
    return orders.withColumns(
        {
            "pontuacao": score_norm,
            "motivo": top_score["name"],
            "suspeito": score_norm >= threshold,
        }
    )


def _log_feature(name: str) -> Column:
    """Compute a log feature on demand, to avoid shuffling values that compress poorly."""
    return {
        "log_quantity": log("quantidade"),
        "log_price": when(is_finite("preco"), log("preco")),
        "surprise": -log("on_shelf") - log("sold"),
    }[name]


def _moments(key: str, feature: str) -> Column:
    value = _log_feature(feature)
    return struct(
        count(value).alias("lines"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
    ).alias(f"{key}_{feature}")


def _leave_one_out_zscore(key: str, feature: str) -> Column:
    """Return a line's z-score against other lines with the same `key`, or null if there are none.

    The line is excluded from the moments so that an outlier cannot mask itself by inflating the
    variance.
    """
    moments = col(f"{key}_{feature}")
    scale = try_divide(moments["lines"], moments["lines"] - 1)
    deviation = (_log_feature(feature) - moments["mean"]) * scale
    variance = moments["variance"] * scale - try_divide(
        deviation * deviation, moments["lines"]
    )
    min_variance = lit(_MIN_STDDEV[key, feature] ** 2)
    return deviation / sqrt(greatest(variance, min_variance) * scale)
