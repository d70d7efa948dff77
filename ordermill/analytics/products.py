"""Product analytics: revenue rankings and ABC classification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from ordermill.functions.money import sum_money, safe_ratio
from ordermill.operators.ranking import running_totals, top_n_per_group
from ordermill.plans.layers import GOLD_GROUP, has_gold_group
from ordermill.sources.workspace import materialize


def get_top_products(sales: DataFrame, n: int = 5) -> DataFrame:
    """Return the top `n` products by revenue per state and category, with their revenue share."""
    products = materialize(
        sales.filter(has_gold_group())
        .groupBy(*GOLD_GROUP, "product_id")
        .agg(
            F.sum("quantidade").alias("quantidade_total"),
            sum_money("valor_total").alias("receita"),
        )
    )
    group_totals = products.groupBy(*GOLD_GROUP).agg(F.sum("receita").alias("in_group"))
    top_n = top_n_per_group(
        products, GOLD_GROUP, [desc("receita"), "product_id"], n, "posicao"
    )
    return top_n.join(group_totals, list(GOLD_GROUP)).select(
        *GOLD_GROUP,
        "posicao",
        "product_id",
        "quantidade_total",
        col("receita").cast("double"),
        safe_ratio(col("receita"), col("in_group")).alias("participacao"),
    )


def assign_abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank all products with positive revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    revenue = col("receita")
    products = sales.groupBy("product_id").agg(
        sum_money("valor_total").alias("receita")
    )
    ranked = running_totals(
        products.filter(revenue > 0),
        order=[revenue.desc(), "product_id"],
        amounts={"posicao": lit(1), "so_far": revenue},
    )
    scaled_preceding_revenue = (col("so_far") - revenue) * 100
    total_revenue = col("so_far_all")
    product_class = (
        when(scaled_preceding_revenue < total_revenue * a_percent, "A")
        .when(scaled_preceding_revenue < total_revenue * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        revenue.cast("double"),
        "posicao",
        safe_ratio(col("so_far"), total_revenue).alias("participacao_acumulada"),
        product_class.alias("classe"),
    )
