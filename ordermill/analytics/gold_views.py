"""Derived views of the Gold measures: subtotals, comparisons, restatements and trends."""

from itertools import pairwise, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from ordermill.functions.money import to_money_decimal, sum_money, safe_ratio
from ordermill.operators.frames import (
    collect_batch_dates,
    create_literal_df,
    merge_totals,
    union_by_name,
)
from ordermill.operators.latest import greatest_per_key
from ordermill.operators.lookup import HotKeys, lookup_join, materialize_if_large
from ordermill.plans.layers import (
    GOLD_GROUP,
    GOLD_MEASURES,
    get_dated_sales,
    has_gold_group,
    build_joinable_sales,
    aggregate_sales,
    with_average_ticket,
)
from ordermill.sources.inputs import Inputs
from ordermill.sources.workspace import materialize


def compute_subtotals(sales: DataFrame) -> DataFrame:
    """Aggregate Gold measures per batch by state and category, by state, by category and overall.

    Order counts are not additive, because an order spanning categories must be counted once. Each
    order is therefore reduced to its set of groups, and orders are counted per set. Only those
    counts and the per-group sums are exploded across the four grouping sets, never Silver rows.
    """
    group_keys = ["data", *GOLD_GROUP]
    lines = sales.filter(has_gold_group()).select(
        *group_keys, "pedido_id", "quantidade", "valor_total"
    )
    lines = materialize(lines)
    group_sums = (
        lines.groupBy(*group_keys)
        .agg(
            F.sum("quantidade").alias("units"),
            sum_money("valor_total").alias("revenue"),
        )
        .select("data", array(struct(*GOLD_GROUP)).alias("groups"), "units", "revenue")
    )
    # Put the hash first in the grouping key: integers sort faster than ids with a long prefix.
    order_counts = (
        lines.dropna(subset="pedido_id")
        .groupBy(F.hash("pedido_id"), "data", "pedido_id")
        .agg(sort_array(collect_set(struct(*GOLD_GROUP))).alias("groups"))
        .groupBy("data", "groups")
        .count()
    )

    def build_cube_keys(group: Column) -> Column:
        choices = ([group[name], lit(None).cast("string")] for name in GOLD_GROUP)
        pairs = (
            struct(u.alias("uf"), c.alias("categoria")) for u, c in product(*choices)
        )
        return array(*pairs)

    totals = (
        union_by_name([group_sums, order_counts])
        .select(
            "*", inline(array_distinct(flatten(transform("groups", build_cube_keys))))
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("units").alias("quantidade_total"),
            F.sum("revenue").alias("valor_total_vendas"),
            zeroifnull(F.sum("count")).alias("qtd_pedidos"),
        )
    )
    labels = [when(col(name).isNotNull(), name) for name in GOLD_GROUP]
    level = when(coalesce(*labels).isNull(), "total").otherwise(concat_ws("_", *labels))
    measures = with_average_ticket(totals)
    return measures.select("data", level.alias("nivel"), *GOLD_GROUP, *GOLD_MEASURES)


def compare_with_previous_batch(gold: DataFrame) -> DataFrame:
    """Compare each state and category with the previous batch, treating missing groups as 0."""
    schema = {"lote_anterior": "string", "data": "string"}
    batch_pairs = create_literal_df(
        gold.sparkSession, schema, pairwise(collect_batch_dates(gold, column="data"))
    )

    def select_measures(batch_col: str, suffix: str) -> DataFrame:
        return gold.select(
            col("data").alias(batch_col),
            *GOLD_GROUP,
            to_money_decimal("valor_total_vendas").alias(f"receita{suffix}"),
            col("qtd_pedidos").alias(f"pedidos{suffix}"),
        ).join(batch_pairs, batch_col)

    keys = ["data", *GOLD_GROUP, "lote_anterior"]
    revenue = col("receita")
    previous_revenue = col("receita_anterior")
    return merge_totals(
        [select_measures("data", ""), select_measures("lote_anterior", "_anterior")],
        keys,
    ).select(
        *keys,
        revenue.cast("double"),
        previous_revenue.cast("double"),
        "pedidos",
        "pedidos_anterior",
        (revenue - previous_revenue).cast("double").alias("diferenca"),
        safe_ratio(revenue - previous_revenue, previous_revenue).alias("variacao"),
    )


def restate_gold(inputs: Inputs) -> DataFrame:
    """Recompute Gold using the latest known customer states and product categories.

    `linhas_movidas` counts the rows whose group in Silver is different or missing.
    """
    orders, customers, products = inputs
    sales = (
        build_joinable_sales(inputs)
        .withColumn("sold_in", struct(*GOLD_GROUP))
        .drop(*GOLD_GROUP)
    )
    hot_keys = HotKeys(orders, ["cliente_id"], ["product_id"])
    dimensions = [
        (customers, "cliente_id", "uf"),
        (products, "product_id", "categoria"),
    ]
    for snapshots, key, column in dimensions:
        non_empty = snapshots.filter(col(column) != "")
        latest = greatest_per_key(non_empty, [key], ["ingest_date", column]).drop(
            "ingest_date"
        )
        sales = lookup_join(sales, materialize_if_large(latest), [key], hot=hot_keys)
    moved_count = count_if(col("sold_in") != struct(*GOLD_GROUP)).alias(
        "linhas_movidas"
    )
    totals = aggregate_sales(sales, ["data", *GOLD_GROUP], moved_count)
    return totals.select("data", *GOLD_GROUP, *GOLD_MEASURES, "linhas_movidas")


def compute_daily_trend(sales: DataFrame) -> DataFrame:
    """Compute revenue per category and order date, with rolling 7-day and month-to-date totals."""
    daily_revenue = (
        get_dated_sales(sales.dropna(subset="categoria"))
        .groupBy("categoria", "dia")
        .agg(sum_money("valor_total").alias("receita"))
    )
    rolling_window = (
        Window.partitionBy("categoria").orderBy(unix_date("dia")).rangeBetween(-6, 0)
    )
    mtd_window = Window.partitionBy("categoria", trunc("dia", "month")).orderBy("dia")
    return daily_revenue.withColumns(
        {
            "receita_7d": F.sum("receita").over(rolling_window).cast("double"),
            "receita_mes": F.sum("receita").over(mtd_window).cast("double"),
        }
    ).withColumn("receita", col("receita").cast("double"))
