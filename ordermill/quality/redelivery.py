"""Diff a resent batch against the original delivery, for review before overwriting it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from ordermill.functions.money import sum_money
from ordermill.operators.frames import collect_batch_dates, merge_totals
from ordermill.plans.layers import GOLD_GROUP, has_gold_group, build_sales_fact
from ordermill.sources.inputs import Inputs
from ordermill.sources.tables import ORDERS


def diff_order_lines(orders: DataFrame, resent: DataFrame) -> DataFrame:
    """Return order lines whose occurrence count differs between the original and resent batch."""
    original = orders.filter(col("ingest_date").isin(collect_batch_dates(resent)))
    counts = merge_totals(
        [
            original.withColumn("vezes_antes", lit(1)),
            resent.withColumn("vezes_depois", lit(1)),
        ],
        ["ingest_date", *ORDERS.columns],
    )
    count_diff = col("vezes_depois") - col("vezes_antes")
    change_type = when(count_diff > 0, "incluida").otherwise("removida")
    return counts.filter(count_diff != 0).withColumn("mudanca", change_type)


def diff_gold(inputs: Inputs, resent: DataFrame) -> DataFrame:
    """Return Gold groups whose units, order count or revenue differ between deliveries.

    Totals default to 0 when a group is absent from a delivery.
    """
    original = inputs.only(collect_batch_dates(resent))
    keys = ["data", *GOLD_GROUP]

    def compute_totals(delivery: Inputs, suffix: str) -> DataFrame:
        grouped = build_sales_fact(delivery).filter(has_gold_group()).groupBy(*keys)
        return grouped.agg(
            F.sum("quantidade").alias(f"quantidade_{suffix}"),
            count_distinct("pedido_id").alias(f"pedidos_{suffix}"),
            sum_money("valor_total").alias(f"receita_{suffix}"),
        )

    totals = [
        compute_totals(original, "antes"),
        compute_totals(original._replace(orders=resent), "depois"),
    ]
    units_diff, orders_diff, revenue_diff = (
        col(f"{measure}_depois") - col(f"{measure}_antes")
        for measure in ("quantidade", "pedidos", "receita")
    )
    changed = merge_totals(totals, keys).filter(
        (units_diff != 0) | (orders_diff != 0) | (revenue_diff != 0)
    )
    money_cols = ("receita_antes", "receita_depois", "diferenca")
    return changed.withColumn("diferenca", revenue_diff).withColumns(
        {name: col(name).cast("double") for name in money_cols}
    )
