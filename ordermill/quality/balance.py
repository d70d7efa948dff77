"""Diagnose batch reconciliation failures and reconcile Gold with Silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from ordermill.functions.money import sum_money
from ordermill.operators.frames import merge_totals
from ordermill.plans.audit import COUNT_COLUMNS, verdict
from ordermill.plans.layers import normalize_as_raw, has_gold_group
from ordermill.sources.inputs import Inputs
from ordermill.sources.tables import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    SILVER,
    Table,
)


def find_duplicate_snapshot_keys(inputs: Inputs) -> DataFrame:
    """Find duplicate keys within a snapshot and count the order lines affected by join fan-out."""

    def find_duplicates(snapshots: DataFrame, table: Table) -> DataFrame:
        key, *attributes = table.columns
        duplicate_keys = (
            snapshots.filter(col(key) != "")
            .groupBy("ingest_date", key)
            .agg(
                count("*").alias("linhas"),
                count_distinct(struct(*attributes)).alias("versoes"),
            )
            .filter(col("linhas") > 1)
        )
        line_counts = inputs.orders.groupBy("ingest_date", key).agg(
            count("*").alias("linhas_pedido")
        )
        return (
            duplicate_keys.join(line_counts, ["ingest_date", key], "left")
            .fillna({"linhas_pedido": 0})
            .select(lit(table.name).alias("tabela"), "*")
            .withColumnRenamed(key, "chave")
        )

    return find_duplicates(inputs.customers, CUSTOMERS).union(
        find_duplicates(inputs.products, PRODUCTS)
    )


def find_unreconciled_orders(
    orders: DataFrame, sales: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Find orders with duplicated or dropped lines per batch, counting each layer independently."""
    layers = {
        ORDERS: normalize_as_raw(orders, ORDERS),
        SILVER: sales,
        QUARANTINE: rejects,
    }
    counts = (
        df.select(col(table.partition).alias("data"), "pedido_id").withColumn(
            COUNT_COLUMNS[table], lit(1)
        )
        for table, df in layers.items()
    )
    count_diff = col("total_validos") + col("total_rejeitados") - col("total_raw")
    totals = merge_totals(counts, ["data", "pedido_id"]).withColumn(
        "diferenca", count_diff
    )
    return totals.filter(col("diferenca") != 0)


def reconcile_gold(sales: DataFrame, gold: DataFrame) -> DataFrame:
    """Check per batch that Silver totals equal Gold plus the rows missing a state or category."""
    is_ungrouped = ~has_gold_group()
    silver_totals = sales.groupBy("data").agg(
        F.sum("quantidade").alias("quantidade_silver"),
        sum_money("valor_total").alias("valor_silver"),
        count_if(is_ungrouped).alias("linhas_sem_grupo"),
        F.sum(when(is_ungrouped, col("quantidade"))).alias("quantidade_sem_grupo"),
        sum_money(when(is_ungrouped, col("valor_total"))).alias("valor_sem_grupo"),
    )
    gold_totals = gold.groupBy("data").agg(
        F.sum("quantidade_total").alias("quantidade_gold"),
        sum_money("valor_total_vendas").alias("valor_gold"),
    )
    units_match, revenue_matches = (
        col(f"{measure}_silver") == col(f"{measure}_gold") + col(f"{measure}_sem_grupo")
        for measure in ("quantidade", "valor")
    )
    return merge_totals([silver_totals, gold_totals], ["data"]).select(
        "data",
        "quantidade_silver",
        col("valor_silver").cast("double"),
        "quantidade_gold",
        col("valor_gold").cast("double"),
        "linhas_sem_grupo",
        "quantidade_sem_grupo",
        col("valor_sem_grupo").cast("double"),
        verdict(units_match & revenue_matches).alias("conciliacao"),
    )
