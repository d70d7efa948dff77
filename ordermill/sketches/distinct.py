"""Approximate distinct order and buyer counts over any set of batches, using per-batch sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from ordermill.operators.frames import collect_batch_dates
from ordermill.plans.layers import GOLD_GROUP, has_gold_group
from ordermill.sources.tables import Table

# Sketches have 2^14 entries, for a standard error of 0.8%: 8 KB for HyperLogLog, 128 KB for theta.
_LOG_ENTRIES = 14

GROUP_SKETCHES = Table(
    name="resumos_uf_categoria",
    folder="summaries/resumos_uf_categoria",
    format="parquet",
    partition="data",
    types={
        "uf": "string",
        "categoria": "string",
        "linhas": "bigint",
        "pedidos": "binary",
        "clientes": "binary",
    },
)
BUYER_SKETCHES = Table(
    name="resumos_compradores",
    folder="summaries/resumos_compradores",
    format="parquet",
    partition="data",
    types={"clientes": "binary"},
)


def build_group_sketches(sales: DataFrame) -> DataFrame:
    """Build `GROUP_SKETCHES` rows: HyperLogLog sketches of each Gold group's orders and buyers."""
    return (
        sales.filter(has_gold_group())
        .groupBy("data", *GOLD_GROUP)
        .agg(
            count("*").alias("linhas"),
            hll_sketch_agg("pedido_id", _LOG_ENTRIES).alias("pedidos"),
            hll_sketch_agg("cliente_id", _LOG_ENTRIES).alias("clientes"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge per-batch `sketches` to estimate distinct orders and buyers per state and category."""
    return sketches.groupBy(*GOLD_GROUP).agg(
        F.sum("linhas").alias("linhas"),
        hll_sketch_estimate(hll_union_agg("pedidos")).alias("pedidos_aprox"),
        hll_sketch_estimate(hll_union_agg("clientes")).alias("clientes_aprox"),
    )


def build_buyer_sketches(sales: DataFrame) -> DataFrame:
    """Build `BUYER_SKETCHES` rows: per-batch buyer theta sketches, which support intersection."""
    buyer_sketch = theta_sketch_agg("cliente_id", _LOG_ENTRIES)
    return sales.groupBy("data").agg(buyer_sketch.alias("clientes"))


def estimate_buyer_overlaps(sketches: DataFrame) -> DataFrame:
    """For every pair of batches, estimate the distinct buyers in each batch and in both."""
    estimate = theta_sketch_estimate
    dates = lit(collect_batch_dates(sketches, column="data")).cast("array<string>")
    later_date = explode(F.filter(dates, lambda date: date > col("data")))
    batch_pairs_df = sketches.select("data", later_date, "clientes").toDF(
        "lote_a", "lote_b", "a"
    )
    overlap = least(
        estimate(theta_intersection("a", "b")), estimate("a"), estimate("b")
    )
    return batch_pairs_df.join(
        sketches.select("data", "clientes").toDF("lote_b", "b"), "lote_b"
    ).select(
        "lote_a",
        "lote_b",
        estimate("a").alias("clientes_a"),
        estimate("b").alias("clientes_b"),
        overlap.alias("em_ambos"),
    )
