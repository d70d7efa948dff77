"""Reports on quarantined order lines.

`rejects` is the quarantine layer; `validated_orders` is the output of `layers.validate_orders`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from ordermill.functions.money import sum_money, line_total
from ordermill.functions.text import normalize_id
from ordermill.operators.latest import as_of_snapshot
from ordermill.operators.lookup import materialize_if_large
from ordermill.operators.ranking import top_n_per_group
from ordermill.plans.layers import (
    REASONS,
    UNKNOWN_CUSTOMER,
    UNKNOWN_PRODUCT,
    get_snapshot_prices,
)
from ordermill.sources.tables import ORDERS


def compute_rejection_rates(validated_orders: DataFrame) -> DataFrame:
    """Compute rejection counts (total and as the only reason) and rates per batch and reason."""
    reason_counts = validated_orders.groupBy("data", "motivo_rejeicao").count()
    reason = col("motivo")

    def count_lines_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        reason_counts.withColumn("motivo", explode(lit(list(REASONS))))
        .groupBy("data", "motivo")
        .agg(
            count_lines_if(_has_reason(reason)).alias("linhas"),
            count_lines_if(col("motivo_rejeicao") == reason).alias("linhas_so_este"),
            F.sum("count").alias("total_raw"),
        )
        .withColumn("taxa", col("linhas") / col("total_raw"))
    )


def find_unknown_keys(
    rejects: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return each unknown id's rejection count, batch range and whether it is in any snapshot."""
    key_stats = (
        _unknown_ids(rejects)
        .groupBy("coluna", "valor")
        .agg(
            F.sum("linhas").alias("linhas"),
            count("*").alias("lotes"),
            F.min("data").alias("primeiro_lote"),
            F.max("data").alias("ultimo_lote"),
        )
    )
    known_ids = _snapshot_ids(customers, products).drop("data").distinct()
    flagged = key_stats.join(
        known_ids.withColumn("em_outro_lote", lit(True)), ["coluna", "valor"], "left"
    )
    return flagged.fillna({"em_outro_lote": False})


def suggest_key_repairs(
    rejects: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Match unknown ids to snapshot ids from the same batch, ignoring case and padding.

    A correction is suggested only when there is exactly one candidate.
    """
    normalized_id = normalize_id("valor").alias("loose")
    candidates = (
        _snapshot_ids(customers, products)
        .groupBy("data", "coluna", normalized_id)
        .agg(count_distinct("valor").alias("candidatos"), F.min("valor").alias("least"))
        .filter(col("loose") != "")
    )
    suggestion = when(col("candidatos") == 1, col("least")).alias("sugestao")
    return (
        _unknown_ids(rejects)
        .select("*", normalized_id)
        .join(candidates, ["data", "coluna", "loose"])
        .select("data", "coluna", "valor", "candidatos", suggestion, "linhas")
    )


def estimate_rejected_revenue(rejects: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate rejected revenue per batch and combination of reasons at the last known price."""
    # A large lookup scans the rejects twice, and recomputing them takes two joins over all orders.
    rejects = materialize_if_large(
        rejects.select("data", "motivo_rejeicao", "product_id", "quantidade")
    )
    with_price = as_of_snapshot(
        rejects,
        get_snapshot_prices(products),
        "product_id",
        "ingest_date",
        at=col("data"),
    )
    line_revenue = when(col("quantidade") > 0, line_total("quantidade", "preco"))
    return with_price.groupBy("data", "motivo_rejeicao").agg(
        count("*").alias("linhas"),
        count(line_revenue).alias("linhas_valoradas"),
        sum_money(line_revenue).cast("double").alias("valor_estimado"),
    )


def find_partially_rejected_orders(
    validated_orders: DataFrame, sales: DataFrame
) -> DataFrame:
    """Find orders with both accepted and rejected lines in a batch; their value is understated."""
    key_cols = ["data", "pedido_id"]
    has_order_id = col("pedido_id").isNotNull()
    partially_rejected = (
        validated_orders.filter(has_order_id)
        .groupBy(*key_cols)
        .agg(
            count_if(col("motivo_rejeicao").isNull()).alias("linhas_aceitas"),
            count("motivo_rejeicao").alias("linhas_rejeitadas"),
        )
        .filter((col("linhas_aceitas") > 0) & (col("linhas_rejeitadas") > 0))
    )
    revenue = sum_money("valor_total").cast("double").alias("valor_aceito")
    return partially_rejected.join(
        sales.filter(has_order_id).groupBy(*key_cols).agg(revenue), key_cols
    )


def stratified_sample(rejects: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to `size` rejects from each batch and combination of reasons.

    Each row gets a pseudorandom arrival time from a hash of its content, and the earliest arrivals
    are selected, so the sample is independent of partitioning and row order. For n duplicates of a
    row, only the first `size` arrivals can be selected. Those are generated directly: the
    interarrival time between arrivals i - 1 and i is exponential with rate n - i + 1.
    """
    strata_cols = ["data", "motivo_rejeicao"]
    row_counts = rejects.groupBy(*strata_cols, *ORDERS.columns).agg(
        count("*").alias("copies")
    )
    row_hash = xxhash64(lit(seed), to_json(struct(*strata_cols, *ORDERS.columns)))

    def add_interarrival_time(acc: Column, arrival_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("content", arrival_index), 12) + 0.5
        ) / 2**52
        return acc - log(uniform) / (col("copies") - arrival_index + 1)

    arrivals = (
        row_counts.withColumn("content", row_hash)
        .withColumn("copy", explode(sequence(lit(1), least("copies", lit(size)))))
        .withColumn(
            "time", aggregate(sequence(lit(1), "copy"), lit(0.0), add_interarrival_time)
        )
    )
    sampled = top_n_per_group(
        arrivals, strata_cols, ["time", *ORDERS.columns], size, "posicao"
    )
    totals = row_counts.groupBy(*strata_cols).agg(
        F.sum("copies").alias("total_estrato")
    )
    return sampled.join(totals, strata_cols).select(
        *strata_cols, "posicao", "total_estrato", *ORDERS.columns
    )


def _has_reason(reason: Column | str) -> Column:
    return col("motivo_rejeicao").contains(reason)


def _unknown_ids(rejects: DataFrame) -> DataFrame:
    """Count the lines rejected for an unknown id, by batch, id column and value."""
    id_cols = ["cliente_id", "product_id"]
    ids = rejects.unpivot(["data", "motivo_rejeicao"], id_cols, "coluna", "valor")
    reason = when(col("coluna") == "cliente_id", UNKNOWN_CUSTOMER).otherwise(
        UNKNOWN_PRODUCT
    )
    unknown = ids.filter(_has_reason(reason))
    return unknown.groupBy("data", "coluna", "valor").agg(count("*").alias("linhas"))


def _snapshot_ids(customers: DataFrame, products: DataFrame) -> DataFrame:
    def select_ids(snapshots: DataFrame, id_col: str) -> DataFrame:
        ids = snapshots.select("ingest_date", lit(id_col), id_col)
        return ids.toDF("data", "coluna", "valor")

    return select_ids(customers, "cliente_id").union(select_ids(products, "product_id"))
