"""Data quality checks on raw input, before validation rules are applied."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    length,
    lit,
    struct,
    when,
)

from ordermill.functions.dates import strict_date
from ordermill.functions.money import is_finite
from ordermill.functions.text import empty_to_null
from ordermill.operators.lookup import lookup_join, materialize_if_large
from ordermill.sources.tables import Table

# Arrival lag bucket labels and their inclusive upper bounds, in days.
_LAG_BUCKETS = {"futura": -1, "0-7": 7, "8-14": 14, "15-28": 28}
_OVERFLOW_LAG_BUCKET = "29+"


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Profile each column per batch: nulls, exact distinct count, max length and numeric range.

    All columns share one scan, and map-side aggregation reduces them to distinct values before the
    shuffle.
    """

    def to_value_struct(col_name: str) -> Column:
        is_string = table.types[col_name] == "string"
        return struct(
            lit(col_name).alias("coluna"),
            (col(col_name) if is_string else lit(None)).cast("string").alias("text"),
            (lit(None) if is_string else col(col_name)).cast("double").alias("number"),
        )

    unpivoted = df.select(
        "ingest_date", inline(array(*map(to_value_struct, table.columns)))
    )
    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    finite_value = when(is_finite("number"), col("number"))
    return (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .groupBy(lit(table.name).alias("tabela"), "ingest_date", "coluna")
        .agg(
            F.sum("count").alias("linhas"),
            F.sum(when(is_not_null, 0).otherwise(col("count"))).alias("nulos"),
            count_if(is_not_null).alias("distintos"),
            F.max(length("text")).alias("maior_comprimento"),
            F.min(finite_value).alias("minimo"),
            F.max(finite_value).alias("maximo"),
        )
    )


def find_duplicate_lines(orders: DataFrame) -> DataFrame:
    """Find duplicate (order, product) pairs within or across batches."""
    key_cols = ["pedido_id", "product_id"]
    version_cols = ["cliente_id", "quantidade", "data_pedido"]
    keyed_lines = orders.dropna(subset=key_cols)
    # Nearly all lines are unique, so run the expensive distinct counts on the duplicates only.
    duplicate_keys = (
        keyed_lines.groupBy(*key_cols)
        .agg(count("*").alias("linhas"))
        .filter(col("linhas") > 1)
    )
    return (
        lookup_join(keyed_lines, materialize_if_large(duplicate_keys), key_cols)
        .groupBy(*key_cols, "linhas")
        .agg(
            count_distinct("ingest_date").alias("lotes"),
            F.min("ingest_date").alias("primeiro_lote"),
            F.max("ingest_date").alias("ultimo_lote"),
            count_distinct(struct(*version_cols)).alias("versoes"),
        )
    )


def compute_arrival_lags(orders: DataFrame) -> DataFrame:
    """Bucket each batch's lines by arrival lag, counting missing and invalid dates separately."""
    lag, line_count = col("lag"), col("count")
    bucket = when(empty_to_null("data_pedido").isNull(), "ausente").when(
        lag.isNull(), "invalida"
    )
    for label, max_days in _LAG_BUCKETS.items():
        bucket = bucket.when(lag <= max_days, label)
    batch_total = F.sum("linhas").over(Window.partitionBy("ingest_date"))
    return (
        orders.groupBy("ingest_date", "data_pedido")
        .count()
        .withColumn(
            "lag", datediff(strict_date("ingest_date"), strict_date("data_pedido"))
        )
        .groupBy("ingest_date", bucket.otherwise(_OVERFLOW_LAG_BUCKET).alias("faixa"))
        .agg(
            F.sum(line_count).alias("linhas"),
            (F.sum(lag * line_count) / F.sum(line_count)).alias("atraso_medio"),
            F.max(lag).alias("atraso_maximo"),
        )
        .withColumn("fracao", col("linhas") / batch_total)
        .select(
            "ingest_date", "faixa", "linhas", "fracao", "atraso_medio", "atraso_maximo"
        )
    )


def find_inconsistent_orders(orders: DataFrame) -> DataFrame:
    """Find orders with more than one customer or order date across all batches.

    Strings are compared exactly, and a missing value counts as a distinct value. `divergencia`
    indicates what differs: `cliente` (customer), `data` (date) or `ambos` (both).
    """
    header_cols = (
        empty_to_null(name).alias(name)
        for name in ("pedido_id", "cliente_id", "data_pedido")
    )
    # Wrap values in an array so that count_distinct includes nulls.
    distinct_exprs = {"clientes": array("cliente_id"), "datas": array("data_pedido")}
    summaries = (
        orders.select(*header_cols, "ingest_date")
        .dropna(subset="pedido_id")
        .groupBy("pedido_id")
        .agg(
            *(
                count_distinct(expr).alias(name)
                for name, expr in distinct_exprs.items()
            ),
            count("*").alias("linhas"),
            F.min("ingest_date").alias("primeiro_lote"),
            F.max("ingest_date").alias("ultimo_lote"),
        )
    )
    customers_differ = col("clientes") > 1
    dates_differ = col("datas") > 1
    conflict_type = (
        when(customers_differ & dates_differ, "ambos")
        .when(customers_differ, "cliente")
        .otherwise("data")
    )
    output_cols = [
        "pedido_id",
        conflict_type.alias("divergencia"),
        *summaries.columns[1:],
    ]
    return summaries.filter(customers_differ | dates_differ).select(*output_cols)
