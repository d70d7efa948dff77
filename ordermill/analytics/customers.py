"""Customer analytics: RFM scores and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    expr,
    lit,
    unix_date,
    weekday,
    when,
)

from ordermill.functions.money import MONEY_DECIMAL_TYPE, sum_money
from ordermill.operators.ranking import running_totals
from ordermill.plans.layers import get_dated_sales
from ordermill.sources.workspace import materialize


def compute_rfm_scores(sales: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each customer on recency, frequency and monetary value by percentile rank.

    Ties get the same score, so only distinct values are ranked. This yields a minimum value for
    each score, and customers are compared against those thresholds without a join.
    """
    customers = materialize(
        get_dated_sales(sales)
        .groupBy("cliente_id")
        .agg(
            F.max("dia").alias("ultima_compra"),
            count_distinct("pedido_id").alias("qtd_pedidos"),
            sum_money("valor_total").alias("receita"),
        )
    )
    measures = {
        "nota_r": unix_date("ultima_compra").cast(MONEY_DECIMAL_TYPE),
        "nota_f": col("qtd_pedidos").cast(MONEY_DECIMAL_TYPE),
        "nota_m": col("receita"),
    }
    unpivoted = customers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    ranked = running_totals(
        unpivoted.groupBy("measure", "value").count(),
        order=["value"],
        amounts={"buyers": col("count")},
        group=["measure"],
    )
    score = expr(f"1 + {int(num_buckets)} * (buyers - count) div buyers_all").alias(
        "grade"
    )
    thresholds = (
        ranked.groupBy("measure", score).agg(F.min("value").alias("least")).collect()
    )

    def build_score_column(measure: str) -> Column:
        eligible_scores = (
            when(measures[measure] >= row.least, row.grade)
            for row in thresholds
            if row.measure == measure
        )
        return array_max(array(lit(1), *eligible_scores))

    scored = customers.withColumns(
        {measure: build_score_column(measure) for measure in measures}
    )
    return scored.withColumn("receita", col("receita").cast("double"))


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by week of first purchase."""
    week_start = date_sub("dia", weekday("dia")).alias("monday")
    week_offset = (datediff("monday", "coorte") / 7).cast("int").alias("semana")
    # Every member buys in week 0, so the maximum weekly customer count equals the cohort size.
    cohort_size = F.max("clientes").over(Window.partitionBy("coorte"))
    return (
        get_dated_sales(sales)
        .groupBy("cliente_id", week_start)
        .agg(sum_money("valor_total").alias("receita"))
        .withColumn("coorte", F.min("monday").over(Window.partitionBy("cliente_id")))
        .groupBy("coorte", week_offset)
        .agg(
            count("*").alias("clientes"),
            F.sum("receita").cast("double").alias("receita"),
        )
        .withColumns(
            {"tamanho_coorte": cohort_size, "retencao": col("clientes") / cohort_size}
        )
        .select("coorte", "semana", "clientes", "tamanho_coorte", "retencao", "receita")
    )
