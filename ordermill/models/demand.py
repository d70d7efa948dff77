"""Daily order forecasts per category."""

from collections.abc import Iterable
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    element_at,
    explode,
    lit,
    sequence,
    when,
)

from ordermill.functions.dates import order_day, strict_date
from ordermill.sources.workspace import materialize

_DAYS_PER_WEEK = 7


def forecast_latest_week(sales: DataFrame, half_life_days: float = 28) -> DataFrame:
    """Return actual and forecast orders per category for the seven days before the latest batch.

    The forecast is top-down: weekly seasonality and trend are fitted on the total across categories
    to reduce noise, then allocated by category share. All earlier batches are used for training,
    and a day's weight halves every `half_life_days`.
    """
    orders = materialize(
        sales.withColumns({"dia": order_day(), "batch": strict_date("data")})
        .groupBy("categoria", "dia", "pedido_id")
        .agg(F.min("batch").alias("arrived"), F.max("batch").alias("batch"))
        .groupBy("categoria", "dia", "arrived")
        .agg(F.count("pedido_id").alias("pedidos"), F.max("batch").alias("batch"))
    )
    max_batch_date, span_days = orders.agg(
        F.max("batch"), datediff(F.max("batch"), F.min("arrived"))
    ).first()
    latest_batch = lit(max_batch_date).cast("date")
    age = col("age")
    has_known_orders = col("known_orders").isNotNull()
    daily_orders = (
        orders.dropna(subset=["categoria", "dia"])
        .groupBy("categoria", datediff(latest_batch, "dia").alias("age"))
        .agg(
            F.sum("pedidos").alias("pedidos"),
            F.sum(when(col("arrived") < latest_batch, col("pedidos"))).alias(
                "known_orders"
            ),
        )
    )

    history = daily_orders.filter(has_known_orders & (age > _DAYS_PER_WEEK))
    totals_by_age = dict(history.groupBy("age").agg(F.sum("known_orders")).collect())
    decay = 0.5 ** (1 / half_life_days)
    weighted_total = (
        sum(count * decay**age_days for age_days, count in totals_by_age.items()) or 1
    )
    weighted_orders = when(
        age > _DAYS_PER_WEEK, col("known_orders") * F.pow(lit(decay), age)
    ).otherwise(0)
    category_share = F.sum(weighted_orders) / weighted_total
    # Skip days before the first batch's week: only late-arriving orders are known for them.
    daily_forecasts = lit(
        _forecast_daily_totals(totals_by_age, (span_days or 0) + _DAYS_PER_WEEK, decay)
    )
    return (
        daily_orders.filter(has_known_orders)
        .groupBy("categoria")
        .agg(category_share.alias("share"))
        .withColumn("age", explode(sequence(lit(1), lit(_DAYS_PER_WEEK))))
        .join(daily_orders, ["categoria", "age"], "left")
        .select(
            "categoria",
            date_sub(latest_batch, age).alias("dia"),
            coalesce("pedidos", lit(0)).alias("pedidos"),
            (col("share") * element_at(daily_forecasts, age)).alias("previsao"),
        )
    )


def _forecast_daily_totals(
    totals: dict[int, int], max_age: int, decay: float
) -> list[float]:
    """Forecast the totals at ages 1 to 7 days from the daily `totals` up to `max_age`.

    Weekday factors are weighted medians and the trend is a Theil-Sen fit, so both are robust to
    outliers such as promotions.
    """

    def weighted_median(age_value_pairs: Iterable[tuple[float, float]]) -> float:
        sorted_pairs = sorted((value, decay**age) for age, value in age_value_pairs)
        cum_weights = list(accumulate(weight for _, weight in sorted_pairs))
        upper_half = (
            value
            for (value, _), w in zip(sorted_pairs, cum_weights)
            if 2 * w >= cum_weights[-1]
        )
        return next(upper_half, 0)

    ages = range(_DAYS_PER_WEEK + 1, max_age + 1)
    seasonality = [
        weighted_median(
            (age, totals.get(age, 0)) for age in ages if age % _DAYS_PER_WEEK == weekday
        )
        for weekday in range(_DAYS_PER_WEEK)
    ]
    levels = {
        age: totals.get(age, 0) / seasonality[age % _DAYS_PER_WEEK]
        for age in ages
        if seasonality[age % _DAYS_PER_WEEK]
    }
    same_weekday_pairs = (
        (a, b) for a, b in combinations(levels, 2) if (b - a) % _DAYS_PER_WEEK == 0
    )
    slope = weighted_median(
        ((a + b) / 2, (levels[b] - levels[a]) / (b - a)) for a, b in same_weekday_pairs
    )
    intercept = weighted_median(
        (age, level - slope * age) for age, level in levels.items()
    )
    forecast_ages = range(1, _DAYS_PER_WEEK + 1)
    return [
        max(0.0, float(intercept + slope * age)) * seasonality[age % _DAYS_PER_WEEK]
        for age in forecast_ages
    ]
