"""Gap-based sessionization of customer purchases, merging sessions bridged by late orders.

`session_window` would need a watermark, and would keep the order ids of a session in one state row.
A catch-all customer has one unbounded session, so orders are counted from a purchase table instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    exists,
    explode,
    flatten,
    floor,
    lag,
    lit,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.money import MONEY_DECIMAL_TYPE, sum_money
from ordermill.operators.frames import collect_batch_dates
from ordermill.operators.lookup import lookup_join
from ordermill.operators.sizes import is_large
from ordermill.plans.layers import get_dated_sales, build_sales_fact
from ordermill.sources.inputs import Inputs
from ordermill.sources.state import StateTable, part_name, split_part_name
from ordermill.sources.storage import Location
from ordermill.sources.workspace import materialize, release_materialized
from ordermill.streaming.increments import SnapshotLoader, for_each_order_micro_batch

_PURCHASE_KEY = {"cliente_id": "string", "pedido_id": "string", "dia": "date"}
_SESSION_TYPES = {
    "cliente_id": "string",
    "inicio": "date",
    "fim": "date",
    "linhas": "bigint",
    "qtd_pedidos": "bigint",
    "receita": "double",
}


class PurchaseSessions:
    """Customer sessions in which consecutive order dates are at most `gap_days` apart.

    Purchases are partitioned by week, and sessions by their start and end week. A micro-batch reads
    and rewrites only the partitions that its order dates can affect.
    """

    def __init__(self, folder: Location, gap_days: int = 2):
        self.folder = folder
        self.gap_days = gap_days
        self.sessions = StateTable(folder / "sessions", _SESSION_TYPES)
        self.purchases = StateTable(
            folder / "purchases",
            {**_PURCHASE_KEY, "linhas": "bigint", "receita": MONEY_DECIMAL_TYPE},
        )

    def start(
        self, orders: DataFrame, snapshots: SnapshotLoader, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that extends, merges and opens sessions for each micro-batch of `orders`."""
        return for_each_order_micro_batch(
            orders, snapshots, self.folder, self._add, interval
        )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _add(self, inputs: Inputs, change_id: str) -> None:
        """Sessionize the new purchases together with the purchases of the sessions they affect."""
        if change_id in self.sessions.changes():
            return
        # A large micro-batch produces reasonably sized files without repartitioning.
        is_small = not is_large(inputs.orders)
        if change_id not in self.purchases.changes():
            purchase_totals = (
                get_dated_sales(build_sales_fact(inputs))
                .groupBy(*_PURCHASE_KEY)
                .agg(
                    count("*").alias("linhas"),
                    sum_money("valor_total").alias("receita"),
                )
            )
            part = part_name(lit(change_id), _week_index(col("dia")))
            self.purchases.write_parts(
                change_id, purchase_totals, part, gathered=is_small
            )

        part_keys = {part: split_part_name(part) for part in self.purchases.parts()}
        new_purchases = self.purchases.read(
            {
                part
                for part, (part_change, _) in part_keys.items()
                if part_change == change_id
            }
        )
        new_days = materialize(
            new_purchases.groupBy("cliente_id").agg(collect_set("dia").alias("days"))
        )
        affected_parts = self._parts_near(new_days)
        stored_sessions = self.sessions.read(affected_parts).join(
            new_days, "cliente_id", "left"
        )
        min_day = date_sub("inicio", self.gap_days)
        max_day = date_add("fim", self.gap_days)
        is_affected = exists(
            "days", lambda day: day.between(min_day, max_day)
        ).eqNullSafe(True)

        session_days = stored_sessions.filter(is_affected).select(
            "cliente_id", sequence("inicio", "fim")
        )
        days = array_distinct(flatten(collect_list("days"))).alias("days")
        affected_days = materialize(
            new_days.union(session_days).groupBy("cliente_id").agg(days)
        )
        weeks = _collect_affected_weeks(affected_days)
        candidates = self.purchases.read(
            {part for part, (_, w) in part_keys.items() if int(w) in weeks}
        )
        customer_purchases = lookup_join(candidates, affected_days, ["cliente_id"])
        recomputed = self._group(
            customer_purchases.filter(array_contains("days", col("dia")))
        )

        sessions = (
            stored_sessions.filter(~is_affected).drop("days").unionByName(recomputed)
        )
        part = part_name(_week_index(col("inicio")), _week_index(col("fim")))
        self.sessions.write_parts(
            change_id, sessions, part, affected_parts, gathered=True
        )
        release_materialized(new_days, affected_days)

    def _parts_near(self, new_days: DataFrame) -> set[str]:
        """Return the partitions that may hold a session within `gap_days` of any new order date."""
        weeks = _collect_affected_weeks(new_days, margin_days=self.gap_days)
        week_ranges = {
            part: map(int, split_part_name(part)) for part in self.sessions.parts()
        }
        return {
            p
            for p, (first, last) in week_ranges.items()
            if any(first <= w <= last for w in weeks)
        }

    def _group(self, purchases: DataFrame) -> DataFrame:
        """Sessionize purchases. Per-customer windows run on daily totals, not individual orders.

        An order can span days and micro-batches, so it is counted only on rows that have no
        previous row for that order in the same session.
        """
        sums = [F.sum("linhas").alias("linhas"), F.sum("receita").alias("receita")]
        order_window = Window.partitionBy("cliente_id", "pedido_id").orderBy("dia")
        daily_totals = (
            purchases.withColumn("seen_before", lag("dia").over(order_window))
            .groupBy("cliente_id", "dia", "seen_before")
            .agg(*sums, count("pedido_id").alias("orders"))
        )
        customer_window = Window.partitionBy("cliente_id").orderBy("dia")
        gap = datediff("dia", lag("dia").over(customer_window))
        already_counted = col("seen_before") >= col("inicio")
        return (
            daily_totals.withColumn(
                "opens", when(gap.isNull() | (gap > self.gap_days), col("dia"))
            )
            .withColumn("inicio", F.max("opens").over(customer_window))
            .groupBy("cliente_id", "inicio")
            .agg(
                F.max("dia").alias("fim"),
                F.sum("linhas").alias("linhas"),
                F.sum(when(already_counted, 0).otherwise(col("orders"))).alias(
                    "qtd_pedidos"
                ),
                F.sum("receita").cast("double").alias("receita"),
            )
        )


def _week_index(day: Column) -> Column:
    return floor(unix_date(day) / 7)


def _collect_affected_weeks(customer_days: DataFrame, margin_days: int = 0) -> set[int]:
    """Collect the weeks within `margin_days` of any of `days`. The date range bounds their count."""
    day = col("day")
    weeks = sequence(
        _week_index(date_sub(day, margin_days)), _week_index(date_add(day, margin_days))
    )
    days = customer_days.select(explode("days").alias("day"))
    return set(
        collect_batch_dates(days.select(explode(weeks).alias("week")), column="week")
    )
