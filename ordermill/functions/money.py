"""Money arithmetic that is deterministic to the cent regardless of partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

# Amounts are stored as doubles but summed as decimals, because double sums depend on row order.
MONEY_DECIMAL_TYPE = "decimal(38,2)"
MONEY_DECIMAL_LIMIT = 1e36


def is_finite(value: Column | str) -> Column:
    """Check that `value` is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < float("inf")


def round_to_cents(amount: Column) -> Column:
    """Round half to even in double arithmetic, so 1.015 gives 1.01 and 0.125 gives 0.12.

    `round` and `bround` use a double's decimal representation and would round 1.015 to 1.02.
    """
    return rint(amount * 100) / 100


def line_total(quantity_col: str, price_col: str) -> Column:
    """Return quantity times price rounded to cents, or null if the price is not finite."""
    return when(
        is_finite(price_col), round_to_cents(col(quantity_col) * col(price_col))
    )


def to_money_decimal(amount: Column | str) -> Column:
    """Convert a double already rounded to cents to `MONEY_DECIMAL_TYPE`.

    A direct cast goes through a string, which is slow, so amounts below 1e12 in magnitude are
    converted via integer cents.
    """
    column = col(amount) if isinstance(amount, str) else amount
    cents = rint(column * 100).cast("bigint").cast("decimal(15,0)")
    fast_path = when(F.abs(column) < 1e12, cents * lit(Decimal("0.01")))
    return fast_path.otherwise(column.cast(MONEY_DECIMAL_TYPE))


def sum_money(amount: Column | str) -> Column:
    """Sum the non-null amounts as `MONEY_DECIMAL_TYPE`, returning 0 if there are none."""
    return coalesce(F.sum(to_money_decimal(amount)), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
