"""Data quality rules that report all failure reasons for each row."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from ordermill.operators.lookup import HotKeys, lookup_join, with_source_partition

REASON_SEPARATOR = "; "


@dataclass(frozen=True, eq=False)
class ValueRule:
    """Row-level check that fails when `broken` is true. `broken` must never evaluate to null."""

    reason: str
    broken: Column


@dataclass(frozen=True, eq=False)
class KeyRule:
    """Referential integrity check: `key` must exist in `listed_in`. A null key always fails."""

    reason: str
    listed_in: DataFrame
    key: Sequence[str]


def with_failure_reasons(
    df: DataFrame,
    rules: Sequence[ValueRule | KeyRule],
    output_column: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add `output_column` with all failure reasons in rule order, or null if every rule passes.

    Each input row is returned exactly once, even if a lookup table has duplicate keys.
    """
    key_rules = [rule for rule in rules if isinstance(rule, KeyRule)]
    hot_keys = hot_keys or HotKeys(df, *(rule.key for rule in key_rules))
    checked_df = with_source_partition(df, *(rule.listed_in for rule in key_rules))
    reasons = []
    for index, rule in enumerate(rules):
        if isinstance(rule, KeyRule):
            match_column = f"_listed_{index}"
            keys_df = (
                rule.listed_in.select(*rule.key)
                .distinct()
                .withColumn(match_column, lit(True))
            )
            checked_df = lookup_join(checked_df, keys_df, rule.key, "left", hot_keys)
            reasons.append(when(col(match_column).isNull(), rule.reason))
        else:
            reasons.append(when(rule.broken, rule.reason))
    combined_reasons = when(
        coalesce(*reasons).isNotNull(), concat_ws(REASON_SEPARATOR, *reasons)
    )
    return checked_df.select(*df.columns, combined_reasons.alias(output_column))


def passes_all_rules(rules: Sequence[ValueRule]) -> Column:
    """Return a predicate for rows that pass all `rules`, which Spark can push down to the scan."""
    return reduce(lambda acc, rule: acc & ~rule.broken, rules, lit(True))
