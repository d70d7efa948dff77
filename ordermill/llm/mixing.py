"""Resample sources to target weights with entropy balancing, using only Spark SQL functions.

Each document gets a sampling rate, i.e. its expected number of copies. The rates minimize relative
entropy from a uniform rate of 1, subject to each source meeting its target token count
(Hainmueller, "Entropy Balancing for Causal Effects", 2012). The solution is an exponential tilt,

    rate = min(max_copies, exp(source_multiplier * size ** length_power)),

whose multipliers minimize a convex dual, solved with Newton's method. The gradient is each source's
token surplus, and the Hessian is diagonal because a document belongs to one source. Each iteration
runs one aggregation. Per-source state stays in DataFrames, so any number of sources is supported.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ordermill.llm.frames import WORD_PATTERN, stored
from ordermill.operators.lookup import HotKeys, lookup_join
from ordermill.operators.ranking import running_totals
from ordermill.sources.workspace import release_materialized

# A source-to-weight mapping (missing sources get 0), or a sequence cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

# Convergence tolerance relative to the target. Rounding to whole copies absorbs the residual.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200
# Multiplier at which the rate of every non-empty document underflows to 0.
_LOG_ZERO = -1000.0


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text.cast("string"), lit(WORD_PATTERN)), lit(0)).cast(
        "long"
    )


@dataclass(frozen=True)
class MixConfig:
    """Target weights and sampling settings for a source mix.

    The token budget is `total_share` times the corpus size, split across sources by `weights`. A
    sequence of weights is cycled over the sources in code point order, nulls last. Each document,
    and therefore each source, is sampled at most `max_copies` times. Any shortfall from a capped
    source is redistributed to the others.

    With `length_power=1`, the entropy weights all documents equally, so the fewest documents are
    affected and long ones change most. With 0, it weights all tokens equally, so all documents in
    a source share one rate.
    """

    weights: Weights
    total_share: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.total_share < 0:
            raise ValueError(
                "there must be weights, and no weight or share may be negative"
            )
        if self.max_copies < 1 or not 0 <= self.length_power <= 1:
            raise ValueError(
                "max_copies must be positive, and length_power from 0 to 1"
            )


def plan_mix(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Compute the sampling rate and number of copies for each document.

    Returns `doc_id`, `source`, `size`, `source_size`, `target`, `rate` and `copies` per input row.
    `size` is the document's token count and defaults to the word count of `text`. Each source's
    sampled tokens match its `target` to within half a document, and the result is deterministic.

    Null is treated as a separate source. Documents with no tokens, such as null texts, get one
    copy. Rows with the same source, id and size get the same number of copies, so they are rounded
    like one large document. Empty input gives empty output, and other columns are ignored.
    """
    sizes_df = stored(documents.select(*_base_columns(size)))
    return (
        _fit_mix(sizes_df, config)
        .with_copies(sizes_df)
        .select(
            "doc_id", "key.source", "size", "source_size", "target", "rate", "copies"
        )
    )


def mix_documents(
    documents: DataFrame, config: MixConfig, size: Column | None = None
) -> DataFrame:
    """Repeat each row of `documents` by its `plan_mix` copy count, preserving all columns."""
    plan = _fit_mix(stored(documents.select(*_base_columns(size))), config)
    copies_df = plan.with_copies(
        documents.select(*_base_columns(size), struct("*").alias("row"))
    )
    return copies_df.select(inline(array_repeat("row", col("copies").cast("int"))))


def _base_columns(size: Column | None) -> list[Column]:
    token_count = (
        word_count(col("text")) if size is None else greatest(size.cast("long"), lit(0))
    )
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct(col("source").cast("string").alias("source"))
    return [
        col("doc_id").cast("long").alias("doc_id"),
        join_key.alias("key"),
        token_count.alias("size"),
    ]


@dataclass(frozen=True)
class _MixPlan:
    """Fitted per-source parameters for computing document copy counts without a shuffle."""

    recipe: MixConfig
    sources: DataFrame
    hot: HotKeys

    def with_rates(self, df: DataFrame) -> DataFrame:
        """Add the sampling `rate` and the ranking key `queue`, where the lowest round up first.

        The key comes from Pareto sampling (Rosén, 1997), so the probability of rounding a document
        up is approximately the fractional part of its rate.
        """
        rates_df = lookup_join(df, self.sources, ["key"], "left", self.hot)
        rates_df = rates_df.withColumn("rate", _sampling_rate(self.recipe))
        hash_bits = shiftrightunsigned(
            xxhash64(lit(self.recipe.seed), "doc_id", "size"), 12
        )
        uniform = (hash_bits + 0.5) / 2.0**52
        fraction = col("rate") % 1
        odds_ratio = try_divide(uniform * (1 - fraction), fraction * (1 - uniform))
        return rates_df.withColumn("queue", odds_ratio)

    def with_copies(self, df: DataFrame) -> DataFrame:
        extra_copy = when(col("queue") <= col("cutoff"), 1).otherwise(0)
        return self.with_rates(df).withColumn("copies", floor("rate") + extra_copy)


def _fit_mix(sizes_df: DataFrame, config: MixConfig) -> _MixPlan:
    # Documents with the same source and size share a rate, so even a huge source has few groups.
    histogram_df = stored(
        sizes_df.groupBy("key", "size").agg(F.sum("size").alias("tokens"))
    )
    sources_df = _solve_multipliers(
        histogram_df, _compute_targets(histogram_df, config), config
    )
    plan = _MixPlan(config, sources_df, HotKeys(sizes_df, ["key"]))
    cutoffs_df = _compute_rounding_cutoffs(plan.with_rates(sizes_df))
    return replace(plan, sources=stored(sources_df.join(cutoffs_df, "key", "left")))


def _sampling_rate(config: MixConfig) -> Column:
    log_rate = col("multiplier") * F.pow("size", config.length_power)
    capped_rate = least(exp(log_rate), lit(float(config.max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(1.0)


def _compute_targets(histogram_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target`: its weight times a global scale, capped at its capacity.

    Assuming any set of sources is capped gives a lower bound on the scale. The sources that are
    actually capped sort first by capacity per unit weight, so the true scale is the maximum over
    the prefixes of that ordering.
    """
    sources_df = histogram_df.groupBy("key").agg(F.sum("tokens").alias("source_size"))
    sources_df = _with_weights(sources_df, config.weights)
    size = col("source_size")
    weight = col("weight")
    order_by = [try_divide(size, weight), "key"]
    sum_cols = {
        "sizes": size,
        "spent": when(weight > 0, size).otherwise(0),
        "weights": weight,
    }
    sources_df = stored(running_totals(sources_df, order_by, sum_cols))
    capped_tokens = config.max_copies * (col("spent") - size)
    scale = try_divide(
        config.total_share * col("sizes_all") - capped_tokens,
        col("weights_all") - col("weights") + weight,
    )
    max_scale = sources_df.filter(weight > 0).agg(F.max(scale)).first()[0] or 0.0
    target = least(weight * max_scale, (config.max_copies * size).cast("double"))
    return sources_df.select("key", "source_size", target.alias("target"))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source = col("key.source")
    if isinstance(weights, Mapping):
        cases = (when(source.eqNullSafe(name), float(w)) for name, w in weights.items())
        return sources_df.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered_df = running_totals(
        sources_df, [source.asc_nulls_last()], {"place": lit(1)}
    )
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    weight = lit([float(weight) for weight in weights])[weight_index]
    return numbered_df.select(*sources_df.columns, weight.alias("weight"))


def _solve_multipliers(
    histogram_df: DataFrame, targets_df: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for each source's `multiplier`, using bisection if a Newton step leaves the bracket."""
    multiplier = col("multiplier")
    target = col("target")
    expected_tokens = col("taken")
    max_multiplier = math.log(config.max_copies) + 1
    is_capped = target >= config.max_copies * col("source_size")
    state_df = targets_df.withColumns(
        {
            "multiplier": when(target <= 0, _LOG_ZERO)
            .when(is_capped, max_multiplier)
            .otherwise(0.0),
            "low": least(log(try_divide(target, "source_size")), lit(0.0)) - 1,
            "high": lit(max_multiplier),
        }
    )
    rate = _sampling_rate(config)
    derivative = when(
        rate < config.max_copies, rate * F.pow("size", config.length_power)
    )
    agg_exprs = [
        F.sum(col("tokens") * rate).alias("taken"),
        F.sum(col("tokens") * derivative).alias("hessian"),
    ]
    converged = F.abs(expected_tokens - target) <= greatest(
        _TOLERANCE * target, lit(0.01)
    )
    low = when(expected_tokens < target, multiplier).otherwise(col("low"))
    high = when(expected_tokens > target, multiplier).otherwise(col("high"))
    # Step in log space, which is closer to linear in the multiplier and has the same root.
    newton = multiplier - try_divide(
        expected_tokens * log(try_divide(expected_tokens, target)), "hessian"
    )
    next_multiplier = (
        when(converged, multiplier)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    updates = {
        "multiplier": next_multiplier,
        "low": low,
        "high": high,
        "settled": converged,
    }

    columns = state_df.columns
    hot_keys = HotKeys(histogram_df, ["key"])
    for iteration in range(_MAX_ITERATIONS):
        joined_df = lookup_join(
            histogram_df, state_df.select(columns), ["key"], hot=hot_keys
        )
        previous_df = state_df
        state_df = stored(
            joined_df.groupBy(columns).agg(*agg_exprs).withColumns(updates)
        )
        if iteration:
            release_materialized(previous_df)
        if state_df.filter(~col("settled")).isEmpty():
            return state_df.select(*targets_df.columns, "multiplier")
    raise ArithmeticError(
        f"the rates have not settled after {_MAX_ITERATIONS} iterations"
    )


def _compute_rounding_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Find the `queue` cutoff for rounding up that brings each source closest to its target."""
    size = col("size")
    grouped_df = rates_df.groupBy("key", "target", "queue").agg(
        F.sum(floor("rate") * size).alias("certain"),
        F.sum(when(col("queue").isNotNull(), size).otherwise(0)).alias("size"),
    )
    cumulative_df = running_totals(
        grouped_df, ["queue"], {"floor": col("certain"), "up": size}, ["key"]
    )
    should_round_up = col("floor_all") + col("up") - size / 2 <= col("target")
    return (
        cumulative_df.filter(should_round_up)
        .groupBy("key")
        .agg(F.max("queue").alias("cutoff"))
    )
