"""Ranks and running totals that avoid sorting an entire table or group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from ordermill.sources.workspace import materialize


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1000, Spark applies the limit per task before the shuffle, so huge groups are safe.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    ranked_df = df.withColumn(rank_col, row_number().over(window))
    return ranked_df.filter(col(rank_col) <= n)


def running_totals(
    df: DataFrame,
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group: Sequence[str] = (),
    stretch: Column | None = None,
) -> DataFrame:
    """Add an inclusive running total for each of `amounts`, and its group total as `<name>_all`.

    `order` must be unique within a group, and `group` and `amounts` must not be null. Rows are split
    into ordered buckets that are summed in parallel, then offset by the totals of preceding buckets.
    Buckets come from range partitioning unless the caller supplies a bucket index expression as
    `stretch`, which saves a pass.
    """
    columns = df.columns
    if stretch is None:
        partitioned_df = df.repartitionByRange(*group, *order)
        # Range bounds are sampled, so materialize to ensure both scans see the same buckets.
        df = materialize(partitioned_df.withColumn("_stretch", spark_partition_id()))
    else:
        df = df.withColumn("_stretch", stretch)

    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        df.groupBy(*group, "_stretch")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group,
            "_stretch",
            *(
                coalesce(F.sum(n).over(preceding_window), lit(0)).alias(f"_{n}_before")
                for n in amounts
            ),
            *(F.sum(name).over(group_window).alias(f"{name}_all") for name in amounts),
        )
    )
    running_window = (
        Window.partitionBy(*group, "_stretch")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.join(offsets, [*group, "_stretch"]).select(
        *columns,
        *(
            (F.sum(a).over(running_window) + col(f"_{n}_before")).alias(n)
            for n, a in amounts.items()
        ),
        *(f"{name}_all" for name in amounts),
    )
