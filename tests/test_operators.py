"""Test the generic operators against naive reference implementations on skew and edge cases."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    expr,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from ordermill.operators.bloom import build_filters, probe_filters
from ordermill.operators.components import with_components
from ordermill.operators.edits import build_one_edit_edges
from ordermill.operators.lookup import HotKeys, lookup_join, with_source_partition
from ordermill.operators.ranking import running_totals, top_n_per_group
from ordermill.operators.sizes import repartition_small_input
from ordermill.sources.workspace import materialize
from tests import by_hand
from tests.comparing import assert_same_rows
from tests.shop import make_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, how):
    keys = ["hot"] * 40 + ["unknown"] * 30 + [None] * 30 + [f"k{n}" for n in range(60)]
    df = make_df(
        spark, "key string, n int", [(key, n % 3) for n, key in enumerate(keys)]
    ).repartition(5)
    lookup_df = make_df(
        spark,
        "key string, value int",
        [("hot", 1), ("hot", 2), (None, 3), ("k1", 4), ("z", 5)],
    )
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_hot_key_is_split_across_partitions(spark, as_if_large, hot_key):
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id")).alias("key")
    df = spark.range(30_000, numPartitions=32).select(key)
    joined_df = lookup_join(
        df, spark.range(30_000).toDF("key").distinct(), ["key"], "left"
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 30_000
    assert max(partition_sizes.values()) < 30_000 / 5


def test_hot_key_stays_distributed_across_chained_joins(spark, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", "32")
    keys, lookup_df = ["a", "b", "c"], spark.range(10)
    zero = shiftright("id", 20)
    df = spark.range(12_800, numPartitions=128).select(*map(zero.alias, keys))
    df, hot_keys = with_source_partition(df, lookup_df), HotKeys(df, *zip(keys))
    for key in keys:
        df = lookup_join(df, lookup_df.toDF(key), [key], hot=hot_keys)
        df = df.withColumn(f"task_{key}", spark_partition_id())
    assert min(df.agg(*(count_distinct(f"task_{key}") for key in keys)).first()) >= 29


def test_join_strategy_depends_on_lookup_size(spark, configure, capsys):
    df = spark.range(100_000)
    lookup_df = spark.range(10_000)
    strategies = {
        "100kb": "BroadcastHashJoin",
        "20kb": "ShuffledHashJoin",
        "1kb": "SortMergeJoin",
    }
    for threshold, strategy in strategies.items():
        configure("spark.sql.autoBroadcastJoinThreshold", threshold)
        lookup_join(df, lookup_df, ["id"]).explain()
        assert strategy in capsys.readouterr().out


@pytest.mark.parametrize("stored", [True, False])
def test_repartitions_small_input_but_skips_tiny_and_large_inputs(spark, stored):
    df = spark.range(300_000, numPartitions=1).select(xxhash64("id").alias("key"))
    result_df = repartition_small_input(materialize(df) if stored else df)
    row_counts = [
        row[1] for row in result_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 300_000 and max(row_counts) < 2 * min(row_counts)
    assert len(row_counts) == min(spark.sparkContext.defaultParallelism, 32)
    for skipped_df in (spark.range(10), spark.range(10**9)):
        assert repartition_small_input(skipped_df) is skipped_df


@pytest.mark.parametrize("by_range", [True, False])
def test_running_totals_across_buckets(spark, as_if_large, by_range):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), n, rng.randrange(-5, 9)) for n in range(400)]
    totals = running_totals(
        make_df(spark, "team string, n int, amount int", rows),
        order=["n"],
        amounts={"so_far": col("amount")},
        group=["team"],
        stretch=None if by_range else shiftright("n", 5),
    )

    def cumsum(team: str, max_n: int) -> int:
        return sum(
            amount for row_team, n, amount in rows if row_team == team and n <= max_n
        )

    assert_same_rows(
        totals, [(t, n, amount, cumsum(t, n), cumsum(t, 400)) for t, n, amount in rows]
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("team", col("id") % 2)
    top_n_per_group(df, ["team"], ["id"], 2, "rank").explain()
    assert "Partial" in capsys.readouterr().out


def test_components_handle_long_chain_hub_self_loop_and_duplicate_edges(spark):
    chain = random.Random(3).sample(range(300), 300)
    hub_edges = [(999, spoke) for spoke in range(400, 600)]
    edges = [
        *itertools.pairwise(chain),
        *hub_edges,
        (700, 700),
        (701, 702),
        (702, 701),
        (701, 702),
    ]
    components_df = with_components(
        make_df(spark, "node int", zip(range(1000))),
        "node",
        make_df(spark, "a int, b int", edges),
        "c",
        "n",
    )
    assert_same_rows(components_df, by_hand.reference_components(range(1000), edges))


def test_one_edit_edges_are_valid_and_connect_all_matches(spark):
    rng = random.Random(4)
    texts = {"".join(rng.choices("abç🛒 ", k=rng.randrange(4, 9))) for _ in range(500)}
    prefix = "".join(rng.choices("xyz", k=3000))
    texts = sorted(
        texts | {"", "q", "qw", "wq", prefix + "ab", prefix + "ba", prefix + "cde"}
    )
    edges = build_one_edit_edges(
        make_df(spark, "node int, text string", enumerate(texts)), "node", "text"
    ).collect()
    matches = {
        (b, a)
        for a, b in itertools.combinations(range(len(texts)), 2)
        if by_hand.is_one_edit_apart(texts[a], texts[b])
    }
    assert set(map(tuple, edges)) <= matches
    nodes = range(len(texts))
    assert by_hand.reference_components(nodes, edges) == by_hand.reference_components(
        nodes, matches
    )


@pytest.fixture(scope="module")
def members() -> list[tuple[str, str]]:
    rng = random.Random(5)
    basket_sizes = [1, 1, 2, 2, 3, 4] * 20 + [5, 9, 12, 20, 30, 30, 40]
    random_rows = [
        (f"b{n}", f"i{item}")
        for n, size in enumerate(basket_sizes)
        for item in rng.sample(range(40), size)
    ]
    wide_basket_rows = [("wide", f"w{item}") for item in range(6)]
    return [
        *random_rows,
        *wide_basket_rows,
        ("alone", "lonely"),
        ("pair", "x"),
        ("pair", "w1"),
    ]


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    def make_keys(count: int):
        return spark.range(count).selectExpr(
            "string(id % 3) AS batch", "string(id) AS key", "id"
        )

    filters_df = build_filters(make_keys(30_000).filter("batch <> '2'"), "batch", "key")
    probed_df = probe_filters(make_keys(60_000), filters_df, "batch", "key", "found")
    kind = expr(
        "CASE WHEN batch = '2' THEN 'no filter' WHEN id < 30000 THEN 'in' ELSE 'out' END"
    )
    hit_rates = dict(
        probed_df.groupBy(kind).agg(avg(col("found").cast("int"))).collect()
    )
    assert (
        hit_rates["in"] == 1 and hit_rates["no filter"] == 0 and hit_rates["out"] < 0.01
    )
    assert filters_df.count() <= 20_000 / 4
