"""Sources reach their target sizes through exponentially tilted sampling rates."""

import math
import random
from collections import Counter, defaultdict

import pytest

from ordermill.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words

RECIPE = MixConfig(weights=(5, 2, 1))


def reference_capped_targets(sizes: dict, weights: dict, cap: int) -> dict:
    """Compute target sizes by redistributing the excess until no source exceeds its cap."""
    targets, uncapped = {}, dict(weights)
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if uncapped[source] * scale > cap * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped.items()
            }
        for source in over_cap:
            targets[source] = cap * sizes[source]
            del uncapped[source]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(7)
    sources = ["B"] * 5 + ["a"] * 2000 + ["b"] * 80 + ["é"] * 700
    regular_rows = [
        (n, "w " * rng.randint(1, 200), source) for n, source in enumerate(sources, 100)
    ]
    return [*regular_rows, *((*row, None) for row in EDGE_CASE_ROWS), (50, None, "ü")]


@pytest.fixture(scope="module")
def plan(spark, rows) -> list:
    return plan_mix(documents(spark, rows), RECIPE).collect()


def test_each_source_is_within_half_a_document_of_target(rows, plan):
    assert_same_rows(
        [row[:3] for row in plan], [(n, s, len(split_words(t))) for n, t, s in rows]
    )
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    targets = reference_capped_targets(
        sizes, dict(zip(["B", "a", "b", "é", "ü", None], [5, 2, 1] * 2)), 3
    )
    for source, source_rows in by_source.items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            targets[source], rel=2e-4
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row.size for row in source_rows) / 2
        )


def test_rates_are_exponential_in_size_and_rounded_to_copy_counts(plan):
    for source in "aé":
        uncapped_rows = [row for row in plan if row.source == source and row.rate < 3]
        tilts = [math.log(row.rate) / row.size for row in uncapped_rows]
        assert tilts == pytest.approx([tilts[0]] * len(tilts))
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in plan
    )
    assert {row.copies for row in plan if not row.size} == {1}


def test_copy_counts_match_plan_regardless_of_partitioning(spark, rows, plan, capsys):
    docs_df = documents(spark, rows[::-1]).repartition(3)
    mixed_df = mix_documents(docs_df, RECIPE)
    assert mixed_df.dtypes == docs_df.dtypes
    expected_counts = Counter(row.doc_id for row in plan for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts
    mixed_df.explain()
    physical_plan = capsys.readouterr().out
    assert "Python" not in physical_plan and "InArrow" not in physical_plan


def test_named_weights_with_uniform_rate_per_source(spark):
    rows = [(n, "w " * (1 + n % 7), "abc"[n % 3]) for n in range(63)]
    config = MixConfig({"a": 3, "b": 1}, total_share=2 / 3, length_power=0)
    plan_rows = plan_mix(documents(spark, rows), config).collect()
    rates = {(row.source, round(row.rate, 3)) for row in plan_rows}
    assert rates == {("a", 1.5), ("b", 0.5), ("c", 0)}


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(documents(spark, []), RECIPE).isEmpty()
