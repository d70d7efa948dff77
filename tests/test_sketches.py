"""Test that sketch estimates stay within their error bounds, including beyond sketch capacity."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from ordermill.sketches import distinct, distributions, queries
from tests.comparing import select


def test_approx_distinct_counts_are_within_tolerance(spark, rough_dir):
    exact = select(
        rough_dir,
        """SELECT uf, categoria, count(*), count(DISTINCT pedido_id), count(DISTINCT cliente_id)
           FROM silver WHERE uf NOTNULL AND categoria NOTNULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_gold_distinct_counts(spark, rough_dir).collect()
    }
    assert len(actual) == len(exact)
    for state, category, line_count, *distinct_counts in exact:
        assert actual[state, category][0] == line_count
        assert actual[state, category][1:] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_approx_returning_buyers_match_exact_counts(spark, rough_dir):
    buyers = dict(
        select(
            rough_dir,
            "SELECT data, list(DISTINCT cliente_id) FROM silver GROUP BY data",
        )
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_returning_buyers(spark, rough_dir).collect()
    }
    assert actual == {
        (a, b): (len(buyers[a]), len(buyers[b]), len(set(buyers[a]) & set(buyers[b])))
        for a, b in combinations(sorted(buyers), 2)
    }


def test_sketches_at_capacity_estimate_batch_unions_and_intersections(spark, lake):
    sales_df = spark.range(600_000).selectExpr(
        "string(id div 200000) AS data",
        "'SP' AS uf",
        "'Casa' AS categoria",
        "string(id) AS pedido_id",
        "string(id - 100000 * (id div 200000)) AS cliente_id",
    )
    lake.replace(distinct.GROUP_SKETCHES, distinct.build_group_sketches(sales_df))
    counts = distinct.estimate_distinct_counts(
        lake.read(distinct.GROUP_SKETCHES, ["0", "1"])
    ).first()
    assert counts[2:] == pytest.approx((400_000, 400_000, 300_000), rel=0.03)
    overlaps = distinct.estimate_buyer_overlaps(
        distinct.build_buyer_sketches(sales_df)
    ).collect()
    assert {row[:2]: row.em_ambos for row in overlaps} == pytest.approx(
        {("0", "1"): 100_000, ("0", "2"): 0, ("1", "2"): 100_000}, rel=0.05
    )


def test_percentiles_are_observed_values_within_rank_error(spark, rough_dir):
    order_totals_by_state = select(
        rough_dir,
        """SELECT uf, list(valor ORDER BY valor)
           FROM (SELECT uf, sum(valor)::DOUBLE AS valor FROM sales
                 WHERE uf NOTNULL AND pedido_id NOTNULL GROUP BY data, uf, pedido_id)
           GROUP BY uf""",
    )
    actual = {
        row.uf: row[1:]
        for row in queries.approx_ticket_percentiles(spark, rough_dir).collect()
    }
    assert len(actual) == len(order_totals_by_state)
    for state, order_totals in order_totals_by_state:
        count, *percentiles = actual[state]
        assert count == len(order_totals)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in order_totals
            assert bisect_right(order_totals, value) >= (quantile - 0.005) * count
            assert bisect_left(order_totals, value) <= (quantile + 0.005) * count


def test_heavy_hitters_are_within_frequency_bounds(spark, rough_dir):
    exact = select(
        rough_dir,
        """SELECT ingest_date, coluna, valor, count(*),
                  sum(count(*)) OVER (PARTITION BY ingest_date, coluna)
           FROM pedidos_raw UNPIVOT INCLUDE NULLS (valor FOR coluna IN (cliente_id, product_id))
           GROUP BY ingest_date, coluna, valor""",
    )
    actual = set(map(tuple, queries.approx_dominant_keys(spark, rough_dir).collect()))

    def get_exact_heavy_hitters(min_share: float) -> set:
        return {
            row for row in exact if row[2] is not None and row[3] >= min_share * row[4]
        }

    assert get_exact_heavy_hitters(0.01) <= actual <= get_exact_heavy_hitters(0.005)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    orders_df = spark.range(400_000, numPartitions=8).selectExpr(
        "'batch' AS ingest_date",
        """CASE WHEN id % 100 = 0 THEN 'one percent' WHEN id % 250 = 1 THEN 'too rare'
                WHEN id % 3 > 0 THEN string(id) END AS cliente_id""",
        "string(id) AS product_id",
    )
    [heavy_hitter] = distributions.find_heavy_hitters(orders_df).collect()
    assert heavy_hitter.valor == "one percent"
    assert heavy_hitter.linhas_aprox == pytest.approx(
        4000, abs=0.002 * heavy_hitter.total_raw
    )


def test_customer_key_screen_has_no_false_negatives_and_few_false_positives(
    spark, rough_dir
):
    exact = select(
        rough_dir,
        """SELECT data, cliente_id, count(*),
                  NOT bool_or(coalesce(motivo_rejeicao LIKE '%cliente%', false))
           FROM checked WHERE cliente_id NOTNULL GROUP BY ALL""",
    )
    actual = {
        row[:3]: row[3]
        for row in queries.approx_customer_key_screen(spark, rough_dir).collect()
    }
    assert len(actual) == len(exact)
    assert all(actual[row[:3]] for row in exact if row[3])
    unknown_key_results = [actual[row[:3]] for row in exact if not row[3]]
    assert sum(unknown_key_results) <= 0.02 * len(unknown_key_results)
