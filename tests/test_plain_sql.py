"""Test that each query with reference SQL matches that SQL, including on edge-case rows."""

import pytest

from ordermill.cli import discover_queries
from ordermill.plain_sql import get_query_sql
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if get_query_sql(query)
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, rough_dir, capsys, name):
    result_df = QUERIES_WITH_SQL[name](spark, rough_dir)
    assert_matches_sql(result_df, rough_dir, get_query_sql(QUERIES_WITH_SQL[name]))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "sales_batch_run",
        "order_quarantine",
        "silver_sales_fact",
        "csv_typed_scan",
        "quantity_outliers",
        "sales_at_order_date_price",
        "gold_restated_latest_dimensions",
        "product_abc_classes",
        "customer_rfm_scores",
    ],
)
def test_query_matches_reference_sql_on_large_input_path(
    spark, rough_dir, as_if_large, name
):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, rough_dir),
        rough_dir,
        get_query_sql(QUERIES_WITH_SQL[name]),
    )
