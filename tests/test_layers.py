"""Tests for validation rules, the sales fact and Gold against hand-computed results."""

import datetime
import random
from decimal import Decimal
from ordermill.functions.money import sum_money
from ordermill.plans.layers import (
    get_rejected_orders,
    build_sales_fact,
    build_gold,
    get_valid_orders,
)
from ordermill.sources.inputs import read_inputs
from tests import shop
from tests.comparing import assert_same_rows


def collect_gold(inputs) -> dict[tuple, tuple]:
    return {row[:2]: row[2:6] for row in build_gold(build_sales_fact(inputs)).collect()}


def test_rejected_orders_list_all_reasons_in_order(sample):
    assert dict(
        get_rejected_orders(sample).select("pedido_id", "motivo_rejeicao").collect()
    ) == {
        "P011": "quantidade <= 0",
        "P012": "quantidade <= 0",
        "P013": "product_id inexistente",
        "P014": "cliente_id inexistente",
        "P015": "quantidade <= 0; product_id inexistente; cliente_id inexistente",
    }


def test_valid_orders_exclude_rejected_rows(sample):
    assert_same_rows(get_valid_orders(sample).drop("data"), shop.VALID_ORDERS)


def test_gold_matches_expected_sample_aggregates(sample):
    assert_same_rows(
        build_gold(build_sales_fact(sample)).drop("data"), shop.GOLD_BY_REVENUE
    )


def test_null_and_empty_join_keys_do_not_match(spark):
    orders = [("P1", None, "PR001", 1, None), ("P2", "", "PR001", None, None)]
    inputs = shop.make_inputs(
        spark, orders, customers=[(None, "A", "SP"), ("", "B", "SP")]
    )
    assert build_sales_fact(inputs).isEmpty()
    assert_same_rows(
        get_rejected_orders(inputs).select("cliente_id", "motivo_rejeicao"),
        [
            (None, "cliente_id inexistente"),
            (None, "quantidade invalida; cliente_id inexistente"),
        ],
    )


def test_orders_join_only_snapshots_from_same_batch(spark, sample):
    inputs = sample._replace(
        orders=shop.make_inputs(spark, dates=[shop.NEXT_DAY]).orders
    )
    assert get_rejected_orders(inputs).count() == len(shop.ORDER_ROWS)


def test_line_totals_round_half_to_even_in_floating_point(spark):
    prices = [0.125, 1.015, 10.075, float("inf"), float("nan"), None]
    products = [(f"PR{n}", "Mesa", "Casa", price) for n, price in enumerate(prices)]
    orders = [(f"P{n}", "C001", f"PR{n}", 1, None) for n in range(len(prices))]
    sales_df = build_sales_fact(
        shop.make_inputs(spark, orders, products=products)
    ).orderBy("pedido_id")
    assert [row.valor_total for row in sales_df.collect()] == [
        0.12,
        1.01,
        10.07,
        None,
        None,
        None,
    ]


def test_sum_money_is_exact_regardless_of_partitioning(spark):
    rng = random.Random(1)
    cents = [
        rng.randrange(-(10**digits), 10**digits)
        for digits in range(1, 16)
        for _ in range(40)
    ]
    amounts_df = shop.make_df(
        spark, "amount double", [(value / 100,) for value in cents] + [(None,)]
    )
    for num_partitions in (1, 16):
        total = (
            amounts_df.repartition(num_partitions).agg(sum_money("amount")).first()[0]
        )
        assert total == Decimal(sum(cents)) / 100


def test_duplicate_order_adds_to_sums_but_is_counted_once(spark):
    inputs = shop.make_inputs(spark, shop.ORDER_ROWS + shop.ORDER_ROWS[:1])
    assert collect_gold(inputs)["SP", "Informatica"] == (9, 19500.0, 3, 6500.0)


def test_gold_handles_null_state_price_and_order_id(spark):
    inputs = shop.make_inputs(
        spark,
        orders=[
            ("P1", "C1", "A", 1, None),
            ("P2", "C2", "A", 2, None),
            (None, "C2", "B", 3, None),
        ],
        customers=[("C1", "Um", None), ("C2", "Dois", "SP")],
        products=[("A", "Mesa", "Casa", None), ("B", "Mouse", "Informatica", 2.0)],
    )
    assert build_sales_fact(inputs).count() == 3
    assert collect_gold(inputs) == {
        ("SP", "Casa"): (2, 0.0, 1, 0.0),
        ("SP", "Informatica"): (3, 6.0, 0, None),
    }


def test_salted_gold_plan_pushes_filters_and_prunes_columns(
    spark, medium_dir, as_if_large, capsys
):
    inputs = read_inputs(spark, medium_dir).only(["2025-03-10"])
    build_gold(build_sales_fact(inputs)).explain("formatted")
    plan = capsys.readouterr().out
    assert "_salt" in plan and "GreaterThan(quantidade,0)" in plan
    assert plan.count("EqualTo(ingest_date,2025-03-10)") == 3
    read_schemas = " ".join(
        line for line in plan.splitlines() if line.startswith("ReadSchema")
    )
    assert "nome_" not in read_schemas and "data_pedido" not in read_schemas
