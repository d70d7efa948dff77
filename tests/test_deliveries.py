"""Tests for parsing delivered CSV records. The malformed records are synthetic."""

import itertools

from pyspark.sql.functions import col, transform

from ordermill.functions.csv_fields import field_value, split_record, parse_value
from ordermill.plans.deliveries import load_delivery
from ordermill.sources.inputs import CSV_RECORDS_SCHEMA
from ordermill.sources.tables import ENTITIES, GOLD, UNREADABLE
from tests import shop
from tests.comparing import assert_same_rows
from tests.shop import DAY


def reference_parse_csv_record(text: str) -> list[str | None] | None:
    fields, state = [""], "start"
    for char in text:
        if char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state == "bare" or char != '"' and state == "closed":
            return None
        elif char == '"':
            fields[-1] += '"' * (state == "closed")
            state = "closed" if state == "quoted" else "quoted"
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "bare"
    return None if state == "quoted" else [field or None for field in fields]


def test_split_record_matches_reference_parser_on_short_and_long_records(spark):
    texts = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('",a\n', repeat=n)
    ]
    texts += ['"' + 'x""' * 50_000 + '",\\', '"a",' * 5_000]
    fields = transform(split_record(col("text")), field_value)
    actual = dict(
        shop.make_df(spark, "text string", zip(texts)).select("text", fields).collect()
    )
    assert actual == {text: reference_parse_csv_record(text) for text in texts}


def test_numeric_parsing_requires_plain_decimal_notation(spark):
    expected = {
        "2.0": (2, 2.0),
        "2.7": (None, 2.7),
        "-2147483648": (-(2**31), -(2.0**31)),
        "2147483648": (None, 2.0**31),
        "0" * 40 + "7": (7, 7.0),
        "1." + "0" * 30 + "1": (None, 1.0),
        **dict.fromkeys(
            ["+1", " 1", "1\n", "1.", ".5", "1e3", "1d", "NaN", "١", "12,5"],
            (None, None),
        ),
    }
    parsed_df = shop.make_df(spark, "text string", zip(expected)).select(
        "text",
        *(parse_value(col("text"), data_type) for data_type in ("int", "double")),
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_delivery_column_order_does_not_affect_gold(spark, lake):
    rows_by_entity = {
        "clientes": shop.CUSTOMER_ROWS,
        "produtos": shop.PRODUCT_ROWS,
        "pedidos": shop.ORDER_ROWS,
    }
    records = [
        (
            file_id,
            line_number,
            entity,
            DAY,
            ",".join(f'"{value}"' for value in reversed(row)),
        )
        for file_id, (entity, rows) in enumerate(rows_by_entity.items())
        for line_number, row in enumerate([ENTITIES[entity].columns, *rows])
    ]
    records.append((2, 99, "pedidos", DAY, ',1,"PR001,C001,P099'))
    reconciliation_df = load_delivery(
        lake, shop.make_df(spark, CSV_RECORDS_SCHEMA, records)
    )
    assert_same_rows(reconciliation_df, [(16, 1, 5, 10, "OK", DAY)])
    assert_same_rows(
        lake.read(UNREADABLE), [("pedidos", 2, 99, records[-1][-1], "formato", DAY)]
    )
    assert_same_rows(lake.read(GOLD).drop("data"), shop.GOLD_BY_REVENUE)
