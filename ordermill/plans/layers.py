"""DataFrame transformations that define each layer.

The batch date is part of every join and grouping key, so any number of batches can be processed
independently in a single pass.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    try_divide,
)

from ordermill.functions.dates import order_day
from ordermill.functions.money import sum_money, is_finite, line_total, round_to_cents
from ordermill.functions.text import empty_to_null
from ordermill.operators.blocks import BlockPartitioner, BlockJoiner
from ordermill.operators.frames import merge_totals
from ordermill.operators.lookup import (
    HotKeys,
    lookup_join,
    get_source_partition_columns,
    with_source_partition,
)
from ordermill.operators.rules import (
    KeyRule,
    ValueRule,
    passes_all_rules,
    with_failure_reasons,
)
from ordermill.operators.sizes import fits_broadcast, repartition_small_input
from ordermill.sources.inputs import Inputs
from ordermill.sources.tables import (
    CUSTOMERS,
    GOLD,
    ORDERS,
    PRODUCTS,
    QUARANTINE,
    SILVER,
    Table,
)

# Rejection reasons, in the order they appear in `motivo_rejeicao`.
QUANTITY_NOT_POSITIVE = "quantidade <= 0"
QUANTITY_MISSING = "quantidade invalida"
UNKNOWN_PRODUCT = "product_id inexistente"
UNKNOWN_CUSTOMER = "cliente_id inexistente"
REASONS = (QUANTITY_NOT_POSITIVE, QUANTITY_MISSING, UNKNOWN_PRODUCT, UNKNOWN_CUSTOMER)

CUSTOMER_KEY = ("ingest_date", "cliente_id")
PRODUCT_KEY = ("ingest_date", "product_id")
GOLD_GROUP = ("uf", "categoria")
GOLD_MEASURES = (
    "quantidade_total",
    "valor_total_vendas",
    "qtd_pedidos",
    "ticket_medio",
)


def normalize_as_raw(df: DataFrame, table: Table) -> DataFrame:
    """Convert empty strings to null, matching a round trip through the Raw layer."""
    string_columns = [
        name for name, data_type in table.types.items() if data_type == "string"
    ]
    return df.withColumns({name: empty_to_null(name) for name in string_columns})


def quantity_rules() -> list[ValueRule]:
    """Return the quantity rules for order lines, which need no lookup."""
    quantity = col("quantidade")
    return [
        ValueRule(QUANTITY_NOT_POSITIVE, quantity.isNotNull() & (quantity <= 0)),
        ValueRule(QUANTITY_MISSING, quantity.isNull()),
    ]


def get_hot_keys(orders_df: DataFrame) -> HotKeys:
    """Return the hot customer and product keys, for reuse across quarantine and Silver."""
    return HotKeys(normalize_as_raw(orders_df, ORDERS), CUSTOMER_KEY, PRODUCT_KEY)


def plan_silver_joins(inputs: Inputs) -> BlockJoiner:
    """Plan the joins of order lines to snapshots for callers that need all Silver columns.

    Each join leaves the lines sorted by the snapshot just joined. Its values then repeat in runs,
    which compress well regardless of the batch's customer and product cardinality.
    """
    sort_columns = ["categoria", "nome_produto", "uf", "cliente_id", "pedido_id"]
    return BlockJoiner(inputs, "ingest_date", sort_columns)


def validate_orders(inputs: Inputs, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return each order line once, with its batch as `data` and `motivo_rejeicao` (null if valid).

    IDs must exactly match the snapshots from the same batch. Dates, prices and order IDs are not
    validated.
    """
    rules = [
        *quantity_rules(),
        KeyRule(UNKNOWN_PRODUCT, inputs.products, PRODUCT_KEY),
        KeyRule(UNKNOWN_CUSTOMER, inputs.customers, CUSTOMER_KEY),
    ]
    checked_df = with_failure_reasons(
        normalize_as_raw(inputs.orders, ORDERS), rules, "motivo_rejeicao", hot_keys
    )
    return checked_df.select(*QUARANTINE.columns, col("ingest_date").alias("data"))


def get_rejected_orders(inputs: Inputs, hot_keys: HotKeys | None = None) -> DataFrame:
    """Return the order lines to quarantine, each with all of its failure reasons."""
    return validate_orders(inputs, hot_keys).filter(col("motivo_rejeicao").isNotNull())


def get_valid_orders(inputs: Inputs) -> DataFrame:
    """Return the order lines that pass all rules, before any fan-out from enrichment joins."""
    return (
        validate_orders(inputs)
        .filter(col("motivo_rejeicao").isNull())
        .drop("motivo_rejeicao")
    )


def enrich(
    inputs: Inputs, hot_keys: HotKeys | None = None, blocks: BlockJoiner | None = None
) -> DataFrame:
    """Join order lines to the customers and products of their batch and add `valor_total`.

    A duplicate ID in a snapshot duplicates the matching lines. This is left for reconciliation to
    report, since there is no way to tell which snapshot row is correct.
    """
    hot_keys = hot_keys or HotKeys(inputs.orders, CUSTOMER_KEY, PRODUCT_KEY)
    customers_df = normalize_as_raw(inputs.customers, CUSTOMERS)
    products_df = normalize_as_raw(inputs.products, PRODUCTS)
    orders_df = with_source_partition(inputs.orders, customers_df, products_df)
    customer_orders_df = lookup_join(
        orders_df, customers_df, CUSTOMER_KEY, hot=hot_keys, blocks=blocks
    )
    return _with_line_total(
        lookup_join(
            customer_orders_df, products_df, PRODUCT_KEY, hot=hot_keys, blocks=blocks
        )
    )


def build_sales_fact(
    inputs: Inputs, hot_keys: HotKeys | None = None, blocks: BlockJoiner | None = None
) -> DataFrame:
    """Build Silver: valid order lines enriched with their customer, product and line total.

    The two inner joins enforce referential integrity, so the key rules need no separate pass. When
    writing the result, pass the output of `plan_silver_joins` as `blocks`.
    """
    return build_joinable_sales(inputs, hot_keys, blocks).select(
        *SILVER.columns, "data"
    )


def build_joinable_sales(
    inputs: Inputs, hot_keys: HotKeys | None = None, blocks: BlockJoiner | None = None
) -> DataFrame:
    """Return the rows of `build_sales_fact`, keeping the scan-time salt for downstream joins."""
    orders_df = normalize_as_raw(
        inputs.orders.filter(passes_all_rules(quantity_rules())), ORDERS
    )
    sales_df = enrich(
        inputs._replace(orders=repartition_small_input(orders_df)), hot_keys, blocks
    )
    return sales_df.select(
        *SILVER.columns,
        col("ingest_date").alias("data"),
        *get_source_partition_columns(sales_df),
    )


@contextmanager
def rejects_and_sales(inputs: Inputs) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield quarantine and Silver DataFrames from a single pass that joins each order line once.

    The joined lines are cached until the context exits. A duplicate ID in a snapshot duplicates
    the matching lines, but only the first match of a rejected line is kept.
    """
    table_inputs = zip(inputs, (ORDERS, CUSTOMERS, PRODUCTS))
    inputs = Inputs(
        *(df.select(*table.columns, table.partition) for df, table in table_inputs)
    )
    hot_keys = get_hot_keys(inputs.orders)
    blocks = plan_silver_joins(inputs)
    lines_df = with_source_partition(
        normalize_as_raw(inputs.orders, ORDERS), inputs.customers, inputs.products
    )
    is_first_match = lit(True)
    # Join customers first so an order's lines stay colocated in that shuffle and compress well.
    for join_key, snapshots_df in (
        (CUSTOMER_KEY, normalize_as_raw(inputs.customers, CUSTOMERS)),
        (PRODUCT_KEY, normalize_as_raw(inputs.products, PRODUCTS)),
    ):
        match_column = f"_{join_key[1]}"
        lookup_df = snapshots_df.dropna(subset=join_key)
        lines_df = lookup_join(
            lines_df,
            lookup_df,
            join_key,
            "left",
            hot_keys,
            numbered_as=match_column,
            blocks=blocks,
        )
        is_first_match &= coalesce(match_column, lit(1)) == 1

    rules = [
        *quantity_rules(),
        ValueRule(UNKNOWN_PRODUCT, col("_product_id").isNull()),
        ValueRule(UNKNOWN_CUSTOMER, col("_cliente_id").isNull()),
    ]
    checked_df = with_failure_reasons(
        lines_df.withColumnRenamed("ingest_date", "data"), rules, "motivo_rejeicao"
    )
    is_valid = col("motivo_rejeicao").isNull()
    checked_df = checked_df.filter(is_valid | is_first_match).persist()
    try:
        yield (
            checked_df.filter(~is_valid).select(*QUARANTINE.columns, "data"),
            _with_line_total(checked_df.filter(is_valid)).select(
                *SILVER.columns, "data"
            ),
        )
    finally:
        checked_df.unpersist()


def _with_line_total(lines_df: DataFrame) -> DataFrame:
    quantity = col("quantidade").cast("bigint")
    total = line_total("quantidade", "preco")
    return lines_df.withColumns({"quantidade": quantity, "valor_total": total})


def get_dated_sales(sales_df: DataFrame) -> DataFrame:
    """Return the Silver rows with a valid order date, adding the parsed date as `dia`."""
    # The explode prevents predicate pushdown, which would parse every date twice.
    return sales_df.withColumn("dia", explode(array(order_day()))).dropna(subset="dia")


def get_snapshot_prices(products_df: DataFrame) -> DataFrame:
    """Return the maximum finite `preco` per product and snapshot, omitting those with none."""
    priced_df = products_df.filter(col("product_id").isNotNull() & is_finite("preco"))
    return priced_df.groupBy("product_id", "ingest_date").agg(
        F.max("preco").alias("preco")
    )


def has_gold_group() -> Column:
    """Return a predicate for Silver rows with the non-null state and category that Gold needs."""
    return col("uf").isNotNull() & col("categoria").isNotNull()


def sales_aggregates() -> list[Column]:
    """Return aggregate expressions for total quantity, exact revenue and distinct order count."""
    return [
        F.sum("quantidade").alias("quantidade_total"),
        sum_money("valor_total").alias("valor_total_vendas"),
        count_distinct("pedido_id").alias("qtd_pedidos"),
    ]


def with_average_ticket(totals_df: DataFrame) -> DataFrame:
    """Cast `sales_aggregates` revenue to double and add average order value (null if no orders)."""
    revenue = col("valor_total_vendas").cast("double")
    avg_order_value = round_to_cents(try_divide(revenue, "qtd_pedidos"))
    return totals_df.withColumns(
        {"valor_total_vendas": revenue, "ticket_medio": avg_order_value}
    )


def aggregate_sales(
    sales_df: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute the four Gold measures and any `extra_aggs`, grouped by `group_keys`."""
    return with_average_ticket(
        sales_df.groupBy(*group_keys).agg(*sales_aggregates(), *extra_aggs)
    )


def build_gold(sales_df: DataFrame) -> DataFrame:
    """Build Gold by aggregating sales per batch, state and category."""
    totals_df = aggregate_sales(
        sales_df.filter(has_gold_group()), ["data", *GOLD_GROUP]
    )
    return totals_df.select(*GOLD.columns, "data")


def build_gold_from_stored(sales_df: DataFrame) -> DataFrame:
    """Return the same result as `build_gold`, optimized for input that is cheap to scan twice.

    Only the distinct order count needs a large shuffle, so computing it separately keeps the sums
    out of that shuffle. Large batches count orders in compressed blocks sized to avoid spills.
    """
    group_keys, (*sum_aggs, order_count_agg) = ["data", *GOLD_GROUP], sales_aggregates()
    eligible_df = sales_df.filter(has_gold_group())
    partitioner = BlockPartitioner([sales_df], "data")
    if not fits_broadcast(sales_df) and partitioner.pay_off():
        order_counts_df = partitioner.count_distinct(
            eligible_df, group_keys, "pedido_id", "qtd_pedidos"
        )
    else:
        order_counts_df = eligible_df.groupBy(*group_keys).agg(order_count_agg)
    totals_df = merge_totals(
        [eligible_df.groupBy(*group_keys).agg(*sum_aggs), order_counts_df], group_keys
    )
    return with_average_ticket(totals_df).select(*GOLD.columns, "data")
