"""Parse, validate and load the CSV files delivered by branch stores, record by record.

Each record is a DataFrame row, so files of any size are parsed in parallel. A malformed record
cannot corrupt adjacent records, as an unclosed quote would in a file-based reader.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
)

from ordermill.functions.csv_fields import field_value, split_record, parse_value
from ordermill.operators.frames import (
    collect_batch_dates,
    create_literal_df,
    merge_totals,
)
from ordermill.operators.lookup import lookup_join, materialize_if_large
from ordermill.operators.sizes import repartition_small_input
from ordermill.plans.audit import count_layer_rows, verdict
from ordermill.plans.batch import BatchRefused, store_gold
from ordermill.plans.layers import get_hot_keys, get_rejected_orders, build_sales_fact
from ordermill.session import run_concurrently
from ordermill.sources.inputs import Inputs
from ordermill.sources.lake import Lake
from ordermill.sources.tables import (
    DELIVERY_BALANCE,
    ENTITIES,
    ENTITY_TYPES,
    ORDERS,
    QUARANTINE,
    SILVER,
    UNREADABLE,
)
from ordermill.sources.workspace import materialize_by_kind

_LINEAGE_COLUMNS = ("arquivo_id", "linha", "entidade", "ingest_date")
_NUMERIC_COLUMNS = [
    name for name, data_type in ENTITY_TYPES.items() if data_type != "string"
]


def parse_records(records_df: DataFrame) -> DataFrame:
    """Parse each record into typed entity columns or an `erro`, skipping headers and blank lines.

    Fields are mapped by the names in the file's header. `erro` is the first error that applies:

    - `cabecalho`: the header is missing or malformed, or does not name each column exactly once.
    - `formato`: the record is malformed, or has more or fewer fields than the header.
    - `tipo`: a quantity is not a 32-bit integer, or a price is not a plain decimal.
    """
    parsed_df = _parse(records_df, _is_record())
    is_valid = col("erro").isNull()
    value_columns = [when(is_valid, col(name)).alias(name) for name in ENTITY_TYPES]
    return parsed_df.select(*_LINEAGE_COLUMNS, *value_columns, "erro", "texto")


def validate_files(records_df: DataFrame) -> DataFrame:
    """Summarize validation per file, accepting those with a valid header and no parse errors."""
    error, line_number = col("erro"), col("linha")
    return (
        _parse(records_df, lit(True))
        .groupBy("arquivo_id", "entidade", "ingest_date")
        .agg(
            bool_and("cabecalho_ok").alias("cabecalho_ok"),
            count_if(_is_record()).alias("registros"),
            count_if((line_number > 0) & ~_is_record()).alias("em_branco"),
            count_if(_is_record() & error.isNull()).alias("lidos"),
            count_if(_is_record() & (error == "formato")).alias("erros_formato"),
            count_if(_is_record() & (error == "tipo")).alias("erros_tipo"),
            F.min(when(_is_record() & error.isNotNull(), line_number)).alias(
                "primeira_linha_erro"
            ),
        )
        .withColumn("aceito", col("cabecalho_ok") & (col("lidos") == col("registros")))
    )


def load_delivery(lake: Lake, records_df: DataFrame) -> DataFrame:
    """Build quarantine, Silver and Gold from a delivery, storing unparseable records separately.

    Write and return a per-batch reconciliation of delivered order records against unparseable,
    rejected and Silver rows. Raise `BatchRefused` for dates already loaded by the batch job.
    """
    lake.require_root()
    dates = collect_batch_dates(records_df)
    if existing_batches := lake.versions(ORDERS, dates):
        raise BatchRefused(
            f"these batches already have Raw orders: {', '.join(existing_batches)}"
        )
    inputs, unparseable_df = _materialize_by_entity(parse_records(records_df))
    hot_keys = get_hot_keys(inputs.orders)
    run_concurrently(
        lake.spark,
        partial(lake.replace, UNREADABLE, unparseable_df, dates),
        partial(lake.replace, QUARANTINE, get_rejected_orders(inputs, hot_keys), dates),
        partial(lake.replace, SILVER, build_sales_fact(inputs, hot_keys), dates),
    )
    run_concurrently(
        lake.spark,
        partial(store_gold, lake, dates),
        partial(
            lake.replace,
            DELIVERY_BALANCE,
            _reconcile_delivery(lake, records_df, dates),
            dates,
        ),
    )
    return lake.read(DELIVERY_BALANCE, dates)


def _materialize_by_entity(parsed_df: DataFrame) -> tuple[Inputs, DataFrame]:
    """Parse once and materialize entities separately, so joins are planned on each one's size."""
    has_error = col("erro").isNotNull()
    kind = when(has_error, "unreadable").otherwise(col("entidade"))
    pruned_df = parsed_df.withColumn("texto", when(has_error, col("texto")))
    dfs_by_kind = materialize_by_kind(pruned_df, kind, [*ENTITIES, "unreadable"])
    entity_dfs = {
        name: dfs_by_kind[name].select(*t.columns, t.partition)
        for name, t in ENTITIES.items()
    }
    inputs = Inputs(
        entity_dfs["pedidos"], entity_dfs["clientes"], entity_dfs["produtos"]
    )
    return inputs, dfs_by_kind["unreadable"].withColumnRenamed("ingest_date", "data")


def _reconcile_delivery(
    lake: Lake, records_df: DataFrame, dates: Sequence[str]
) -> DataFrame:
    is_order = col("entidade") == "pedidos"
    delivered_df = records_df.filter(is_order & _is_record()).withColumnRenamed(
        "ingest_date", "data"
    )
    unparseable_df = lake.read(UNREADABLE, dates).filter(is_order)
    count_dfs = [
        delivered_df.groupBy("data").agg(count("*").alias("total_registros")),
        unparseable_df.groupBy("data").agg(count("*").alias("total_ilegiveis")),
        count_layer_rows(lake, (QUARANTINE, SILVER), dates),
    ]
    stored_count = (
        col("total_ilegiveis") + col("total_rejeitados") + col("total_validos")
    )
    return merge_totals(count_dfs, ["data"]).withColumn(
        "conciliacao", verdict(col("total_registros") == stored_count)
    )


def _is_record() -> Column:
    return (col("linha") > 0) & col("texto").isNotNull() & (col("texto") != "")


def _map_header_columns(records_df: DataFrame) -> DataFrame:
    """Return the header's field count (`width`) and column positions per file and matching entity."""
    header_names = transform(
        split_record(regexp_replace("texto", "\\A\ufeff", "")), field_value
    )
    entity_columns_df = create_literal_df(
        records_df.sparkSession,
        {"entidade": "string", "column": "string", "needed": "int"},
        (
            (name, column, len(t.columns))
            for name, t in ENTITIES.items()
            for column in t.columns
        ),
    )
    positions = (
        F.max(when(col("column") == name, col("position"))).alias(f"{name}_at")
        for name in ENTITY_TYPES
    )
    return (
        records_df.filter(col("linha") == 0)
        .select("arquivo_id", header_names.alias("names"))
        .select("arquivo_id", size("names").alias("width"), posexplode("names"))
        .groupBy("arquivo_id", "width", col("col").alias("column"))
        .agg(F.min("pos").alias("position"), count("*").alias("named"))
        .filter(col("named") == 1)
        .join(broadcast(entity_columns_df), "column")
        .groupBy("arquivo_id", "entidade", "width", "needed")
        .agg(count("*").alias("found"), *positions)
        .filter(col("found") == col("needed"))
    )


def _parse(records_df: DataFrame, predicate: Column) -> DataFrame:
    """Parse known-entity rows matching `predicate` into typed columns, `cabecalho_ok` and `erro`."""
    filtered_df = repartition_small_input(
        records_df.filter(predicate & col("entidade").isin(*ENTITIES))
    )
    fields = col("fields")
    has_valid_header = col("width").isNotNull()
    raw_values_df = (
        lookup_join(
            filtered_df,
            materialize_if_large(_map_header_columns(records_df)),
            ["arquivo_id", "entidade"],
            "left",
        )
        .withColumn("fields", split_record(col("texto")))
        .withColumns({name: get(fields, col(f"{name}_at")) for name in ENTITY_TYPES})
        .withColumns({name: field_value(col(name)) for name in ENTITY_TYPES})
    )
    numeric_values = {
        name: parse_value(col(name), ENTITY_TYPES[name]) for name in _NUMERIC_COLUMNS
    }
    type_errors = [
        col(name).isNotNull() & value.isNull() for name, value in numeric_values.items()
    ]
    error = (
        when(~has_valid_header, "cabecalho")
        .when(fields.isNull() | (size(fields) != col("width")), "formato")
        .when(greatest(*type_errors), "tipo")
    )
    return raw_values_df.withColumns(
        {**numeric_values, "cabecalho_ok": has_valid_header, "erro": error}
    )
