"""Lake table definitions, shared by all readers, writers and catalog registrations."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamReader

# With these options every string value round-trips unchanged, except that CSV reads "" as null.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
READ_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Multiline CSV files are not splittable, so each must be small enough for a single task.
        "maxRecordsPerFile": "2000000",
    },
    "json": {"ignoreNullFields": "false"},
    "parquet": {"compression": "snappy"},
}


class Dialect(NamedTuple):
    """The header and line ending of a CSV file, which can vary between files of the same table."""

    header: tuple[str, ...]
    line_end: str


@dataclass(frozen=True, eq=False)
class Table:
    """A table stored under the lake root, with one `partition=date` directory per batch."""

    name: str
    folder: str
    format: str
    partition: str
    types: dict[str, str]

    @property
    def columns(self) -> list[str]:
        """The data columns. The partition column is stored only in the directory name."""
        return list(self.types)

    @property
    def schema(self) -> str:
        """The DDL schema: the data columns, then the partition column, which is always a string."""
        return to_ddl_schema({**self.types, self.partition: "string"})

    def load(
        self,
        reader: DataFrameReader | DataStreamReader,
        paths: str | list[str],
        dialect: Dialect | None = None,
    ) -> DataFrame:
        """Load table files with a batch or streaming reader. CSV files must share one `dialect`.

        External tools write integers to CSV as `2.0`, so that format is accepted. Fractional values
        and values outside the 32-bit range are read as null, and non-numeric values fail the read.
        """
        csv_int_columns = [
            name
            for name, data_type in self.types.items()
            if data_type == "int" and self.format == "csv"
        ]
        read_types, options = (
            self.types | dict.fromkeys(csv_int_columns, "double"),
            READ_OPTIONS[self.format],
        )
        if dialect:
            file_columns = [
                name if name in read_types else f"_extra_{index}"
                for index, name in enumerate(dialect.header)
            ]
            read_types = {name: read_types.get(name, "string") for name in file_columns}
            options = options | {"lineSep": dialect.line_end, "enforceSchema": "true"}
        schema = to_ddl_schema({**read_types, self.partition: "string"})
        df = reader.load(paths, self.format, schema, **options)
        for name in csv_int_columns:
            int_value = col(name).try_cast("int")
            df = df.withColumn(name, when(int_value == col(name), int_value))
        return df.select(*self.columns, self.partition) if dialect else df


def to_ddl_schema(column_types: dict[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


CUSTOMERS = Table(
    name="clientes_raw",
    folder="raw/clientes",
    format="csv",
    partition="ingest_date",
    types={"cliente_id": "string", "nome_cliente": "string", "uf": "string"},
)
PRODUCTS = Table(
    name="produtos_raw",
    folder="raw/produtos",
    format="csv",
    partition="ingest_date",
    types={
        "product_id": "string",
        "nome_produto": "string",
        "categoria": "string",
        "preco": "double",
    },
)
ORDERS = Table(
    name="pedidos_raw",
    folder="raw/pedidos",
    format="csv",
    partition="ingest_date",
    types={
        "pedido_id": "string",
        "cliente_id": "string",
        "product_id": "string",
        "quantidade": "int",
        "data_pedido": "string",
    },
)
QUARANTINE = Table(
    name="pedidos_rejeitados",
    folder="quarantine/pedidos_rejeitados",
    format="json",
    partition="data",
    types={**ORDERS.types, "motivo_rejeicao": "string"},
)
SILVER = Table(
    name="fato_vendas",
    folder="processed/fato_vendas",
    format="parquet",
    partition="data",
    types={
        "pedido_id": "string",
        "data_pedido": "string",
        **CUSTOMERS.types,
        "product_id": "string",
        "nome_produto": "string",
        "categoria": "string",
        "quantidade": "bigint",
        "preco": "double",
        "valor_total": "double",
    },
)
GOLD = Table(
    name="vendas_uf_categoria",
    folder="gold/vendas_uf_categoria",
    format="parquet",
    partition="data",
    types={
        "uf": "string",
        "categoria": "string",
        "quantidade_total": "bigint",
        "valor_total_vendas": "double",
        "qtd_pedidos": "bigint",
        "ticket_medio": "double",
    },
)
UNREADABLE = Table(
    name="registros_ilegiveis",
    folder="quarantine/registros_ilegiveis",
    format="json",
    partition="data",
    types={
        "entidade": "string",
        "arquivo_id": "bigint",
        "linha": "bigint",
        "texto": "string",
        "erro": "string",
    },
)
DELIVERY_BALANCE = Table(
    name="conciliacao_entregas",
    folder="audit/conciliacao_entregas",
    format="parquet",
    partition="data",
    types={
        "total_registros": "bigint",
        "total_ilegiveis": "bigint",
        "total_rejeitados": "bigint",
        "total_validos": "bigint",
        "conciliacao": "string",
    },
)

# The Raw tables, keyed by the entity name used in source deliveries.
ENTITIES = {"clientes": CUSTOMERS, "produtos": PRODUCTS, "pedidos": ORDERS}
# All Raw column types, for results that combine the three entities in one table.
ENTITY_TYPES = {**ORDERS.types, **CUSTOMERS.types, **PRODUCTS.types}
CATALOG_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, QUARANTINE, SILVER, GOLD)
