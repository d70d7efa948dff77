"""Synthetic edge-case rows to append to a copy of the extracts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")
# Regular batch dates, plus one invalid date that needs escaping in a partition path.
DATES = ["2025-03-17", "2025-04-07", "2025-04-1/ x%", "2025-05-26"]

CUSTOMERS = [
    ("", "Sem Id", "BU"),
    (None, None, None),
    ("007", "NA", "NA"),
    ("x1", "", ""),
    ("X1", 'Aspas " e,\nlinha\r\n\\', "é"),
    ("X2", "Dupla Conta", "BU"),
    ("X2", "Dupla Conta", None),
    ("X3", " dupla\tCONTA ", "BU"),
    ("🛒", "Carro Cheio", "\uff21"),
    ("🛒", "Carro Cheio", "🛒"),
    ("  ", "Em Branco", "BU"),
]
PRODUCTS = [
    ("", "Sem Id", "Cozinha", 1.0),
    (None, None, None, None),
    ("NAN", "Panela", "Cozinha", NAN),
    ("NAN", "Panela", "Cozinha", 2.0),
    ("INF", "Balde", "Limpeza", INFINITY),
    ("NUL", None, "Só Esta", None),
    ("MEIO", "", "", 1.015),
    ("ZERO", "Brinde", "Cozinha", -0.0),
    ("NEG", "Estorno", "Estornos", -0.125),
]
ORDERS = [
    (None, None, None, None, None),
    ("", "", "", 1, ""),
    ("", "007", "MEIO", 1, ""),
    (None, "X1", "NUL", 3, "2025-03-09"),
    (None, "X1", "NUL", 3, "2025-03-09"),
    ("A", "007", "NAN", 2, "2025-03-09"),
    ("A", "007", "INF", 1, "2025-03-11"),
    ("A", "007", "NEG", 1, "2025-03-16"),
    ("A", "7", "NEG", 1, "2025-03-16"),
    ("B", "X2", "ZERO", 2**31 - 1, "2025-02-29"),
    ("B", "x1", "MEIO", 2**31 - 1, "2025-03-10\n"),
    ("C", " x1 ", "meio ", -(2**31), " 2025-03-10"),
    ("C", " ", "NEG", 1, "0000-01-01"),
    ("🛒", "🛒", "NEG", 1, "1969-12-31"),
    ("\uff21", "🛒", "MEIO", 1, "1500-03-01"),
]
CSV_FILES = [
    ("pedidos", [None, "sem,cabecalho,nenhum,1,2025-03-10"]),
    ("clientes", ["cliente_id,nome_cliente,uf"]),
    ("clientes", ["cliente_id,uf,uf,nome_cliente", "a,b,c,d"]),
    (
        "clientes",
        [
            '\ufeff"uf",,x,x,cliente_id,nome_cliente',
            'BU,,,,K1,"a ""b"",\nc"',
            "",
            None,
            ",,,,,",
        ],
    ),
    ("produtos", ["product_id;nome_produto;categoria;preco", "a;b;c;1"]),
    (
        "produtos",
        [
            "preco,categoria,nome_produto,product_id",
            "1.015,Casa,,Q1",
            "1e3,Casa,,Q2",
            '"",Casa,,Q3',
        ],
    ),
    (
        "pedidos",
        ["pedido_id,cliente_id,product_id,quantidade,data_pedido"]
        + [
            f"V,K1,Q1,{number},"
            for number in ("2.0", "2.5", "-0", "2147483648", "", " 1", "1\n", "007")
        ]
        + ["V,K1,Q2,1,", "V,K1,Q3,1,", 'V,K"1,Q1,1,', '"V" ,K1,Q1,1,', "V,K1,Q1,1"],
    ),
    ("fornecedores", ["cliente_id,nome_cliente,uf", "a,b,c"]),
]


def write(source: Path, target: Path) -> str:
    """Copy the extracts from `source` to `target`, appending the edge-case rows."""

    def with_batch_dates(rows: list[tuple], dates: list[str]) -> list[tuple]:
        return [(*row, date) for date in dates for row in rows]

    rows_by_table = {
        "pedidos_raw": with_batch_dates(ORDERS[1:], [*DATES, "2025-03-01"])
        + with_batch_dates(ORDERS[:1], DATES[:1]),
        "clientes_raw": with_batch_dates(CUSTOMERS, DATES)
        + with_batch_dates(CUSTOMERS[1:2], ["2025-06-02"]),
        "produtos_raw": with_batch_dates(PRODUCTS, [*DATES, "2025-03-03"]),
        "pedidos_reenvio": with_batch_dates(ORDERS[:6], ["2025-03-17", "2025-06-09"]),
        "registros_csv": [
            (file_id, line_number, entity, DATES[2], text)
            for file_id, (entity, lines) in enumerate(CSV_FILES)
            for line_number, text in enumerate(lines)
            if line_number or text
        ],
    }
    for name, rows in rows_by_table.items():
        table = pq.read_table(source / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target / f"{name}.parquet"
        )
    return str(target)
