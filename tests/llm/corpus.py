"""Small test corpora. All texts are synthetic, and some are deliberately corrupted."""

import random
import re
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ordermill.llm.queries import VOCABULARY
from ordermill.llm.tokenizing import resolve_tokenizer_path

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "row copy size key digest node root ids pieces shard score label copies rate host path rule "
    "verdict place total before anchors marks n_tokens component_id kind _salt"
).split()

_SYLLABLES = "ta mo ri en sa lu ve on ki dra bel or un fa sti".split()


def random_sentence(rng: random.Random, num_words: int) -> str:
    """Generate a sentence of random synthetic words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words).capitalize() + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "He's said: they'll pay 12,50 €!'s ''re",
    "<|endoftext|> in<|startoftext|>side <|ENDOFTEXT|><|endoftext|>",
    "Cafe\N{COMBINING ACUTE ACCENT} İSTANBUL ΟΔΟΣ 東京タワー 🛒🛒 \0 a\N{NO-BREAK SPACE}b\x1fc",
    "a" * 20_000,
    random_sentence(random.Random(0), 30_000),
]
# (id, text) rows, including a duplicate row, a duplicate id and a null id.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "a"),
    (4, "another text"),
    (None, "no id"),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("clash")))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (id, text, optional source) rows and add the clashing columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_clashing_columns(spark.createDataFrame(table))


def select(data_dir: str, query: str) -> list[tuple]:
    """Run `query` in DuckDB against the corpus tables in `data_dir` and return its rows."""
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "conversations"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).fetchall()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(text: str | None, vocabulary: str = VOCABULARY) -> list[int]:
    """Encode the whole text directly with the `tokenizers` library and return the token ids."""
    return _tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
