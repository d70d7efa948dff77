"""Fuzzy string matching at edit distance 1, using shared keys instead of pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    encode,
    explode,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from ordermill.operators.components import build_edges_by_key
from ordermill.operators.sizes import get_shuffle_partitions
from ordermill.sources.workspace import materialize

_BYTES_PER_CHAR = 4
_EDIT_KEY_COLUMNS = ["before", "after", "swapped"]


def build_one_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges (`a`, `b`) between nodes whose distinct strings are one edit apart.

    Strings may be of any length. An edit is a substitution, insertion, deletion or adjacent
    transposition (Damerau-Levenshtein). Every edge is a true match, and any two matching nodes are
    connected directly or through a third node that matches both.
    """
    # Each string explodes into three keys per character, which Spark cannot predict when sizing tasks.
    keys = _edit_keys(
        df.repartition(get_shuffle_partitions(df), node_col, text_col),
        node_col,
        text_col,
    )
    shared_keys = materialize(
        keys.groupBy(*_EDIT_KEY_COLUMNS).count().filter(col("count") > 1)
    )
    # There are no hot keys: strings that share a key differ in a single character.
    return build_edges_by_key(
        materialize(keys.join(shared_keys, _EDIT_KEY_COLUMNS, "semi")),
        node_col,
        _EDIT_KEY_COLUMNS,
    )


def _edit_keys(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Generate keys that two different strings share if and only if they are one edit apart.

    A key holds the hashes of the prefix and suffix around a gap. The gap spans zero or one
    character, or two different characters, in which case the key also holds an order-independent
    hash of that pair.
    """
    encoded_text, length, gap, position = map(col, ("letters", "length", "gap", "at"))

    def hash_substring(start: Column, num_chars: Column) -> Column:
        return xxhash64(
            encoded_text.substr(
                start * _BYTES_PER_CHAR + 1, num_chars * _BYTES_PER_CHAR
            )
        )

    pair_hash = hash_substring(position, lit(1)).bitwiseXOR(
        hash_substring(position + 1, lit(1))
    )
    return (
        # A fixed-width encoding allows slicing without scanning the preceding characters.
        df.withColumns(
            {"letters": encode(text_col, "UTF-32"), "length": F.length(text_col)}
        )
        .withColumn("gap", explode(sequence(lit(0), least(length, lit(2)))))
        .withColumn("at", explode(sequence(lit(0), length - gap)))
        .select(
            node_col,
            gap,
            hash_substring(lit(0), position).alias("before"),
            hash_substring(position + gap, length).alias("after"),
            when(gap == 2, pair_hash).otherwise(0).alias("swapped"),
        )
        .filter((gap < 2) | (col("swapped") != 0))
        .drop("gap")
    )
