"""Per-group Bloom filters stored as tables, so no filter has to fit on a single machine.

The filter is blocked: all bits of a key fall in one 64-bit word (Putze et al., "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Building is one aggregation and probing is one equi-join.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from ordermill.operators.lookup import lookup_join, materialize_if_large
from ordermill.operators.sizes import estimate_input_bytes

# 16 bits per key and 6 hashes give a false positive rate of about 0.4%.
_KEYS_PER_WORD = 4
_NUM_HASHES = 6
_MIN_WORDS = 64
# Maximum size of a broadcast filter, enough for a few tens of millions of keys.
_MAX_BROADCAST_WORDS = 1 << 22
# Broadcast the filter in pages of this many words, since one row per word is mostly overhead.
_PAGE_WORDS = 8


def build_filters(df: DataFrame, group: str, key: str) -> DataFrame:
    """Return one row per group and non-zero `word`, with its `bits` and the filter size `words`."""
    keys = df.filter(col(key).isNotNull()).select(group, key)
    num_words = greatest(ceil(count("*") / _KEYS_PER_WORD), lit(_MIN_WORDS))
    filter_sizes = materialize_if_large(
        keys.groupBy(group).agg(num_words.alias("words"))
    )
    return (
        lookup_join(keys, filter_sizes, [group])
        .groupBy(group, "words", _word_index(key).alias("word"))
        .agg(bit_or(_mask(key)).alias("bits"))
    )


def probe_filters(
    df: DataFrame, filters: DataFrame, group: str, key: str, output_col: str
) -> DataFrame:
    """Add `output_col`, false only if the key is definitely absent or its group has no filter."""
    filter_sizes = materialize_if_large(filters.select(group, "words").distinct())
    indexed_df = lookup_join(df, filter_sizes, [group], "left").withColumn(
        "word", _word_index(key)
    )
    probed_df = indexed_df.join(filters.drop("words"), [group, "word"], "left")
    might_contain = col("bits").bitwiseAND(_mask(key)).eqNullSafe(_mask(key))
    return probed_df.select(*df.columns, might_contain.alias(output_col))


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep rows whose `key` occurs in `keys_df`, plus false positives, without shuffling `df`.

    The filter is broadcast, so its size is fixed. Exceeding its capacity only raises the false
    positive rate. Callers must produce the same result regardless of false positives.
    """
    return (
        split_by_bloom_filter(df, keys_df, key)[0] if estimate_input_bytes(df) else df
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `keys_df` and rows whose key definitely is not."""

    def with_hash_columns(input_df: DataFrame) -> DataFrame:
        hashed_df = input_df.withColumns(
            {"_key": xxhash64(*key), "words": lit(_MAX_BROADCAST_WORDS)}
        )
        page = floor(_word_index("_key") / _PAGE_WORDS)
        slot = _word_index("_key") % _PAGE_WORDS
        return hashed_df.withColumns(
            {"_page": page, "_slot": slot.cast("int"), "_mask": _mask("_key")}
        )

    slot, mask = col("_slot"), col("_mask")
    words = (bit_or(when(slot == n, mask).otherwise(0)) for n in range(_PAGE_WORDS))
    pages = (
        with_hash_columns(keys_df).groupBy("_page").agg(array(*words).alias("_bits"))
    )
    probed_df = with_hash_columns(df).join(broadcast(pages), "_page", "left")
    might_contain = get("_bits", slot).bitwiseAND(mask) == mask
    candidates_df = probed_df.filter(might_contain)
    unmatched_df = probed_df.filter(~might_contain.eqNullSafe(True))
    return candidates_df.select(*df.columns), unmatched_df.select(*df.columns)


def _word_index(key: str) -> Column:
    # Use the raw hash when a group has no filter, so its keys do not all land in one task.
    key_hash = xxhash64(lit("word"), key)
    return coalesce(pmod(key_hash, col("words")), key_hash)


def _mask(key: str) -> Column:
    # Each six-bit slice of the hash selects one bit of the word.
    key_hash = xxhash64(lit("bits"), key)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_NUM_HASHES)
    )
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
