"""Near-duplicate document detection by Jaccard similarity of word shingles.

A document's shingle set holds its distinct runs of `width` words, with A-Z lowercased. A shorter
document has a single shingle of all its words, and one with no words has an empty set. Shingles are
compared by 64-bit hash. Two lossless steps keep most documents out of the join in `set_join`:
identical sets are deduplicated, and a set is pruned if too many of its shingles are unique to it
for any pair to reach the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from ordermill.llm.frames import (
    WORD_PATTERN,
    select_id_and_text,
    stored,
    unique_column_name,
)
from ordermill.llm.groups import with_component_ids
from ordermill.llm.set_join import min_overlap, cluster_similar_sets
from ordermill.llm.tasks import (
    MEGABYTE,
    Batches,
    map_batches,
    lengths_to_offsets,
    split_batches,
)
from ordermill.llm.words import GOLDEN_GAMMA, sorted_distinct, hash_words
from ordermill.operators.bloom import bloom_prefilter
from ordermill.operators.lookup import lookup_join
from ordermill.operators.ranking import top_n_per_group

_SHINGLE_SET_SCHEMA = "row struct<doc_id: long, text_hash: long>, digest binary, size long, elements array<long>"
# Pruning looks for unique shingles in a (1 - threshold) fraction of the hash range, plus this
# margin to offset shingles that unrelated texts share. It affects only performance, not results.
_PRUNING_MARGIN = 0.125


def cluster_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns `doc_id`, `n_shingles` and `component_id` (the component's smallest id) per input row.
    Two documents are connected if their Jaccard similarity is at least `threshold`, which must be
    greater than 0.5. For `boundary`, see `cluster_similar_sets`.

    A null or blank text matches nothing and uses its own id as `component_id`. Every row counts as
    a document, including duplicates and rows with null ids; `component_id` is null only if all ids
    in the component are null. Empty input gives empty output, and other columns are ignored.
    """
    components_df = _assign_components(documents, width, threshold, boundary)
    result_df = components_df.select("row.doc_id", "size", "component_id.doc_id")
    return result_df.toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per `cluster_near_duplicates` component, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by a row hash, so exact
    duplicate rows are also deduplicated. Null and blank texts are not clustered and are all kept.
    """
    components_df = _assign_components(documents, width, threshold, None).filter(
        col("size") > 0
    )
    canonical_key = struct("component_id.doc_id", "component_id.text_hash")
    canonical_keys_df = stored(
        components_df.filter(col("row") == canonical_key).select("row").distinct()
    )
    is_blank = ~coalesce(col("text").cast("string").rlike(WORD_PATTERN), lit(False))
    return _select_one_row_per_key(documents, canonical_keys_df).union(
        documents.filter(is_blank)
    )


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    word_hashes, offsets = hash_words(texts)
    powers = np.cumprod(np.full(width, GOLDEN_GAMMA))
    shingles = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for i, power in enumerate(powers):
        shingles += word_hashes[i : i + len(shingles)] * power
    bounds = offsets.tolist()
    for start, stop in zip(bounds, bounds[1:]):
        if stop - start >= width:
            yield sorted_distinct(shingles[start : stop - width + 1])
        elif stop > start:
            yield (word_hashes[start:stop] * powers[: stop - start]).sum(keepdims=True)
        else:
            yield shingles[:0]


def _assign_components(
    documents: DataFrame, width: int, min_similarity: float, boundary: int | None
) -> DataFrame:
    """Return each `row` key with its set `size` and its component's first row as `component_id`."""
    if width < 1 or not 0.5 < min_similarity <= 1:
        raise ValueError(
            "shingles need a word at least, and the threshold must be in (0.5, 1]"
        )
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    texts_df = select_id_and_text(documents)

    def build_shingle_sets(df: DataFrame, share: float) -> DataFrame:
        shingle_fn = partial(_shingle_batches, width=width, share=share)
        return map_batches(
            df.select(_row_key().alias("row"), "text"), shingle_fn, _SHINGLE_SET_SCHEMA
        )

    sketches_df = stored(
        build_shingle_sets(texts_df, 1 - min_similarity + _PRUNING_MARGIN)
    )
    sort_key = struct(
        col("row.doc_id").isNull().alias("last"), "row.doc_id", "row.text_hash"
    )
    distinct = sketches_df.filter(col("size") > 0).groupBy("digest", "size")
    distinct = stored(distinct.agg(F.min(sort_key).alias("first_id")))

    keys_df = stored(_find_candidate_rows(sketches_df, distinct, threshold))
    candidates_df = _select_one_row_per_key(
        bloom_prefilter(texts_df, keys_df.select("row.doc_id"), ["doc_id"]), keys_df
    )
    sets_df = stored(
        build_shingle_sets(candidates_df, 1.0).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    nodes_df = sets_df.select("node", "digest", sort_key.alias("first_id"))
    clustered_df = with_component_ids(
        nodes_df, cluster_similar_sets(sets_df, threshold, boundary)
    )
    components_df = distinct.join(
        clustered_df.select("digest", "component_id"), "digest", "left"
    ).select("digest", coalesce("component_id", "first_id").alias("component_id"))
    joined_df = lookup_join(
        sketches_df.drop("elements"), components_df, ["digest"], "left"
    )
    return joined_df.withColumn("component_id", coalesce("component_id", sort_key))


def _find_candidate_rows(
    sketches_df: DataFrame, distinct: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the first `row` key of each distinct set that could still match another set.

    `sketches_df` holds each set's shingles within a common hash range. A shingle found in no other
    sketch is guaranteed to be unique to its set, so the count is a safe lower bound for pruning.
    """
    shingles_df = sketches_df.select(
        xxhash64("digest").alias("owner"), explode("elements")
    )
    owners_df = shingles_df.groupBy("col").agg(
        F.min("owner").alias("owner"), F.max("owner").alias("last")
    )
    unique_counts_df = (
        owners_df.filter(col("owner") == col("last")).groupBy("owner").count()
    )
    joined_df = distinct.withColumn("owner", xxhash64("digest")).join(
        unique_counts_df, "owner", "left"
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    candidates_df = joined_df.filter(max_overlap >= min_overlap(col("size"), threshold))
    return candidates_df.select(
        struct("first_id.doc_id", "first_id.text_hash").alias("row")
    )


def _row_key() -> Column:
    """Build a null-safe struct join key whose text hash distinguishes rows with the same id."""
    text_hash = xxhash64(col("text").cast("string"))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash.alias("text_hash")
    )


def _select_one_row_per_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    key_col = unique_column_name(documents, "row")
    rank_col = unique_column_name(documents, "copy")
    # Join on strings: structs that differ in nullability need a cast, which adds a second shuffle.
    keyed_df = documents.withColumn(key_col, _row_key().cast("string"))
    string_keys_df = keys_df.select(col("row").cast("string").alias(key_col))
    non_text_cols = [f"`{name}`" for name in documents.columns if name != "text"]
    tiebreaker = xxhash64(struct(*non_text_cols).cast("string"))
    deduplicated_df = top_n_per_group(keyed_df, [key_col], [tiebreaker], 1, rank_col)
    return deduplicated_df.join(string_keys_df, key_col, "left_semi").drop(
        key_col, rank_col
    )


def _shingle_batches(batches: Batches, width: int, share: float) -> Batches:
    """Yield each full set's digest and size, and its hashes in the lowest `share` of the range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    for batch in split_batches(batches, "text", MEGABYTE):
        shingle_sets = list(iter_shingle_sets(batch["text"], width))
        sketches = [
            hashes[: hashes.searchsorted(max_hash, "right")] for hashes in shingle_sets
        ]
        offsets = lengths_to_offsets([len(hashes) for hashes in sketches])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "size": [len(hashes) for hashes in shingle_sets],
                "elements": pa.ListArray.from_arrays(
                    offsets, np.concatenate(sketches).view("i8")
                ),
            }
        )
