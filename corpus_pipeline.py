"""Turn raw documents into training sequences: filter, deduplicate, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's output and `sf_dir`
is the table directory. Every stage but the last preserves the columns of `docs`, including any
beyond `doc_id`, `text` and `source`. Empty input produces empty output in every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordermill.llm.frames import stored
from ordermill.llm.mixing import mix_documents
from ordermill.llm.near_copies import drop_near_duplicates
from ordermill.llm.quality import quality_score
from ordermill.llm.queries import (
    MIN_QUALITY,
    MIX,
    fit_on_training_split,
    build_packing_layout,
    read_table,
)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including all null and blank texts.

    The score depends only on the text, so duplicate rows are kept or dropped together.
    """
    model = fit_on_training_split(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(quality_score(col("text"), model) >= MIN_QUALITY)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each near-duplicate cluster.

    Duplicate rows are kept once. Null and blank texts never count as duplicates and are retained.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights of 5, 2, 1, assigned in turn.

    Upsampled copies keep their id. Null is treated as a separate source and ordered last.
    Documents with no words are kept exactly once.
    """
    return mix_documents(docs, MIX)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences and return the position of each segment.

    Each copy of a document gets its own segments. A null text yields only the EOS token.
    """
    return build_packing_layout(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", deduplicate),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
