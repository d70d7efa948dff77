"""Queries that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from ordermill.llm.crf import LinearChainCRF
from ordermill.llm.embeddings import cluster_embeddings
from ordermill.llm.frames import select_id_and_text
from ordermill.llm.mixing import MixConfig, plan_mix
from ordermill.llm.near_copies import cluster_near_duplicates
from ordermill.llm.packing import pack_documents, explode_segments
from ordermill.llm.quality import fit_quality_model, quality_score
from ordermill.llm.token_counts import count_tokens
from ordermill.llm.token_files import read_token_files, write_token_files
from ordermill.llm.tokenizing import resolve_tokenizer_path
from ordermill.llm.urls import ALLOW, BLOCK, classify_pages, create_url_rules
from ordermill.sources.workspace import create_workspace

VOCABULARY = "word_bpe_49k.json"
MIN_QUALITY = 0.3
TOKEN_LIMIT = 2048
MIX = MixConfig(weights=(5, 2, 1), total_share=1.0, max_copies=3)
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the position of each segment."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = select_id_and_text(read_table(spark, data_dir, "documents"))
    model = fit_on_training_split(documents, read_table(spark, data_dir, "labels"))
    scored_df = documents.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        quality_score(col("text"), model).alias("score"),
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, with source weights cycling through 5, 2, 1."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), MIX)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to its host's links."""
    return classify_pages(
        read_table(spark, data_dir, "pages"), create_url_rules(spark, URL_RULES)
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches, cluster and keep flag at a cosine threshold of 0.95."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.95)


def shingle_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.9
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(VOCABULARY)
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return an index of their contents with checksums."""
    workspace = create_workspace(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents, workspace, resolve_tokenizer_path(VOCABULARY), end_id=1
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(workspace).select("doc_id", "start", "n_tokens", checksum)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_packing_layout(documents: DataFrame) -> DataFrame:
    """Pack `documents` and return one row per segment, with a checksum in place of token ids."""
    sequences_df = pack_documents(
        documents, resolve_tokenizer_path(VOCABULARY), end_id=2, length=4096
    )
    checksum = crc32("ids").alias("ids_crc32")
    return explode_segments(sequences_df).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def fit_on_training_split(documents: DataFrame, labels: DataFrame) -> LinearChainCRF:
    """Fit a quality model on 80% of the labels, holding out the rest for evaluation."""
    return fit_quality_model(documents, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
