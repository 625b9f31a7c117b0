"""LLM training data pipeline built on ``scoretape.llm``: converts raw documents to shuffled token IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from scoretape.llm.bpe import Vocabulary, decode_documents, encode_documents
from scoretape.llm.mixing import mix_sources
from scoretape.llm.near_duplicates import drop_near_duplicates
from scoretape.llm.queries import THRESHOLD, toxicity_model
from scoretape.llm.substrings import drop_repeated_passages
from scoretape.llm.tables import create_scratch, read_table
from scoretape.llm.toxicity import drop_toxic


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir), THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document. Drop a document only if this removes all its words."""
    return drop_repeated_passages(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(docs, annotate=False)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE ``token_ids``, token count and the SHA-256 hash of the decoded text."""
    vocabulary = Vocabulary.load()
    token_columns = {"n_tokens": size("ids").cast("long"), "token_ids": col("ids")}
    decoded_df = decode_documents(
        encode_documents(docs, vocabulary).withColumns(token_columns), vocabulary
    )
    return decoded_df.withColumn("decoded_sha256", sha2("text", 256)).drop("text")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("mixing", mixed_by_source),
    ("bpe", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = create_scratch(spark)
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, sf_dir))
    return docs
