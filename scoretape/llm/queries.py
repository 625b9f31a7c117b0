"""Queries that run each operator on a full table from a directory of Parquet tables, using production settings."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, sha2, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoretape.llm.bpe import Vocabulary, decode_documents, encode_documents
from scoretape.llm.chat import ChatTemplate, format_conversations
from scoretape.llm.mixing import mix_sources
from scoretape.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from scoretape.llm.quality_classifier import fit_quality, score_quality
from scoretape.llm.quality_rules import REPETITIVE, TOO_SHORT, apply_quality_rules
from scoretape.llm.search import quantize, top_inner_products
from scoretape.llm.sharding import write_shards
from scoretape.llm.substrings import remove_repeated_passages
from scoretape.llm.tables import read_table
from scoretape.llm.tasks import map_batches
from scoretape.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from scoretape.session import new_work_path

THRESHOLD = 0.3

_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_BATCH_SIZE = 10_000


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 4-word shingles and a similarity threshold of 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it is too short or repetitive, and whether it passes all rules."""
    metrics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_quality_rules(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        report=metrics,
    )
    base_failed = expr(TOO_SHORT.rejects) | expr(REPETITIVE.rejects)
    return evaluated.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that already appear in an earlier document, and report what was removed."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to the shared directory as shards of at most 32 MiB of text, and read them back."""
    return write_shards(
        read_table(spark, data_dir, "documents"), new_work_path(spark, "shards")
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), **part_sizes: int
) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and the text selected by its loss mask.

    Partial SHA-256 digests cannot be merged, so the parts of a conversation stream through one task in batches.
    """
    schema = to_arrow_schema(StructType.fromDDL(_DIGEST_SCHEMA))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (
            _digest_conversation(conv_id, group, template)
            for conv_id, group in groupby(parts, itemgetter("conv_id"))
        )
        for chunk in batched(digests, _DIGEST_BATCH_SIZE):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    formatted = format_conversations(turns, template, **part_sizes)
    return map_batches(
        formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part"),
        _DIGEST_SCHEMA,
        digest_partition,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a model on the toxicity labels in ``data_dir``, holding out one of four folds."""
    labels = _read_labels(spark, data_dir, "toxic").where(~_is_in_fold(2, of=4))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, and locate its toxic passages."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _select_predictions(
        score_toxicity(docs, toxicity_model(spark, data_dir)),
        _is_in_fold(2, of=4),
        "passages",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out one of five folds from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _is_in_fold(0, of=5)
    model = fit_quality(docs, _read_labels(spark, data_dir, "quality").where(~held_out))
    return _select_predictions(score_quality(docs, model), held_out)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch in which each source's weight is proportional to the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and of the decoded text."""
    vocabulary = Vocabulary.load()
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary, with_bytes=True
    )
    n_tokens = size("ids").cast("long").alias("n_tokens")
    hashed = encoded.select(
        "doc_id", n_tokens, sha2("id_bytes", 256).alias("ids_sha256"), "ids"
    )
    return (
        decode_documents(hashed, vocabulary)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, find the top five others by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding")).alias("vector")
    )
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def _read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(column).alias("label")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored: DataFrame, held_out: Column, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_columns
    )


def _digest_conversation(
    conv_id: int | None, parts: Iterator[dict], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = template.parse(part["text"])
        loss_text = "".join(
            template.unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
