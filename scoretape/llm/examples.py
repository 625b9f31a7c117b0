"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, xxhash64

from scoretape.llm.tables import text_or_empty
from scoretape.llm.tasks import map_texts
from scoretape.llm.words import iter_text_groups, shingle_hashes
from scoretape.operators.partitioning import repartition_if_few_files
from scoretape.session import ScratchSpace

_FAMILY_SHINGLE_WORDS = 3


def sample_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int,
    max_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents totalling at most ``max_bytes`` of text.

    Returns ``priority``, ``label`` and the untruncated ``text``. ``labels_df`` has columns ``doc_id`` and ``label``.
    Labels other than 0 and 1 are ignored, and a document with both is labelled 1. Documents are selected in order of
    their hashed id, then deduplicated per label by minimum shingle hash. Exact duplicates and most near-duplicates
    share that hash, so heavily duplicated texts are not overrepresented.
    """
    valid_labels_df = labels_df.filter(
        col("doc_id").isNotNull() & col("label").isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_df = (
        doc_labels_df.withColumn("priority", xxhash64("doc_id"))
        .orderBy("priority")
        .limit(max_examples)
    )
    labelled_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )
    labelled_df = repartition_if_few_files(
        labelled_df.filter(octet_length("text") <= max_bytes), scan=docs_df
    )

    minhash_groups = labelled_df.withColumn(
        "family", map_texts(docs_df.sparkSession, "long", _compute_minhash)
    ).groupBy("family", "label")
    deduplicated_df = minhash_groups.agg(
        F.min(struct("priority", "text")).alias("first")
    ).select("label", "first.*")
    examples_df = scratch.store(
        deduplicated_df.withColumn("size", octet_length("text"))
    )

    sizes = examples_df.select("priority", "size").toArrow().sort_by("priority")
    cutoff_idx = np.searchsorted(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64), max_bytes, "right"
    )
    if cutoff_idx < len(sizes):
        examples_df = examples_df.filter(
            col("priority") < sizes["priority"][cutoff_idx].as_py()
        )
    return examples_df.select("priority", "label", "text")


def _compute_minhash(texts: pa.Array) -> pa.Array:
    shingles = (
        hashes
        for _, group in iter_text_groups(texts)
        for hashes in shingle_hashes(group, _FAMILY_SHINGLE_WORDS)
    )
    return pa.array(
        np.array(
            [hashes.min(initial=2**64 - 1) for hashes in shingles], np.uint64
        ).view(np.int64)
    )
