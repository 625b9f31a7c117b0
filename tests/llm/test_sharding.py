import re
from pathlib import Path

import pytest

from scoretape.llm import queries
from scoretape.llm.sharding import (
    SHARD_COLUMNS,
    assign_shards,
    document_hash,
    write_shards,
)
from scoretape.llm.tables import read_table
from scoretape.sources.literals import create_literal_df
from tests.helpers import get_physical_plan, rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
)


def reference_shard_assignments(docs, max_bytes, shard=1):
    """Return (id, shard, shard depth, shard size) for each (id, hash, size), splitting recursively on hash bits."""
    depth = shard.bit_length() - 1
    shard_bytes = sum(doc[2] for doc in docs)
    if shard_bytes <= max_bytes or len({doc[1] for doc in docs}) == 1:
        return [(doc[0], shard, depth, shard_bytes) for doc in docs]
    halves = (
        [doc for doc in docs if doc[1] >> (59 - depth) & 1 == bit] for bit in (0, 1)
    )
    return [
        row
        for bit, half in enumerate(halves)
        for row in reference_shard_assignments(half, max_bytes, 2 * shard + bit)
    ]


@pytest.mark.parametrize(
    "limit", [10**9, 6_000, 60], ids=["one shard", "one page", "several pages"]
)
def test_shard_assignments_match_bitwise_split_reference(spark, limit):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *("ż" * (i % 30) for i in range(3_000))]
    )
    docs = [
        (doc_id, doc_hash, len((text or "").encode()))
        for doc_id, text, doc_hash in docs_df.select("*", document_hash()).collect()
    ]
    sharded_df = assign_shards(docs_df, limit)
    assert rows(sharded_df.drop("text")) == sorted(
        reference_shard_assignments(docs, limit)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded_df))


def test_corpus_growth_only_moves_documents_to_descendant_shards(spark):
    before, after = (
        collect_by_doc_id(
            assign_shards(documents(spark, ["text"] * size), 200), "shard"
        )
        for size in (700, 800)
    )
    assert all(
        bin(after[doc_id]).startswith(bin(shard)) for doc_id, shard in before.items()
    )
    assert (
        0
        < sum(after[doc_id] != shard for doc_id, shard in before.items())
        < len(before) / 2
    )


def test_only_duplicate_rows_exceed_shard_size_limit(spark):
    input_rows = [(1, "same")] * 5 + [(None, f"own{i}") for i in range(5)]
    sharded_df = assign_shards(
        corpus.with_colliding_columns(
            create_literal_df(spark, input_rows, DOCUMENT_SCHEMA)
        ),
        8,
    )
    assert (
        rows(sharded_df.where("shard_bytes > 8").select("doc_id", "shard_bytes"))
        == [(1, 20)] * 5
    )
    assert sharded_df.count() == len(input_rows)
    corpus.assert_input_columns_preserved(sharded_df, SHARD_COLUMNS)


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    docs_df = documents(spark, [f"text {i}" for i in range(100)])
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 200)
    assert rows(written_df.select(docs_df.columns)) == rows(docs_df)
    partition_dirs = sorted(Path(file).parent.name for file in written_df.inputFiles())
    assert partition_dirs == sorted(
        f"shard={shard}" for (shard,) in rows(written_df.select("shard").distinct())
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).collect() == []


def test_document_shards_query_returns_every_document(spark, data_dirs):
    written_df = queries.document_shards(spark, data_dirs["sf0.001"])
    assert rows(written_df.drop(*SHARD_COLUMNS)) == rows(
        read_table(spark, data_dirs["sf0.001"], "documents")
    )
