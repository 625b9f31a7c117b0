import os
import random
import struct
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from scoretape.llm import bpe, queries
from scoretape.llm.bpe import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    decode_documents,
    encode_documents,
)
from scoretape.llm.packing import pack_strings
from scoretape.session import scoped_settings
from scoretape.sources.literals import create_literal_df
from tests.helpers import get_physical_plan, rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
    sha256,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


def test_fuzzed_texts_match_reference_tokenizer_and_round_trip(
    spark, vocabulary, tokenizer
):
    # Synthetic input: every kind of whitespace next to letters, digits, contractions and a special token.
    whitespace = [char for char in map(chr, range(0x3001)) if char.isspace()] + [
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    non_whitespace = [
        *"ab1.ż😀字\0'\U0001e4d0",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
        "<|",
    ]
    fragments = [*whitespace, *" " * 20, *"\n" * 5, *non_whitespace * 3]
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(1, 150_000),
        *("".join(rng.choices(fragments, k=i % 30)) for i in range(3_000)),
    ]
    with scoped_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "200"}
    ):
        encoded_df = encode_documents(
            documents(spark, texts), vocabulary, block_words=1_000
        )
        actual = rows(
            decode_documents(encoded_df.withColumn("own_ids", col("ids")), vocabulary)
        )
    expected_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert actual == [
        (doc_id, expected_ids[doc_id], text or "") for doc_id, text in enumerate(texts)
    ]


def test_decoding_arbitrary_ids_matches_reference_tokenizer(
    spark, vocabulary, tokenizer
):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(256), 50_256, 60_000, 15_496], k=i % 12)
        for i in range(2_000)
    ]
    id_lists += [list(range(50_257)), None, [None, 64]]
    encoded_df = corpus.with_colliding_columns(
        create_literal_df(spark, enumerate(id_lists), "doc_id bigint, own array<int>")
    )
    timestamp = lit(datetime(2024, 1, 2, 3, 4, 5, 678_901))
    decoded_df = decode_documents(
        encoded_df.withColumns({"ids": col("own"), "at": timestamp}), vocabulary
    )
    non_null_id_lists = (
        [token_id for token_id in ids or [] if token_id is not None] for ids in id_lists
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in non_null_id_lists
    ]
    assert (
        list(
            collect_by_doc_id(
                decoded_df.filter(col("at") == timestamp), "text"
            ).values()
        )
        == expected
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        decoded_df
    ) and "Exchange hash" not in get_physical_plan(decoded_df)


@pytest.mark.parametrize(
    "positions", [[[1]], [[0, 2]], [[0, 1], [1]], [[0, 1, 0], [2]]]
)
def test_rejects_out_of_order_positions(positions):
    with pytest.raises(RuntimeError, match="out of order"):
        list(
            bpe._require_ordered(
                pa.record_batch({"position": batch}) for batch in positions
            )
        )


def test_each_word_is_encoded_once_across_blocks(vocabulary, monkeypatch):
    encoded_words = []
    original_encode_words = bpe._encode_words

    def spy(words, tokenizer):
        encoded_words.extend(words.to_pylist())
        return original_encode_words(words, tokenizer)

    monkeypatch.setattr(bpe, "_encode_words", spy)
    packed_words = [
        pack_strings(pa.array(words))
        for words in ([" a", " b"], [" b", " c"], [" c", " a"])
    ]
    list(
        bpe._look_up_words(
            (
                pa.record_batch({"words": batch})
                for batch in (packed_words[:2], packed_words[2:])
            ),
            vocabulary,
        )
    )
    assert encoded_words == [" a", " b", " c"]


@pytest.mark.parametrize(
    "entries",
    [[], [(None, None), (1, "")], [(None, "a"), (1, "a"), (1, "a"), (1, "b")]],
)
def test_edge_case_inputs_yield_one_output_row_per_input_row(
    spark, vocabulary, tokenizer, entries
):
    encoded_df = encode_documents(
        corpus.with_colliding_columns(
            create_literal_df(spark, entries, DOCUMENT_SCHEMA)
        ),
        vocabulary,
        True,
    )
    expected = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in entries]
    assert rows(encoded_df) == [
        (doc_id, ids, struct.pack(f"<{len(ids)}I", *ids)) for doc_id, ids in expected
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_query_digests_match_reference_tokenizer(spark, data_dirs, tokenizer):
    expected = []
    for doc in corpus.run_sql(
        data_dirs["sf0.001"], "FROM documents ORDER BY doc_id"
    ).to_pylist():
        ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded),
            )
        )
    assert rows(queries.token_round_trip(spark, data_dirs["sf0.001"])) == expected
