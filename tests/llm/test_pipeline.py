"""End-to-end tests of the pipeline stages. The corpus, including its toxic words, is synthetic."""

import corpus_pipeline
from scoretape.llm.bpe import Vocabulary
from scoretape.llm.tables import read_table
from scoretape.session import materialize
from scoretape.sources.literals import create_literal_df
from tests.helpers import rows
from tests.llm.corpus import (
    collect_by_doc_id,
    make_random_text,
    sha256,
    with_colliding_columns,
)

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_corpus(spark, data_dir, texts):
    entries = [
        (doc_id, text, None, [None, "web", "web"][doc_id % 3], len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, 1, int("zorgle" in (text or "")))
        for doc_id, text in enumerate(texts[:200])
    ]
    with_colliding_columns(
        create_literal_df(spark, entries, CORPUS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_literal_df(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = [
        make_random_text(i, 120) + " zorgle snarp" * (i % 5 == 0) for i in range(200)
    ]
    texts += [
        f"{make_random_text(500, 90)} zorgle snarp",
        texts[1],
        f"{texts[2]} more",
        f"{make_random_text(501, 99)} {make_random_text(3, 70)}",
    ]
    texts += [None, ""]
    data_dir = write_corpus(spark, tmp_path, texts)
    stage_dfs = [read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw_df, non_toxic_df, deduplicated_df, cleaned_df, mixed_df, encoded_df = stage_dfs

    assert all(
        df.dtypes == raw_df.dtypes
        for df in (non_toxic_df, deduplicated_df, cleaned_df, mixed_df)
    )
    expected = {
        doc_id: text
        for doc_id, text in enumerate(texts)
        if "zorgle" not in (text or "")
    }
    assert collect_by_doc_id(non_toxic_df, "text") == expected
    del expected[201], expected[202]
    assert collect_by_doc_id(deduplicated_df, "text") == expected
    cleaned_texts = collect_by_doc_id(cleaned_df, "text")
    assert (
        cleaned_texts == expected | {203: cleaned_texts[203]}
        and 99 <= len(cleaned_texts[203].split()) < 125
    )
    assert (
        set(rows(mixed_df)) < set(rows(cleaned_df))
        and len(set(rows(mixed_df))) < mixed_df.count()
    )
    tokenizer = Vocabulary.load().tokenizer()
    sampled_docs = [
        (doc_id, cleaned_texts[doc_id] or "")
        for (doc_id,) in rows(mixed_df.select("doc_id"))
    ]
    actual = rows(encoded_df.select("doc_id", "token_ids", "decoded_sha256"))
    assert actual == [
        (doc_id, tokenizer.encode(text).ids, sha256(text.encode()))
        for doc_id, text in sampled_docs
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
