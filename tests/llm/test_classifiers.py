"""Tests for the toxicity and quality classifiers. The toxic words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from scoretape.llm import queries
from scoretape.llm.examples import sample_examples
from scoretape.llm.quality_classifier import (
    Features,
    QualityModel,
    TrainingConfig,
    fit_quality,
    score_quality,
)
from scoretape.llm.tables import create_scratch, read_table
from scoretape.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    find_maximal_segments,
    score_toxicity,
)
from scoretape.sources.literals import create_literal_df
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_random_text,
)

GIBBERISH_TEXT = "Zorgle blit, snarp!"


def make_labels_df(spark, labels):
    return create_literal_df(spark, labels, "doc_id bigint, label int")


@pytest.fixture(scope="module")
def examples(spark):
    texts = [
        f"{make_random_text(i, 50)} {GIBBERISH_TEXT * (i % 5 == 0)} {make_random_text(-i, 50)}"
        for i in range(1, 301)
    ]
    labels = [
        (doc_id, int(GIBBERISH_TEXT in text)) for doc_id, text in enumerate(texts)
    ]
    edge_case_labels = [(300 + i, 0) for i in range(len(EDGE_CASE_TEXTS))] + [
        (None, 1),
        (1, None),
        (2, 7),
        (4, 1),
        (999, 1),
    ]
    return documents(spark, texts + EDGE_CASE_TEXTS), make_labels_df(
        spark, labels + edge_case_labels
    )


@pytest.fixture(scope="module")
def toxicity(examples):
    return fit_toxicity(*examples)


def reference_maximal_segments(scores, offset=0):
    """Find maximal segments by brute force: take the shortest one with the highest sum, then recurse on both sides."""
    spans = [
        (start, end)
        for start in range(len(scores))
        for end in range(start + 1, len(scores) + 1)
    ]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if sum(scores[start:end]) <= 0:
        return []
    segment = (offset + start, offset + end, sum(scores[start:end]))
    return [
        *reference_maximal_segments(scores[:start], offset),
        segment,
        *reference_maximal_segments(scores[end:], offset + end),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(1)
    for size in list(range(25)) * 40:
        scores = [rng.randint(-5, 4) for _ in range(size)]
        assert find_maximal_segments(
            np.array(scores, float)
        ) == reference_maximal_segments(scores)


def test_finds_all_toxic_passages_in_long_text(spark, toxicity):
    text = f"ż😀 {make_random_text(1_000, 100_000)} “{GIBBERISH_TEXT}” {make_random_text(1_001, 100_000)} {GIBBERISH_TEXT.upper()}"
    [row] = score_toxicity(documents(spark, [text]), toxicity).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        GIBBERISH_TEXT[:-1],
        GIBBERISH_TEXT[:-1].upper(),
    ]
    assert row.score > 0.9 and all(passage.p_value < 0.001 for passage in row.passages)


def test_score_significance_decreases_with_text_length(toxicity):
    assert (
        toxicity.surprise(5.0, 100)
        > toxicity.surprise(5.0, 1_000)
        > toxicity.surprise(5.0, 10**9)
        == 0
    )


def test_drop_toxic_keeps_clean_and_edge_case_documents(spark, toxicity):
    entries = [
        *enumerate([*EDGE_CASE_TEXTS, make_random_text(2_000, 5_000)]),
        (None, "fine"),
        (None, "fine"),
    ]
    docs_df = corpus.with_colliding_columns(
        create_literal_df(
            spark,
            [*entries, (None, GIBBERISH_TEXT), (77, GIBBERISH_TEXT)],
            DOCUMENT_SCHEMA,
        )
    )
    non_toxic_df = drop_toxic(docs_df, toxicity)
    assert rows(non_toxic_df) == rows(
        docs_df.filter(~col("text").eqNullSafe(GIBBERISH_TEXT))
    )
    corpus.assert_input_columns_preserved(
        score_toxicity(docs_df, toxicity), ["score", "passages"]
    )


def test_quality_score_is_softmax_of_mean_embedding(spark):
    rng = np.random.default_rng(1)
    texts = [*EDGE_CASE_TEXTS, make_random_text(1, 200_000)]
    model = QualityModel(rng.normal(size=(1_000, 4)), rng.normal(size=(4, 2)))
    expected = []
    for text in texts:
        feature_indices, feature_weights = Features.of(
            [(text or "").encode()], 1_000
        ).bag()
        exp_logits = np.exp(
            feature_weights @ model.embeddings[feature_indices] @ model.output
        )
        expected.append(exp_logits[1] / exp_logits.sum())
    scored_df = score_quality(
        corpus.with_colliding_columns(documents(spark, texts * 2)), model
    )
    assert list(collect_by_doc_id(scored_df, "score").values()) == pytest.approx(
        expected * 2, abs=1e-6
    )
    corpus.assert_input_columns_preserved(scored_df, ["score"])


def test_subword_features_generalise_to_unseen_words(spark):
    def make_text(seed, suffix):
        return make_random_text(seed, 30, vocabulary=10**9).replace(" ", f"{suffix} ")

    docs_df = documents(
        spark, [make_text(i, "ów" if i % 2 else "ing") for i in range(100)]
    )
    model = fit_quality(
        docs_df,
        make_labels_df(spark, [(i, i % 2) for i in range(100)]),
        TrainingConfig(rows=2**14),
    )
    scores = collect_by_doc_id(
        score_quality(
            documents(spark, [make_text(500, "ing"), make_text(501, "ów")]), model
        ),
        "score",
    )
    assert scores[0] < 0.1 and scores[1] > 0.9


def test_models_fitted_on_empty_data_return_default_scores(spark):
    empty_dfs = (documents(spark, []), make_labels_df(spark, []))
    docs_df = documents(spark, [None, GIBBERISH_TEXT])
    models = fit_toxicity(*empty_dfs), fit_quality(*empty_dfs)
    assert collect_by_doc_id(score_toxicity(docs_df, models[0]), "score") == {
        0: 0.0,
        1: 0.0,
    }
    assert collect_by_doc_id(score_quality(docs_df, models[1]), "score") == {
        0: 0.5,
        1: 0.5,
    }
    assert (
        score_toxicity(empty_dfs[0], models[0]).collect()
        == score_quality(empty_dfs[0], models[1]).collect()
        == []
    )


def test_sampling_respects_limits_and_deduplicates(spark):
    docs_df = documents(spark, [f"{i:03} own" for i in range(100)] + ["a copy"] * 100)
    labels_df = make_labels_df(spark, [(doc_id, 1) for doc_id in range(200)])
    with create_scratch(spark) as scratch:
        full_sample, row_limited, size_limited = (
            [
                row.text
                for row in sample_examples(
                    docs_df, labels_df, *limits, scratch
                ).collect()
            ]
            for limits in ((200, 10**6), (20, 10**6), (200, 70))
        )
    assert (
        len(full_sample) == 101
        and 5 < len(row_limited) <= 20
        and 63 < len("".join(size_limited)) <= 70
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
class TestQueries:
    def test_held_out_accuracy_is_high_for_each_class(
        self, spark, data_dirs, query, label
    ):
        scored_df = query(spark, data_dirs["sf0.1"]).join(
            read_table(spark, data_dirs["sf0.1"], "labels"), "doc_id"
        )
        # Exclude low-quality toxic documents: noise has overwritten the toxic words in some, leaving nothing to detect.
        scored_df = scored_df.filter("toxic = 0 OR quality = 1")
        accuracy_expr = avg((col("predicted") == col(label)).cast("int"))
        assert all(
            accuracy > 0.97
            for _, accuracy in scored_df.filter("held_out")
            .groupBy(label)
            .agg(accuracy_expr)
            .collect()
        )

    def test_held_out_labels_do_not_leak_into_scores(
        self, spark, data_dirs, tmp_path, query, label
    ):
        data_dir = data_dirs["sf0.001"]
        scored_df = query(spark, data_dir)
        labels_df = read_table(spark, data_dir, "labels").join(
            scored_df.select("doc_id", "held_out"), "doc_id"
        )
        flipped_label = when(col("held_out"), 1 - col(label)).otherwise(col(label))
        labels_df.withColumn(label, flipped_label).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        read_table(spark, data_dir, "documents").write.parquet(
            str(tmp_path / "documents.parquet")
        )
        assert collect_by_doc_id(query(spark, str(tmp_path)), "score") == pytest.approx(
            collect_by_doc_id(scored_df, "score")
        )
