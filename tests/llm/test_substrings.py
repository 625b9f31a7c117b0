import random

import numpy as np
import pytest

from scoretape.llm import queries, substrings
from scoretape.llm.substrings import (
    find_chunk_boundaries,
    drop_repeated_passages,
    gear_hashes,
    remove_repeated_passages,
)
from scoretape.llm.words import TokenizedTexts
from scoretape.sources.literals import create_literal_df
from tests.helpers import rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    make_random_text,
)


def word_ngrams(text, n):
    words = WORD_PATTERN.findall(text or "")
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def assert_only_duplicate_spans_removed(texts, cleaned_df):
    """Assert that every removed word is in a 29-gram from an earlier text, and no 51-gram from an earlier text remains."""
    seen_short_ngrams, seen_long_ngrams = set(), set()
    for text, row in zip(texts, sorted(cleaned_df.collect()), strict=True):
        text_bytes = (text or "").encode()
        offsets = [
            0,
            *(offset for span in row.removed_spans for offset in span),
            len(text_bytes),
        ]
        segments = [
            text_bytes[start:end].decode() for start, end in zip(offsets, offsets[1:])
        ]
        assert row.text == (text and "".join(segments[::2]))
        assert row.removed_bytes == len(text_bytes) - len((row.text or "").encode())
        for removed in segments[1::2]:
            duplicate_starts = [
                i
                for i, ngram in enumerate(word_ngrams(removed, 29))
                if ngram in seen_short_ngrams
            ]
            assert {i + j for i in duplicate_starts for j in range(29)} == set(
                range(len(WORD_PATTERN.findall(removed)))
            )
        assert not any(
            seen_long_ngrams.intersection(word_ngrams(retained, 51))
            for retained in segments[::2]
        )
        seen_short_ngrams.update(word_ngrams(text, 29))
        seen_long_ngrams.update(word_ngrams(text, 51))


def test_duplicate_passages_are_kept_only_in_first_document(spark):
    rng = random.Random(1)
    passages = [make_random_text(seed, 51) for seed in range(60)]
    passages += [" ".join(rng.choices("abcdefghż😀", k=51)) for _ in range(60)]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        make_random_text(7_000, 50_000),
        f"ż {make_random_text(7_000, 30_000)} end",
    ]
    for i in range(600):
        passage = passages[0 if i % 3 == 0 else i % len(passages)].replace(
            " ", rng.choice(" \n")
        )
        texts.append(
            f"{make_random_text(1_000 + i, i % 40)} {passage} {make_random_text(2_000 + i, i % 7)} {make_random_text(9_000, 20)}"
        )
    assert_only_duplicate_spans_removed(
        texts, remove_repeated_passages(documents(spark, texts))
    )


def test_removes_only_duplicate_spans_from_sample_corpus(spark, data_dirs):
    texts = corpus.run_sql(
        data_dirs["sf0.001"], "SELECT text FROM documents ORDER BY doc_id"
    )[0].to_pylist()
    assert_only_duplicate_spans_removed(
        texts, queries.documents_without_repeats(spark, data_dirs["sf0.001"])
    )


def test_digests_are_deduplicated_per_task_before_shuffle(spark):
    # About 6 MB of text, so the task processes it in several batches.
    docs_df = documents(
        spark, [f"{make_random_text(1, 60)} {'x' * 20_000}{i}" for i in range(300)]
    )
    runs_pdf = substrings._extract_runs(
        docs_df.selectExpr("*", "0 AS version").coalesce(1), 29
    ).toPandas()
    assert runs_pdf.digest.is_unique and runs_pdf.is_known_repeat.mean() > 0.7


def test_gear_hashes_match_rolling_hash_reference():
    data = random.Random(1).randbytes(200)
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + int(substrings._GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    assert gear_hashes(data).tolist() == expected


def test_insertion_only_shifts_nearby_chunk_boundaries():
    words = make_random_text(1, 2_000).split()
    before, after = (
        find_chunk_boundaries(TokenizedTexts.of([" ".join(tokens).encode()]))
        for tokens in (words, [*words[:1_000], "new", *words[1_000:]])
    )
    assert set(np.diff(before)) == set(range(1, 9))
    changed_boundaries = set(before) ^ {
        boundary - (boundary > 1_000) for boundary in after
    }
    assert all(abs(boundary - 1_000) <= 16 for boundary in changed_boundaries)


def test_handles_tied_ids_duplicate_rows_and_null_ids(spark):
    passage = make_random_text(1, 80)
    self_repeating_text = f"{make_random_text(2, 80)} {make_random_text(2, 80)}"
    input_rows = [
        (None, passage),
        (2, passage),
        (2, passage),
        (3, passage),
        (4, self_repeating_text),
        (4, "other"),
    ]
    cleaned_df = remove_repeated_passages(
        corpus.with_colliding_columns(
            create_literal_df(spark, input_rows, DOCUMENT_SCHEMA)
        )
    )
    expected = [
        (None, ""),
        (2, passage),
        (2, passage),
        (3, ""),
        (4, "other"),
        (4, self_repeating_text),
    ]
    assert rows(cleaned_df.select("doc_id", "text")) == expected
    corpus.assert_input_columns_preserved(
        cleaned_df, ["removed_spans", "removed_bytes"]
    )


def test_drop_repeated_passages_updates_n_chars_and_drops_only_emptied_documents(spark):
    passage = make_random_text(1, 80)
    input_rows = [
        (1, passage, 7),
        (2, passage, 7),
        (3, f"{make_random_text(2, 9)} {passage}", 7),
        (4, None, None),
        (5, "", 0),
    ]
    actual = rows(
        drop_repeated_passages(
            create_literal_df(spark, input_rows, f"{DOCUMENT_SCHEMA}, n_chars bigint")
        )
    )
    assert [actual[0], *actual[2:]] == [input_rows[0], *input_rows[3:]]
    assert (
        actual[1][1].startswith(make_random_text(2, 9))
        and actual[1][2] == len(actual[1][1]) < len(passage) / 2
    )


def test_accepts_empty_input_and_rejects_too_short_passage_length(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="more than 22 words"):
        remove_repeated_passages(documents(spark, []), passage_words=22)
