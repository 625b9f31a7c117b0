"""Cross-document passage deduplication using content-defined chunking.

A rolling gear hash is computed over the bytes of each text. In every window of eight words, a chunk boundary is
placed after the word with the lowest hash at its last byte. Chunks therefore have one to eight words, and boundaries
depend only on local content: an insertion only shifts nearby boundaries. Short chunks leave little undetected text at
the edges of a passage, but would also match by chance, so each chunk's digest is chained with those of the following
chunks until the run is long enough to count as a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    char_length,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    length,
    lit,
    rank,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from scoretape.llm.tables import (
    INPUT_ROW,
    input_row,
    create_scratch,
    text_or_empty,
    restore_input_columns,
)
from scoretape.llm.tasks import map_batches
from scoretape.llm.words import (
    PADDING_BYTES,
    WHITESPACE,
    TokenizedTexts,
    iter_text_groups,
    mix64,
)
from scoretape.operators.joins import broadcast_if_small, estimate_row_bytes
from scoretape.operators.partitioning import repartition_if_few_files

MAX_CHUNK_WORDS = 8

# Maximum number of words missed at the edges of a shared passage: seven until the 16-byte hash window lies fully
# inside it, eight up to its first chunk boundary, and seven after its last.
_BOUNDARY_LOSS_WORDS = 22

_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_GEAR_TABLE[list(WHITESPACE)] = _GEAR_TABLE[ord(" ")]

_DOCUMENT_KEY = ["doc_id", "version"]
_RUN_SCHEMA = "digest long, digest_tail int, doc_id long, version int, start int, end int, is_known_repeat boolean"
_RUN_DTYPE = np.dtype(
    {
        "names": _RUN_SCHEMA.split()[::2],
        "formats": ["i8", "i4", "i8", "i4", "i4", "i4", "?"],
    }
)


def remove_repeated_passages(docs: DataFrame, passage_words: int = 51) -> DataFrame:
    """Return all rows with ``text`` deduplicated, adding ``removed_spans`` (UTF-8 offsets) and ``removed_bytes``.

    A passage of at least ``passage_words`` words that appears in several documents is kept in the one with the
    smallest id. It is removed from the others, except for less than a chunk or two at each edge. Passages shorter
    than ``passage_words - 22`` words are never removed, and repetition within a single document is allowed. Matching
    ignores the type of whitespace between words.

    Null and empty texts are unchanged. Rows with a null id rank last. Rows with the same id and text are treated as
    one document and get the same result. The added columns overwrite input columns with the same names.
    """
    return restore_input_columns(
        _deduplicate_passages(docs, passage_words), ["removed_spans", "removed_bytes"]
    )


def drop_repeated_passages(docs: DataFrame, passage_words: int = 51) -> DataFrame:
    """Like ``remove_repeated_passages``, but return only the input columns and update ``n_chars`` if present.

    A document is dropped only if deduplication removes all of its words.
    """
    row = col(INPUT_ROW)
    is_modified = col("removed_bytes") > 0
    deduped_df = _deduplicate_passages(docs, passage_words).filter(
        ~is_modified | row["text"].rlike(r"\S")
    )
    if "n_chars" in docs.columns:
        n_chars = when(is_modified, char_length(row["text"])).otherwise(row["n_chars"])
        deduped_df = deduped_df.withColumn(INPUT_ROW, row.withField("n_chars", n_chars))
    return restore_input_columns(deduped_df, [])


def _deduplicate_passages(docs: DataFrame, passage_words: int) -> DataFrame:
    if passage_words <= _BOUNDARY_LOSS_WORDS:
        raise ValueError(f"passages must have more than {_BOUNDARY_LOSS_WORDS} words")
    key_cols = [
        coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("doc_id"),
        F.hash(text_or_empty()).alias("version"),
    ]
    runs_df = _extract_runs(
        repartition_if_few_files(docs.select(*key_cols, text_or_empty().alias("text"))),
        passage_words - _BOUNDARY_LOSS_WORDS,
    )
    # Each task has already flagged its local duplicates, so a digest's window has at most about one document per task.
    is_later = (
        rank().over(Window.partitionBy("digest", "digest_tail").orderBy(*_DOCUMENT_KEY))
        > 1
    )
    spans_df = _merge_spans(
        runs_df.withColumn("is_later", is_later).filter("is_later OR is_known_repeat")
    )
    spans_df, metrics = create_scratch(docs.sparkSession).store_and_measure(
        spans_df, {"size": F.sum(estimate_row_bytes(spans_df.columns))}
    )

    joined_df = docs.select(input_row(), *key_cols).join(
        broadcast_if_small(spans_df, metrics["size"] or 0), _DOCUMENT_KEY, "left"
    )
    text = col(INPUT_ROW)["text"]
    removed_spans = col("removed_spans")
    cleaned_text = when(removed_spans.isNull(), text).otherwise(
        _remove_spans(text, removed_spans)
    )
    output_cols = {
        INPUT_ROW: col(INPUT_ROW).withField("text", cleaned_text),
        "removed_spans": coalesce(removed_spans, array()),
        "removed_bytes": coalesce("removed_bytes", lit(0)),
    }
    return joined_df.withColumns(output_cols)


def gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 16-bit rolling hash ``state = (state << 1) + gear[byte]`` at every byte by window doubling."""
    states = _GEAR_TABLE[np.frombuffer(data, np.uint8)]
    for shift in (1, 2, 4, 8):
        states[shift:] += states[:-shift] << shift
    return states


def find_chunk_boundaries(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each chunk's first word, followed by the total word count. Chunks never span two texts."""
    window_min = (
        gear_hashes(words.data)[words.ends - 1].astype(np.int64) << 32
    ) | np.arange(len(words.ends))
    for shift in (1, 2, 4):
        window_min = np.minimum(window_min[:-shift], window_min[shift:])
    text_indices = words.owners()
    is_within_text = (
        text_indices[: 1 - MAX_CHUNK_WORDS] == text_indices[MAX_CHUNK_WORDS - 1 :]
    )
    is_boundary = np.zeros(len(text_indices) + 1, bool)
    is_boundary[(window_min[is_within_text] & 0xFFFFFFFF) + 1] = True
    is_boundary[words.bounds] = True
    return np.flatnonzero(is_boundary)


def _extract_runs(texts_df: DataFrame, min_run_words: int) -> DataFrame:
    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canonical_runs = np.empty(0, _RUN_DTYPE)
        for batch in batches:
            for row_slice, texts in iter_text_groups(batch["text"]):
                doc_ids, versions = (
                    batch[name][row_slice].to_numpy() for name in _DOCUMENT_KEY
                )
                runs = _build_chunk_runs(
                    TokenizedTexts.of(texts), doc_ids, versions, min_run_words
                )
                canonical_runs = _mark_known_duplicates(runs, canonical_runs)
                yield pa.record_batch({name: runs[name] for name in runs.dtype.names})

    return map_batches(texts_df, _RUN_SCHEMA, chunk_batches)


def _build_chunk_runs(
    words: TokenizedTexts, doc_ids: np.ndarray, versions: np.ndarray, min_run_words: int
) -> np.ndarray:
    """Return the 96-bit digest and location of the shortest run of ``min_run_words`` or more words from each chunk."""
    boundaries = find_chunk_boundaries(words)
    text_indices = words.owners()[boundaries[:-1]]
    start_chunks = np.flatnonzero(
        boundaries[:-1] + min_run_words <= words.bounds[text_indices + 1]
    )
    end_chunks = np.searchsorted(boundaries, boundaries[start_chunks] + min_run_words)
    text_indices = text_indices[start_chunks]
    runs = np.zeros(len(start_chunks), _RUN_DTYPE)
    runs["digest"], runs["digest_tail"] = _hash_runs(
        _hash_chunks(words, boundaries), start_chunks, end_chunks
    )
    runs["doc_id"], runs["version"] = doc_ids[text_indices], versions[text_indices]
    # A run includes the whitespace after its last word.
    next_word_starts = np.append(words.starts, len(words.data))[boundaries[end_chunks]]
    runs["start"] = (
        words.starts[boundaries[start_chunks]] - words.text_starts[text_indices]
    )
    runs["end"] = (
        np.minimum(
            next_word_starts, words.text_starts[text_indices + 1] - PADDING_BYTES
        )
        - words.text_starts[text_indices]
    )
    return runs


def _mark_known_duplicates(runs: np.ndarray, canonical_runs: np.ndarray) -> np.ndarray:
    """Flag, in place, runs that duplicate an earlier document's run in ``runs`` or the task's ``canonical_runs``.

    The digests of flagged runs are salted to avoid partition skew. Returns the canonical run of each duplicate, to be
    passed to the next call, so that a common passage is shuffled under its unsalted digest about once per task.
    """
    all_runs = np.concatenate([runs, canonical_runs])
    codes = pa.array(all_runs["digest"]).dictionary_encode().indices.to_numpy()
    shared_idx = np.flatnonzero(np.bincount(codes)[codes] > 1)
    shared_idx = shared_idx[
        np.lexsort(
            (
                all_runs["version"][shared_idx],
                all_runs["doc_id"][shared_idx],
                codes[shared_idx],
            )
        )
    ]
    canonical_idx = shared_idx[np.searchsorted(codes[shared_idx], codes[shared_idx])]
    is_duplicate = (shared_idx < len(runs)) & (
        all_runs[_DOCUMENT_KEY][shared_idx] != all_runs[_DOCUMENT_KEY][canonical_idx]
    )
    duplicate_idx = shared_idx[is_duplicate]
    doc_ids, versions = (
        runs[name][duplicate_idx].astype(np.uint64) for name in _DOCUMENT_KEY
    )
    runs["digest"][duplicate_idx] += mix64(mix64(doc_ids) + versions).view(np.int64)
    runs["is_known_repeat"][duplicate_idx] = True
    return all_runs[np.unique(canonical_idx[is_duplicate])]


def _hash_chunks(words: TokenizedTexts, boundaries: np.ndarray) -> np.ndarray:
    position_in_chunk = np.arange(boundaries[-1]) - np.repeat(
        boundaries[:-1], np.diff(boundaries)
    )
    salts = mix64(np.arange(1, MAX_CHUNK_WORDS + 1, dtype=np.uint64))
    return np.add.reduceat(
        mix64(words.hashes() ^ salts[position_in_chunk]), boundaries[:-1]
    )


def _hash_runs(
    chunk_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two independent hashes of each run ``chunk_hashes[start:end]``."""
    digests = np.zeros(len(starts), np.uint64)
    digest_tails = np.ones(len(starts), np.uint64)
    active, offset = np.arange(len(starts)), 0
    while len(active):
        next_hashes = chunk_hashes[starts[active] + offset]
        digests[active], digest_tails[active] = mix64(
            digests[active] ^ next_hashes
        ), mix64(digest_tails[active] + next_hashes)
        offset += 1
        active = active[starts[active] + offset < ends[active]]
    return digests, digest_tails


def _merge_spans(runs_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into one row per document, with ``removed_spans`` and ``removed_bytes``."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    is_span_start = coalesce(col("start") > lag("end").over(doc_window), lit(True))
    distinct_df = runs_df.select(*_DOCUMENT_KEY, "start", "end").distinct()
    numbered_df = distinct_df.withColumn("opens", is_span_start).withColumn(
        "span", count_if("opens").over(doc_window)
    )
    spans_df = numbered_df.groupBy(*_DOCUMENT_KEY, "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans_df.groupBy(*_DOCUMENT_KEY).agg(
        sort_array(collect_list(struct("start", "end"))).alias("removed_spans"),
        F.sum(col("end") - col("start")).alias("removed_bytes"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def concat_remaining(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(text_bytes))
        substrings = zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(substrings, "")

    # The single-element array binds the bytes to a lambda variable, so the text is cast once, not once per substring.
    return transform(array(text.cast("binary")), concat_remaining)[0]
