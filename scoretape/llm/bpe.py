"""Distributed byte-level BPE tokenization using a lookup table of distinct words.

Spark splits the texts into words. Each block of documents is dictionary-encoded and stored once, as a dictionary of
distinct words plus an index (slot) into that dictionary for every word position. Only the dictionaries are shuffled:
their words are hash-partitioned into a corpus-wide lookup table, where each distinct word is tokenized once. The
token IDs are joined back to the bucketed blocks without shuffling the blocks, and the slots restore document order.
Each word is shuffled once per block, regardless of its frequency. Decoding joins each token ID to its byte sequence
(piece).
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from tokenizers import Tokenizer

from scoretape.functions.names import quoted
from scoretape.llm.packing import (
    pack_lists,
    pack_numbers,
    pack_strings,
    unpack_lists,
    unpack_numbers,
    unpack_strings,
)
from scoretape.llm.tables import (
    INPUT_ROW,
    create_scratch,
    text_or_empty,
    restore_input_columns,
)
from scoretape.llm.tasks import map_batches, release_memory
from scoretape.llm.words import hash_spans, mix64, lengths_to_offsets
from scoretape.operators.partitioning import repartition_if_few_files
from scoretape.session import get_shuffle_partitions

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Each word includes its leading whitespace. No byte-level token extends from non-whitespace into whitespace.
_WORD_PATTERN = r"(?U)\s*+\S++|\s++"

_BLOCK_SCHEMA = "block long, doc_ids array<long>, lengths binary, slots binary, words binary, n_distinct long"
# If words average more bytes than this, as in scripts without spaces, blocks are limited by bytes, not word count.
_BYTES_PER_WORD = 12
_WORDS_PER_PARTITION = 2_000_000
_WORD_BATCH_SIZE = 2**17
_ENCODE_BATCH_SIZE = 2**12
_MAX_BUCKETS = 100_000
# Transferring a row to Python costs far more than a join lookup, so the decoder joins several token IDs per row.
_IDS_PER_ROW = 8
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": _TIMESTAMP_FORMAT,
    "timestampFormat": f"{_TIMESTAMP_FORMAT}XXXXX",
}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer definition in the JSON format of the ``tokenizers`` library."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer definition from a local file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        has_cross_word_tokens = any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config["added_tokens"]
        )
        if (
            config["normalizer"]
            or not uses_byte_level_regex
            or pre_tokenizer["add_prefix_space"]
            or has_cross_word_tokens
        ):
            raise ValueError(
                "only byte-level tokenizers that treat each word by itself can use a table of words"
            )
        return cls(definition)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def pieces(self) -> pa.Table:
        """Return a lookup table that maps each token ``id`` to its bytes (``piece``)."""
        # Byte-level BPE maps printable Latin-1 bytes to themselves and all others to code points starting at 256.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        non_printable = [byte for byte in range(256) if byte not in printable]
        byte_decoder = dict(enumerate(non_printable, 256))
        config = json.loads(self.definition)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        model_tokens = {
            token_id: token
            for token, token_id in config["model"]["vocab"].items()
            if token_id not in added_tokens
        }
        pieces = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token_id, token in model_tokens.items()
        } | added_tokens
        return pa.table(
            {
                "id": pa.array(pieces.keys(), pa.int32()),
                "piece": pa.array(pieces.values(), pa.binary()),
            }
        )


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_bytes: bool = False,
    block_words: int = 5_000_000,
) -> DataFrame:
    """Tokenize each row of ``docs``, returning ``doc_id`` and ``ids``.

    The result matches running the tokenizer on the full text without adding special tokens.
    ``with_bytes`` adds ``id_bytes``, the token IDs as little-endian uint32 values, the format used in token files.
    Null or empty text yields no tokens. Rows with a null or duplicate ``doc_id`` are kept. Other columns are ignored.
    """
    spark = docs.sparkSession
    texts_df = repartition_if_few_files(
        docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    words = regexp_extract_all("text", lit(_WORD_PATTERN), 0).alias("words")
    words_df = texts_df.select(
        monotonically_increasing_id().alias("row"), "doc_id", words
    )
    blocks_df = map_batches(words_df, _BLOCK_SCHEMA, _to_blocks, block_words)
    blocks_df = create_scratch(spark).store_bucketed(
        blocks_df, "block", min(get_shuffle_partitions(spark), _MAX_BUCKETS)
    )
    n_blocks, n_dictionary_words = blocks_df.agg(
        count("*"), F.sum("n_distinct")
    ).first()
    parts = max(
        1,
        min(n_blocks, get_shuffle_partitions(spark)),
        math.ceil((n_dictionary_words or 0) / _WORDS_PER_PARTITION),
    )

    requests_df = map_batches(
        blocks_df.select("block", "words"),
        "block long, part int, words binary",
        _partition_words,
        parts,
    )
    partitioned_df = requests_df.repartitionById(parts, "part")
    results_df = map_batches(
        partitioned_df, "block long, part int, ids binary", _look_up_words, vocabulary
    )
    block_results_df = results_df.groupBy("block").agg(
        sort_array(collect_list(struct("part", "ids"))).alias("answers")
    )
    output_schema = "doc_id long, ids array<int>" + (
        ", id_bytes binary" if with_bytes else ""
    )
    return map_batches(
        blocks_df.join(block_results_df.hint("merge"), "block", "left"),
        output_schema,
        _assemble_token_ids,
        parts,
        with_bytes,
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into ``text``, dropping ``ids`` and replacing any existing ``text`` column.

    Special tokens are kept as text, null and unknown token IDs are skipped, and invalid UTF-8 becomes U+FFFD.
    A null or empty array yields an empty string. Other columns round-trip through JSON, so maps need string keys.
    """
    pieces_df = broadcast(encoded_df.sparkSession.createDataFrame(vocabulary.pieces()))
    passthrough_schema = encoded_df.drop("ids", "text").schema
    # Only a document's first row carries the other columns. As one JSON string, they add little to the other rows.
    passthrough_json = to_json(
        struct(*map(quoted, passthrough_schema.names)), _LOSSLESS_JSON_OPTIONS
    ).alias("opening")
    id_columns = [f"id_{index}" for index in range(_IDS_PER_ROW)]

    def build_id_group(start: Column) -> Column:
        return struct(
            *(
                get("ids", start + offset).alias(id_column)
                for offset, id_column in enumerate(id_columns)
            )
        )

    group_starts = sequence(
        lit(0), greatest(array_size("ids") - 1, lit(0)), lit(_IDS_PER_ROW)
    )
    grouped_df = encoded_df.select(
        passthrough_json, transform(group_starts, build_id_group).alias("groups")
    )
    exploded_df = grouped_df.select(
        "opening", posexplode("groups").alias("position", "group")
    )
    exploded_df = exploded_df.select(
        when(col("position") == 0, col("opening")).alias("opening"),
        "position",
        "group.*",
    )
    # A broadcast join preserves the row order of the streamed side, so no shuffle or sort is needed.
    for id_column in id_columns:
        exploded_df = exploded_df.join(
            pieces_df.toDF(id_column, f"piece_{id_column}"), id_column, "left"
        )
    piece = concat(
        *(coalesce(f"piece_{id_column}", lit(b"")) for id_column in id_columns)
    )
    doc_pieces_df = exploded_df.select("opening", "position", piece.alias("piece"))
    texts_df = map_batches(doc_pieces_df, "opening string, text string", _concat_pieces)
    return restore_input_columns(
        texts_df.withColumn(
            INPUT_ROW, from_json("opening", passthrough_schema, _LOSSLESS_JSON_OPTIONS)
        ),
        ["text"],
    )


def _to_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    """Group batches into blocks of about ``block_words`` words, without retaining references to their text buffers."""
    batches = iter(batches)
    for first_batch in batches:
        doc_ids = []
        lengths = []
        encoded_chunks = []
        block_size = 0
        for batch in chain([first_batch], batches):
            doc_ids += batch["doc_id"].to_pylist()
            lengths.append(batch["words"].value_lengths())
            encoded_chunks.append(batch["words"].flatten().dictionary_encode())
            block_size += len(batch) + max(
                len(encoded_chunks[-1]), batch.nbytes // _BYTES_PER_WORD
            )
            if block_size >= block_words:
                break
        doc_columns = {
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "lengths": [pack_numbers(np.hstack(lengths))],
        }
        yield pa.record_batch(
            {"block": first_batch["row"][:1]}
            | doc_columns
            | _pack_block(encoded_chunks)
        )


def _pack_block(encoded_chunks: list[pa.DictionaryArray]) -> dict[str, list]:
    """Serialize a block's dictionary and slots, sorting words by descending frequency to keep slot values small."""
    unified = pa.chunked_array(encoded_chunks).unify_dictionaries()
    indices = pa.chunked_array([chunk.indices for chunk in unified.chunks])
    frequencies = pc.value_counts(indices).sort("descending", by="counts")
    frequency_order = frequencies.field("values").to_numpy()
    slots = pa.array(np.argsort(frequency_order), pa.uint32()).take(indices).to_numpy()
    words = unified.chunk(0).dictionary.take(frequency_order)
    return {
        "slots": [pack_numbers(slots)],
        "words": [pack_strings(words)],
        "n_distinct": [len(words)],
    }


def _assign_word_partitions(words: pa.Array, parts: int) -> np.ndarray:
    """Return the hash partition ID of each word. ``words`` must be freshly unpacked, not sliced."""
    data = b"".join([words.buffers()[2], bytes(8)])
    lengths = pc.binary_length(words).to_numpy()
    starts = lengths_to_offsets(lengths)[:-1]
    partition_ids = np.empty(len(words), np.int32)
    for batch_start in range(0, len(words), _WORD_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _WORD_BATCH_SIZE)
        partition_ids[batch_slice] = (
            mix64(hash_spans(data, starts[batch_slice], lengths[batch_slice])) % parts
        )
    return partition_ids


def _partition_words(
    batches: Iterator[pa.RecordBatch], parts: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's dictionary, yielding one row of packed words per block and partition."""
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        words = unpack_strings(block["words"].as_py())
        partition_ids = _assign_word_partitions(words, parts)
        partitions, counts = np.unique(partition_ids, return_counts=True)
        words = words.take(np.argsort(partition_ids, kind="stable"))
        packed_words = pa.array(
            [
                pack_strings(words[start:end])
                for start, end in pairwise(lengths_to_offsets(counts))
            ],
            pa.binary(),
        )
        yield pa.record_batch(
            {
                "block": pa.repeat(block["block"], len(partitions)),
                "part": partitions,
                "words": packed_words,
            }
        )


def _look_up_words(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Look up the token IDs for one partition's words, tokenizing and caching each word on first use."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = vocabulary.tokenizer()
    cached_words = pa.array([], pa.large_string())
    cached_ids = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        requests = [
            unpack_strings(packed_words) for packed_words in batch["words"].to_pylist()
        ]
        requested_words = pa.concat_arrays(requests)
        new_words = requested_words.filter(
            pc.invert(pc.is_in(requested_words, cached_words))
        ).unique()
        cached_words = pa.concat_arrays([cached_words, new_words])
        cached_ids = pa.concat_arrays(
            [cached_ids, *_encode_words(new_words, tokenizer)]
        )
        ids = cached_ids.take(pc.index_in(requested_words, cached_words))
        results = [
            pack_lists(ids[start:end])
            for start, end in pairwise(
                lengths_to_offsets([len(request) for request in requests])
            )
        ]
        yield batch.drop_columns("words").append_column(
            "ids", pa.array(results, pa.binary())
        )


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> Iterator[pa.Array]:
    for start in range(0, len(words), _ENCODE_BATCH_SIZE):
        word_batch = (
            words[start : start + _ENCODE_BATCH_SIZE]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encodings = tokenizer.encode_batch_fast(word_batch, add_special_tokens=False)
        yield pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _map_slots_to_results(block: pa.StructScalar, parts: int) -> np.ndarray:
    """Map each dictionary slot to its index in the lookup results, which are ordered by partition."""
    partition_order = np.argsort(
        _assign_word_partitions(unpack_strings(block["words"].as_py()), parts),
        kind="stable",
    )
    return np.argsort(partition_order).astype(np.int32)


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], parts: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        yield from _assemble_block_token_ids(block, parts, with_bytes)
        release_memory()


def _assemble_block_token_ids(
    block: pa.StructScalar, parts: int, with_bytes: bool
) -> Iterator[pa.RecordBatch]:
    """Build each document's token IDs from the block's slots and lookup results, in batches of documents."""
    slot_to_result = _map_slots_to_results(block, parts)
    release_memory()
    results = (
        unpack_lists(result["ids"].as_py()) for result in block["answers"].values or []
    )
    results = pa.chunked_array(results, pa.list_(pa.int32())).combine_chunks()
    release_memory()
    slots = unpack_numbers(block["slots"].as_buffer())
    doc_offsets = lengths_to_offsets(unpack_numbers(block["lengths"].as_py()))
    batch_starts = np.flatnonzero(
        np.diff(doc_offsets[:-1] // _WORD_BATCH_SIZE, prepend=-1)
    )
    for start, end in pairwise([*batch_starts, len(doc_offsets) - 1]):
        word_tokens = results.take(
            slot_to_result[slots[doc_offsets[start] : doc_offsets[end]]]
        )
        token_offsets = word_tokens.offsets.to_numpy()[
            doc_offsets[start : end + 1] - doc_offsets[start]
        ]
        ids = pa.ListArray.from_arrays(token_offsets, word_tokens.values)
        columns = {"doc_id": block["doc_ids"].values[start:end], "ids": ids}
        if with_bytes:
            buffers = [
                None,
                pa.py_buffer(token_offsets * 4),
                pa.py_buffer(word_tokens.values.to_numpy().astype("<u4")),
            ]
            columns["id_bytes"] = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
        yield pa.record_batch(columns)


def _require_ordered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass batches through, raising an error if a document's rows are out of order.

    Spark does not guarantee row order after a join, so a plan that reorders rows must fail rather than corrupt text.
    """
    last_position = -1
    for batch in batches:
        positions = np.append(last_position, batch["position"])
        if np.any((positions[1:] > 0) & (np.diff(positions) != 1)):
            raise RuntimeError(
                "the pieces of a document arrived out of order; decoding needs broadcast joins"
            )
        last_position = positions[-1]
        yield batch


def _concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each document's pieces across batch boundaries. A non-null ``opening`` starts a new document."""
    passthrough_chunks, texts, buffered_tokens = [], [], 0

    def build_output_batch() -> pa.RecordBatch:
        decoded = pa.array(
            [text.decode(errors="replace") for text in texts], pa.string()
        )
        return pa.record_batch(
            {"opening": pa.concat_arrays(passthrough_chunks), "text": decoded}
        )

    for batch in _require_ordered(batches):
        doc_starts = pc.indices_nonzero(batch["opening"].is_valid()).to_numpy()
        pieces_by_doc = pa.ListArray.from_arrays(
            [0, *doc_starts.tolist(), len(batch)], batch["piece"]
        )
        continuation, *new_texts = pc.binary_join(
            pieces_by_doc, pa.scalar(b"", batch["piece"].type)
        ).to_pylist()
        if texts:
            texts[-1] += continuation
        if new_texts and buffered_tokens >= _WORD_BATCH_SIZE:
            yield build_output_batch()
            passthrough_chunks, texts, buffered_tokens = [], [], 0
        passthrough_chunks.append(batch["opening"].take(doc_starts))
        texts += map(bytearray, new_texts)
        buffered_tokens += len(batch) * _IDS_PER_ROW
    if texts:
        yield build_output_batch()
