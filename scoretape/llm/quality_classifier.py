"""A fastText-style quality classifier using subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A document's embeddings are
mean-pooled and passed to a softmax layer to predict its label. Both layers are trained by stochastic gradient descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoretape.llm.examples import sample_examples
from scoretape.llm.tables import create_scratch
from scoretape.llm.tasks import map_texts
from scoretape.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    hash_spans,
    iter_text_groups,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from scoretape.operators.partitioning import repartition_if_few_files

_CHAR_NGRAM_SIZES = (2, 3, 4)
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))

# Reserved embedding rows: one for end-of-text (once per text) and one for any immediately repeated word.
_END_ROW, _ECHO_ROW, _FIRST_HASHED_ROW = 0, 1, 2


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is limited to ``max_examples`` documents and ``max_bytes`` of text in total.

    The embedding table has shape ``(rows, dimensions)``. Training runs for ``steps`` single-document steps, capped at
    ``max_epochs`` epochs, with the learning rate decaying linearly from ``learning_rate`` to zero.
    """

    max_examples: int = 5_000
    max_bytes: int = 16 * 2**20
    rows: int = 2**18
    dimensions: int = 8
    steps: int = 20_000
    max_epochs: int = 30
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Model weights: ``embeddings`` has one vector per hashed feature, and ``output`` has one column per label."""

    embeddings: np.ndarray
    output: np.ndarray


@dataclass(frozen=True)
class Features:
    """Embedding row indices for a batch of texts. Subword rows are stored once per distinct word.

    ``subword_rows[i]`` belongs to the vocabulary index ``subword_words[i]``. For each token, ``words`` holds its
    vocabulary index, ``texts`` its text index, and ``pair_rows`` the row of its bigram with the previous token.
    """

    subword_rows: np.ndarray
    subword_words: np.ndarray
    words: np.ndarray
    texts: np.ndarray
    pair_rows: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], num_rows: int) -> Features:
        def hash_to_row(hashes: np.ndarray) -> np.ndarray:
            return (
                (mix64(hashes) >> 32) * (num_rows - _FIRST_HASHED_ROW) >> 32
            ).astype(np.int32) + _FIRST_HASHED_ROW

        tokens = TokenizedTexts.of(texts)
        hashes = tokens.hashes()
        text_ids = tokens.owners()
        encoded = pa.array(hashes).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab_positions = np.empty(len(encoded.dictionary), np.int64)
        vocab_positions[word_ids] = np.arange(len(word_ids))
        ngram_hashes, ngram_word_ids = _hash_char_ngrams(tokens, vocab_positions)
        prev_hashes = np.where(
            np.diff(text_ids, prepend=-1) == 0, np.roll(hashes, 1), 0
        )
        bigram_rows = np.where(
            prev_hashes == hashes,
            _ECHO_ROW,
            hash_to_row(mix64(prev_hashes + 1) + hashes),
        )
        subword_rows = hash_to_row(
            np.concatenate([~hashes[vocab_positions], *ngram_hashes])
        )
        return cls(
            subword_rows,
            np.concatenate([np.arange(len(vocab_positions)), *ngram_word_ids]),
            word_ids,
            text_ids,
            bigram_rows,
        )

    def bag(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct embedding rows of a single text and their relative frequencies."""
        feature_rows = np.concatenate([self.subword_rows, self.pair_rows, [_END_ROW]])
        counts = np.concatenate(
            [
                np.bincount(self.words)[self.subword_words],
                np.ones(len(self.pair_rows) + 1),
            ]
        )
        unique_rows, inverse = np.unique(feature_rows, return_inverse=True)
        return unique_rows.astype(np.int32), (
            np.bincount(inverse, counts) / counts.sum()
        ).astype(np.float32)

    def means(self, values: np.ndarray, num_texts: int) -> np.ndarray:
        """Average ``values``, which has one entry per embedding row, over each text's features."""
        token_sums = (
            np.bincount(self.subword_words, values[self.subword_rows])[self.words]
            + values[self.pair_rows]
        )
        token_feature_counts = np.bincount(self.subword_words)[self.words] + 1
        sums, counts = (
            np.bincount(self.texts, per_token, num_texts)
            for per_token in (token_sums, token_feature_counts)
        )
        return (sums + values[_END_ROW]) / (counts + 1)


def fit_quality(
    docs_df: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on a ``sample_examples`` sample limited by ``config``. With no examples, every text scores 0.5."""
    with create_scratch(docs_df.sparkSession) as scratch:
        sample_df = sample_examples(
            docs_df, labels_df, config.max_examples, config.max_bytes, scratch
        )
        examples = sample_df.toArrow().sort_by(
            [("priority", "ascending"), ("text", "ascending")]
        )
    feature_bags = [
        Features.of([text], config.rows).bag()
        for _, group in iter_text_groups(examples["text"])
        for text in group
    ]
    return _run_gradient_descent(feature_bags, examples["label"].to_pylist(), config)


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or overwrite the ``score`` column with the predicted probability of label 1.

    The score depends only on the text, which is never truncated, so duplicate rows get the same score. A null or
    empty text has only the end-of-text feature.
    """
    # Mean pooling and the output layer are both linear, so tasks need only each embedding's logit difference.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])

    def score_batch(texts: pa.Array) -> pa.Array:
        log_odds = [
            Features.of(group, len(margins)).means(margins, len(group))
            for _, group in iter_text_groups(texts)
        ]
        return pa.array((1 + np.tanh(np.concatenate([[], *log_odds]) / 2)) / 2)

    return repartition_if_few_files(docs_df).withColumn(
        "score", map_texts(docs_df.sparkSession, "double", score_batch)
    )


def _hash_char_ngrams(
    tokens: TokenizedTexts, positions: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return character n-gram hashes and word indices, per n-gram size, for the space-padded words at ``positions``."""
    padded_sizes = tokens.ends[positions] - tokens.starts[positions] + 2
    padded_bytes = np.frombuffer(tokens.data, np.uint8)[
        concat_ranges(tokens.starts[positions] - 1, padded_sizes)
    ]
    char_byte_offsets = np.append(
        np.flatnonzero(padded_bytes & 0xC0 != 0x80), len(padded_bytes)
    )
    word_char_offsets = np.searchsorted(
        char_byte_offsets, lengths_to_offsets(padded_sizes)
    )
    data = padded_bytes.tobytes().translate(_WHITESPACE_TO_SPACE) + bytes(8)
    hashes, word_ids = [], []
    for ngram_size in _CHAR_NGRAM_SIZES:
        counts = np.maximum(np.diff(word_char_offsets) - ngram_size + 1, 0)
        char_starts = concat_ranges(word_char_offsets[:-1], counts)
        byte_starts = char_byte_offsets[char_starts]
        hashes.append(
            hash_spans(
                data,
                byte_starts,
                char_byte_offsets[char_starts + ngram_size] - byte_starts,
            )
        )
        word_ids.append(np.repeat(np.arange(len(positions)), counts))
    return hashes, word_ids


def _run_gradient_descent(
    feature_bags: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    config: TrainingConfig,
) -> QualityModel:
    """Train with SGD. Embeddings are zero-initialized so that features unseen in training have zero weight."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((config.rows, config.dimensions), np.float32)
    output_weights = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    example_order = np.concatenate(
        [rng.permutation(len(feature_bags)) for _ in range(config.max_epochs)]
    )[: config.steps]
    for step, example_idx in enumerate(example_order):
        rows, frequencies = feature_bags[example_idx]
        vectors = embeddings.take(rows, axis=0)
        doc_vector = frequencies @ vectors
        logits = doc_vector @ output_weights
        logit_grad = np.exp(logits - np.logaddexp(*logits))
        logit_grad[labels[example_idx]] -= 1
        logit_grad *= config.learning_rate * (1 - step / len(example_order))
        embeddings[rows] = vectors - np.outer(frequencies, output_weights @ logit_grad)
        output_weights -= np.outer(doc_vector, logit_grad) / max(
            1.0, doc_vector @ doc_vector
        )
    return QualityModel(embeddings, output_weights)
