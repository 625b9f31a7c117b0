"""Toxic passage detection using maximal-scoring segments of token log-odds.

Tokens are scored by log-odds under Dirichlet priors (Monroe, Colaresi and Quinn, 2008). A single linear scan finds
all maximal segments (Ruzzo and Tompa, 1999). In clean text, segment scores follow an extreme-value distribution
(Karlin and Altschul, 1990), which gives each segment's surprisal for the length of its document. A document's
evidence is the sum of its segments' surprisals, and logistic regression maps that evidence to a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from scoretape.functions.numbers import total
from scoretape.llm.examples import sample_examples
from scoretape.llm.tables import (
    INPUT_ROW,
    input_row,
    create_scratch,
    restore_input_columns,
)
from scoretape.llm.tasks import map_batches, map_texts
from scoretape.llm.words import (
    TokenizedTexts,
    read_prefix_bytes,
    iter_text_groups,
    mix64,
    lengths_to_offsets,
)
from scoretape.operators.partitioning import repartition_if_few_files
from scoretape.session import ScratchSpace

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# UTF-8 encodings of Latin-1 symbols (e.g. the no-break space) and general punctuation (e.g. curly quotes, dashes).
_MULTIBYTE_SEPARATORS = {
    re.compile(rb"\xc2[\x80-\xbf]"): b"  ",
    re.compile(rb"\xe2[\x80\x81][\x80-\xbf]"): b"   ",
}

# A token is scored as a whole word if that word is in the lexicon, falling back to its first six or four bytes.
_STEM_BYTES = {"long_stem": 6, "short_stem": 4}
_LEVELS = ("word", *_STEM_BYTES)

# A term enters the lexicon if its absolute log-odds reach this threshold, it passes the G-test at p = 0.0001, and it
# satisfies the Bayesian information criterion, which is the stricter test in large samples.
_MIN_LOG_ODDS = 1.5
_MIN_G_STATISTIC = 15.1
_MIN_DRIFT = 0.005

# Significance is tested on capped per-document counts ("witnesses") instead of raw term frequency. Each text counts
# once for a word, and once per distinct word for a stem, up to this limit.
_WITNESSES_PER_STEM = 3

# Log-odds of independent tokens have a decay of 1, and dependence only lowers it. This is the weight of that prior,
# in segments.
_DECAY_PRIOR = 10

_CLASS_NAMES = ("toxic", "clean")
_COUNT_COLUMNS = (
    *_CLASS_NAMES,
    *(
        f"{class_name}_{level}_witnesses"
        for level in _LEVELS
        for class_name in _CLASS_NAMES
    ),
)
_PASSAGE_SCHEMA = "struct<start: long, end: long, log_odds: double, p_value: double>"

Segment = tuple[int, int, float]


@dataclass(frozen=True)
class Lexicon:
    """Log-odds lookup tables for words, long stems and short stems, with a ``default`` for all other tokens."""

    tables: tuple[dict[int, float], ...] = ()
    default: float = -_MIN_DRIFT

    def segments(self, tokens: TokenizedTexts) -> list[list[Segment]]:
        """Return the maximal-scoring segments of each text."""
        scores = np.full(len(tokens.starts), self.default)
        for table, keys in reversed(
            list(zip(self.tables, _compute_token_keys(tokens)))
        ):
            indices = (
                pc.index_in(keys, pa.array(list(table), pa.int64()))
                .fill_null(-1)
                .to_numpy()
            )
            scores[indices >= 0] = np.fromiter(table.values(), float)[
                indices[indices >= 0]
            ]
        return [
            find_maximal_segments(scores[start:end])
            for start, end in zip(tokens.bounds, tokens.bounds[1:])
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with the calibration parameters that convert segment scores to p-values and probabilities.

    Clean text of ``n`` tokens has on average ``rate * n * exp(-decay * s)`` segments that score ``s`` or more. A
    segment is significant if the probability of an equal or higher score in clean text of the same length is at most
    ``significance``. The default model is untrained and scores every text 0.
    """

    lexicon: Lexicon = field(default_factory=Lexicon)
    rate: float = 1.0
    decay: float = 1.0
    significance: float = 0.05
    intercept: float = -math.inf
    slope: float = 0.0

    def surprise(self, log_odds: float, n_tokens: int) -> float:
        """Return a segment's surprisal, the negative log of its Gumbel p-value."""
        log_expected = math.log(self.rate * n_tokens) - self.decay * log_odds
        return (
            -log_expected
            if log_expected < -30
            else -math.log(-math.expm1(-math.exp(log_expected)))
        )

    def probability(self, evidence: float) -> float:
        return (
            1 + math.tanh((self.intercept + self.slope * math.log1p(evidence)) / 2)
        ) / 2

    def judge(self, texts: list[bytes]) -> Iterator[dict]:
        """Yield the ``score`` and significant ``passages`` of each text."""
        tokens = _tokenize(texts)
        min_surprisal = -math.log(self.significance)
        for index, (segments, n_tokens) in enumerate(
            zip(self.lexicon.segments(tokens), tokens.counts().tolist())
        ):
            surprisals = [
                self.surprise(log_odds, n_tokens) for _, _, log_odds in segments
            ]
            passages = []
            if any(surprisal >= min_surprisal for surprisal in surprisals):
                token_slice = slice(tokens.bounds[index], tokens.bounds[index + 1])
                char_offsets = lengths_to_offsets(
                    np.frombuffer(texts[index], np.uint8) & 0xC0 != 0x80
                )
                starts, ends = (
                    char_offsets[offsets[token_slice] - tokens.text_starts[index]]
                    for offsets in (tokens.starts, tokens.ends)
                )
                passages = [
                    {
                        "start": starts[start],
                        "end": ends[end - 1],
                        "log_odds": log_odds,
                        "p_value": math.exp(-surprisal),
                    }
                    for (start, end, log_odds), surprisal in zip(segments, surprisals)
                    if surprisal >= min_surprisal
                ]
            yield {"score": self.probability(sum(surprisals)), "passages": passages}


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_bytes: int = 2**29,
    prior_tokens: float = 4.0,
) -> ToxicityModel:
    """Fit a toxicity model on examples drawn by ``sample_examples``. Label 1 is toxic.

    ``max_examples`` and ``max_bytes`` limit the sample, and therefore the lexicon size. The Dirichlet priors add
    ``prior_tokens`` pseudo-counts to every term, split between toxic and clean text in proportion to their sizes.
    If either class has no tokens, the model scores every text 0.
    """
    with create_scratch(docs.sparkSession) as scratch:
        examples_df = repartition_if_few_files(
            sample_examples(docs, labels, max_examples, max_bytes, scratch).drop(
                "priority"
            )
        )
        lexicons = _fit_lexicons(examples_df, prior_tokens, scratch)
        return _calibrate(examples_df, *lexicons) if lexicons else ToxicityModel()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return all rows with a ``score`` from 0 to 1 and their significant ``passages`` (code point offsets).

    The score depends only on ``text``, which is scanned in full. Null and empty texts have no passages and score the
    same as clean text. Duplicate rows get the same score. The added columns overwrite input columns with the same
    names.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        passage_type = pa.struct(
            {
                "start": pa.int64(),
                "end": pa.int64(),
                "log_odds": pa.float64(),
                "p_value": pa.float64(),
            }
        )
        predictions = [
            prediction
            for _, text_group in iter_text_groups(texts)
            for prediction in model.judge(text_group)
        ]
        return pa.array(
            predictions,
            pa.struct({"score": pa.float64(), "passages": pa.list_(passage_type)}),
        )

    prediction_col = map_texts(
        docs.sparkSession,
        f"score double, passages array<{_PASSAGE_SCHEMA}>",
        score_batch,
    )
    scored_df = repartition_if_few_files(docs).select(
        input_row(), prediction_col.alias("verdict")
    )
    return restore_input_columns(
        scored_df.select(INPUT_ROW, inline(array("verdict"))), ["score", "passages"]
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    scored_df = score_toxicity(
        docs.select(struct("*").alias("document"), "text"), model
    )
    return scored_df.filter(col("score") < threshold).select("document.*")


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the start token, exclusive end token and total score of every maximal-scoring segment, in linear time."""
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each candidate segment stores the prefix sums at its ends, and a link to the nearest preceding candidate that
    # starts at a lower prefix sum.
    starts = []
    ends = []
    lows = []
    highs = []
    prev_lower = []
    for token_idx, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        start, prev = token_idx, len(starts) - 1
        while True:
            while prev >= 0 and lows[prev] >= low:
                prev = prev_lower[prev]
            if prev < 0 or highs[prev] >= high:
                break
            start, low, merge_idx, prev = (
                starts[prev],
                lows[prev],
                prev,
                prev_lower[prev],
            )
            for stack in (starts, ends, lows, highs, prev_lower):
                del stack[merge_idx:]
        for stack, value in zip(
            (starts, ends, lows, highs, prev_lower),
            (start, token_idx + 1, low, high, prev),
        ):
            stack.append(value)
    return [
        (start, end, high - low)
        for start, end, low, high in zip(starts, ends, lows, highs)
    ]


def _tokenize(texts: list[bytes]) -> TokenizedTexts:
    """Split texts into runs of letters and digits, lowercasing ASCII and preserving the original byte offsets."""
    for pattern, spaces in _MULTIBYTE_SEPARATORS.items():
        texts = [pattern.sub(spaces, text) for text in texts]
    return TokenizedTexts.of([text.lower() for text in texts], _SEPARATORS)


def _compute_token_keys(tokens: TokenizedTexts) -> list[np.ndarray]:
    """Return each token's lookup key at every level: word, long stem and short stem."""
    lengths = tokens.ends - tokens.starts
    stems = (
        read_prefix_bytes(tokens.data, tokens.starts, np.minimum(lengths, size))
        for size in _STEM_BYTES.values()
    )
    return [keys.view(np.int64) for keys in (tokens.hashes(), *stems)]


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return integer codes for the keys in order of first occurrence, and a mask of those first occurrences."""
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return codes, np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _witnesses(
    keys: np.ndarray, text_indices: np.ndarray, candidates: np.ndarray, limit: int
) -> np.ndarray:
    """Return the first ``limit`` token indices in ``candidates`` for each key in each text."""
    selected = []
    for _ in range(limit):
        is_first = _factorize(
            mix64(keys[candidates].view(np.uint64))
            + text_indices[candidates].view(np.uint64)
        )[1]
        selected.append(candidates[is_first])
        candidates = candidates[~is_first]
    return np.concatenate(selected)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word in a group of texts, yield its term frequency and its witness count at each level, by class."""
    for batch in batches:
        for row_slice, texts in iter_text_groups(batch["text"]):
            tokens = _tokenize(texts)
            keys_by_level, text_indices, token_indices = (
                _compute_token_keys(tokens),
                tokens.owners(),
                np.arange(len(tokens.starts)),
            )
            word_codes, is_new_word = _factorize(keys_by_level[0])
            labels = batch["label"][row_slice].to_numpy()[text_indices]
            word_witnesses = _witnesses(
                keys_by_level[0], text_indices, token_indices, 1
            )
            stem_witnesses = (
                _witnesses(stems, text_indices, word_witnesses, _WITNESSES_PER_STEM)
                for stems in keys_by_level[1:]
            )
            counts = [
                np.bincount(
                    word_codes[indices[labels[indices] == label]],
                    minlength=is_new_word.sum(),
                )
                for indices in (token_indices, word_witnesses, *stem_witnesses)
                for label in (1, 0)
            ]
            yield pa.record_batch(
                [*(keys[is_new_word] for keys in keys_by_level), *counts],
                [*_LEVELS, *_COUNT_COLUMNS],
            )


def _fit_lexicons(
    examples_df: DataFrame, prior_tokens: float, scratch: ScratchSpace
) -> list[Lexicon]:
    """Fit the full lexicon and a leave-one-out variant for clean examples, with each clean count reduced by one."""
    sum_exprs = {name: F.sum(name).alias(name) for name in _COUNT_COLUMNS}
    counts_df = map_batches(
        examples_df,
        ", ".join(f"{name} long" for name in (*_LEVELS, *_COUNT_COLUMNS)),
        _count_words,
    )
    terms_df, totals = scratch.store_and_measure(
        counts_df.groupBy(*_LEVELS).agg(*sum_exprs.values()), sum_exprs
    )
    if not (totals["toxic"] and totals["clean"]):
        return []
    n_tokens = totals["toxic"] + totals["clean"]
    prior = prior_tokens / n_tokens

    def smoothed_odds(toxic_count, clean_count):
        return (toxic_count / totals["toxic"] + prior) / (
            clean_count / totals["clean"] + prior
        )

    def score_term(level: str, n_held_out: int) -> Column:
        """Return the term's log-odds, or null if it misses the log-odds or significance threshold."""
        counts = {
            name: greatest(col(name) - n_held_out * name.startswith("clean"), lit(0))
            for name in _COUNT_COLUMNS
        }
        log_odds = log(smoothed_odds(counts["toxic"], counts["clean"]))
        witness_cols = [
            f"{class_name}_{level}_witnesses" for class_name in _CLASS_NAMES
        ]
        g_stat = _g_statistic(
            [counts[name] for name in witness_cols],
            [totals[name] for name in witness_cols],
        )
        is_significant = g_stat >= max(_MIN_G_STATISTIC, math.log(n_tokens))
        return when((F.abs(log_odds) >= _MIN_LOG_ODDS) & is_significant, log_odds)

    terms_by_level = []
    for depth, level in enumerate(_LEVELS):
        if depth:
            terms_df = terms_df.groupBy(*_LEVELS[depth:]).agg(*sum_exprs.values())
        scores = array(score_term(level, 0), score_term(level, 1))
        scored_df = terms_df.select(
            col(level).alias("key"), scores.alias("scores"), *_CLASS_NAMES
        )
        terms_by_level.append(
            scored_df.filter(array_max("scores").isNotNull()).collect()
        )
        terms_df = terms_df.filter(score_term(level, 0).isNull())
    scored_terms = [
        term for terms in terms_by_level for term in terms if term.scores[0]
    ]
    default_score = math.log(
        smoothed_odds(
            *(
                totals[class_name] - sum(term[class_name] for term in scored_terms)
                for class_name in _CLASS_NAMES
            )
        )
    )

    def build_lexicon(n_held_out: int) -> Lexicon:
        tables = (
            {
                term.key: term.scores[n_held_out]
                for term in terms
                if term.scores[n_held_out]
            }
            for terms in terms_by_level
        )
        return Lexicon(tuple(tables), min(default_score, -_MIN_DRIFT))

    return [build_lexicon(0), build_lexicon(1)]


def _g_statistic(counts: list[Column], totals: list[int]) -> Column:
    """Return the G-test statistic for the null hypothesis that a term's counts are proportional to the totals."""
    pooled_rate = total(counts) / sum(totals)
    ratios = (
        try_divide(count, pooled_rate * class_total)
        for count, class_total in zip(counts, totals)
    )
    return 2 * total(
        coalesce(count * log(ratio), lit(0.0)) for count, ratio in zip(counts, ratios)
    )


def _calibrate(
    examples_df: DataFrame, lexicon: Lexicon, leave_one_out_lexicon: Lexicon
) -> ToxicityModel:
    """Fit the tail distribution of segment scores on the clean examples, then the logistic regression on all examples.

    Clean examples are scored with the leave-one-out lexicon to avoid in-sample bias: their own words have kept terms
    out of the lexicon, whereas unseen clean text has no such advantage.
    """

    def score_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, class_lexicon in enumerate((leave_one_out_lexicon, lexicon)):
                for _, texts in iter_text_groups(
                    batch["text"].filter(pc.equal(batch["label"], label))
                ):
                    tokens = _tokenize(texts)
                    segment_scores = [
                        [log_odds for _, _, log_odds in segments]
                        for segments in class_lexicon.segments(tokens)
                    ]
                    columns = {
                        "label": np.full(len(texts), label, np.int32),
                        "n_tokens": tokens.counts(),
                    }
                    yield pa.record_batch(
                        columns
                        | {"peaks": pa.array(segment_scores, pa.list_(pa.float64()))}
                    )

    scored_examples = sorted(
        map_batches(
            examples_df, "label int, n_tokens long, peaks array<double>", score_segments
        ).collect()
    )
    clean_examples = [example for example in scored_examples if example.label == 0]
    excesses = [
        score - _MIN_LOG_ODDS for example in clean_examples for score in example.peaks
    ]
    decay = min(1.0, (len(excesses) + _DECAY_PRIOR) / (sum(excesses) + _DECAY_PRIOR))
    # Add-one smoothing keeps the rate above zero.
    rate = (
        (len(excesses) + 1)
        * math.exp(decay * _MIN_LOG_ODDS)
        / sum(example.n_tokens for example in clean_examples)
    )
    model = ToxicityModel(lexicon, rate, decay)
    evidence = [
        sum(model.surprise(score, n_tokens) for score in segment_scores)
        for _, n_tokens, segment_scores in scored_examples
    ]
    intercept, slope = _fit_logistic(
        np.log1p(evidence), np.array([example.label for example in scored_examples])
    )
    return replace(model, intercept=intercept, slope=slope)


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> list[float]:
    """Fit the intercept and slope by Newton's method. The L2 penalty keeps them finite under perfect separation."""
    design_matrix = np.column_stack([np.ones(len(values)), values])
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = (1 + np.tanh(design_matrix @ weights / 2)) / 2
        hessian = (
            design_matrix.T * probabilities * (1 - probabilities)
        ) @ design_matrix + l2_penalty * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (labels - probabilities) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return weights.tolist()
