"""Heuristic quality rules, applied as a cascade that skips further metrics once a rule has rejected a document.

All rules are row-level Spark SQL expressions: no Python on the executors, and no shuffle.
"""

from __future__ import annotations

import re
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from scoretape.llm.tables import (
    INPUT_ROW,
    input_row,
    text_or_empty,
    restore_input_columns,
)
from scoretape.operators.partitioning import repartition_if_few_files
from scoretape.session import cached

# Each metric is a SQL expression over ``text`` and the metrics defined before it.
METRICS = {
    "words": r"array_remove(split(text, r'[\x20\x09-\x0D]'), '')",
    "n_words": "bigint(size(words))",
    "word_chars": "bigint(char_length(array_join(words, '')))",
    "n_symbols": "bigint(regexp_count(text, '[#*$%&|<>]'))",
    "n_capitals": r"bigint(regexp_count(text, r'\p{Lu}'))",
    "text_lines": r"filter(split(text, '\n'), line -> line RLIKE r'[^\x20\x09-\x0D]')",
    "n_lines": "bigint(size(text_lines))",
    "n_dup_lines": "n_lines - size(array_distinct(text_lines))",
    # Word trigrams with their positions, sorted so that duplicates are adjacent. The document's last two trigrams
    # are null-padded and never match another.
    "windows": """
        sort_array(arrays_zip(
            slice(words, 1, size(words)), slice(words, 2, size(words)), slice(words, 3, size(words)),
            sequence(1, greatest(size(words), 1))))""",
    "twins": """
        filter(sequence(0, size(windows) - 1), i -> i > 0
            AND windows[i].`2` = windows[i - 1].`2`
            AND windows[i].`1` = windows[i - 1].`1`
            AND windows[i].`0` = windows[i - 1].`0`)""",
    "twin_starts": "array_union(transform(twins, i -> windows[i].`3`), transform(twins, i -> windows[i - 1].`3`))",
    "n_repeat_words": """
        bigint(size(array_distinct(concat(
            twin_starts, transform(twin_starts, at -> at + 1), transform(twin_starts, at -> at + 2)))))""",
}

_MIN_RULE_SECONDS = 1e-3
_SAMPLE_TASKS = 4


@dataclass(frozen=True)
class Rule:
    """A named quality rule. ``rejects`` is a SQL predicate over ``text`` and the ``METRICS``."""

    name: str
    rejects: str


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample, and its rejection rate among the sampled rows that pass earlier rules."""

    rule: Rule
    seconds: float
    rejected_share: float


TOO_SHORT = Rule("too_short", "n_words < 50")
REPETITIVE = Rule("repetitive", "100 * n_repeat_words > 50 * n_words")
DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("symbol_heavy", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("shouting", "4 * n_capitals > char_length(text)"),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 1_000,
) -> DataFrame:
    """Run ``apply_cascade`` with the rule order that ``plan_cascade`` chooses for these documents."""
    return apply_cascade(
        docs,
        [estimate.rule for estimate in plan_cascade(docs, rules, sample_size)],
        report,
    )


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 1_000
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_size`` documents, and order the rules by cost and selectivity.

    The sample affects only the order, and the order never changes which documents are kept.
    """
    fraction = min(1.0, sample_size / max(docs.count(), 1))
    texts = docs.select(text_or_empty().alias("text")).sample(fraction, seed=0)
    with cached(
        texts.withColumn("row", monotonically_increasing_id()).repartition(
            _SAMPLE_TASKS
        )
    ) as sample:
        n_sampled = sample.count()
        baseline_seconds = min(
            _profile_rule(sample, Rule("idle", "false"))[0] for _ in range(2)
        )
        profiles = {rule: _profile_rule(sample, rule) for rule in rules}
    seconds = {
        rule: max(elapsed - baseline_seconds, _MIN_RULE_SECONDS)
        for rule, (elapsed, _) in profiles.items()
    }
    return order_rules(
        seconds, {rule: rejected for rule, (_, rejected) in profiles.items()}, n_sampled
    )


def order_rules(
    seconds: Mapping[Rule, float], rejected: Mapping[Rule, set[int]], n_sampled: int
) -> list[RuleEstimate]:
    """Greedily order the rules by newly rejected sample rows per second, breaking ties by lower cost."""
    remaining, excluded, plan = list(seconds), set(), []
    while remaining:
        best = max(
            remaining,
            key=lambda rule: (
                len(rejected[rule] - excluded) / seconds[rule],
                -seconds[rule],
            ),
        )
        plan.append(
            RuleEstimate(
                best,
                seconds[best],
                len(rejected[best] - excluded) / max(n_sampled - len(excluded), 1),
            )
        )
        remaining.remove(best)
        excluded |= rejected[best]
    return plan


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add the metrics in ``report``, ``rejected_by`` (the first failed rule) and ``kept`` to every row of ``docs``.

    Each metric is computed once, when a rule first needs it, and is skipped for already rejected documents unless
    it is reported. Words are split on ASCII whitespace. Null text is treated as empty, duplicate rows get the same
    result, and the added columns overwrite input columns with the same names.
    """
    return _build_cascade(repartition_if_few_files(docs), rules, report)


def _build_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str]
) -> DataFrame:
    not_rejected = col("rejected_by").isNull()
    report_metrics = _resolve_metric_dependencies(" ".join(report))
    df = docs.select(
        input_row(),
        text_or_empty().alias("text"),
        lit(None).cast("string").alias("rejected_by"),
    )

    def add_metrics(df: DataFrame, names: Sequence[str]) -> DataFrame:
        for name in [name for name in names if name not in df.columns]:
            value = expr(METRICS[name])
            df = df.withColumn(
                name, value if name in report_metrics else when(not_rejected, value)
            )
        return df

    for rule in rules:
        rejected_by = coalesce("rejected_by", when(expr(rule.rejects), lit(rule.name)))
        df = add_metrics(df, _resolve_metric_dependencies(rule.rejects)).withColumn(
            "rejected_by", rejected_by
        )
    # The generator blocks pushdown of a caller's filter, which would evaluate the metrics many times over.
    output = inline(array(struct(*report, "rejected_by", not_rejected.alias("kept"))))
    return restore_input_columns(
        add_metrics(df, report_metrics).select(INPUT_ROW, output),
        [*report, "rejected_by", "kept"],
    )


def _resolve_metric_dependencies(sql: str) -> list[str]:
    """Return the metrics that an expression uses, directly or transitively, in dependency order."""
    required = set(re.findall(r"\w+", sql))
    for name in reversed(METRICS):
        if name in required:
            required.update(re.findall(r"\w+", METRICS[name]))
    return [name for name in METRICS if name in required]


def _profile_rule(sample: DataFrame, rule: Rule) -> tuple[float, set[int]]:
    """Return a rule's runtime on the sample in seconds, and the ids of the rows that it rejects."""
    result_df = _build_cascade(sample, [rule], ()).select("row", "kept")
    start_time = time.perf_counter()
    results = result_df.collect()
    return time.perf_counter() - start_time, {
        row_id for row_id, kept in results if not kept
    }
