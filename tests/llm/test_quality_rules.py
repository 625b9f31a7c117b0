import random
import re
from collections import Counter

from scoretape.llm import queries, statements
from scoretape.llm.quality_rules import (
    DEFAULT_RULES,
    METRICS,
    TOO_SHORT,
    Rule,
    apply_cascade,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from scoretape.sources.literals import create_literal_df
from tests.helpers import get_physical_plan, rows
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_doc_id,
    documents,
    make_random_text,
)

METRIC_COLS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_quality_metrics(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng, fragments = random.Random(1), [
        "a",
        "b",
        "A",
        "#",
        "😀",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\x85",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(0, 100_000, 300),
        *("".join(rng.choices(fragments, k=i % 80)) for i in range(800)),
    ]
    metrics_df = apply_cascade(
        documents(spark, texts), DEFAULT_RULES, METRIC_COLS
    ).select("doc_id", *METRIC_COLS)
    assert rows(metrics_df) == [
        (doc_id, *reference_quality_metrics(text or ""))
        for doc_id, text in enumerate(texts)
    ]


def test_each_rule_rejects_its_target_regardless_of_rule_order(spark):
    valid_text = make_random_text(1, 60)
    texts_by_rule = {
        None: valid_text,
        "too_short": make_random_text(1, 49),
        "repetitive": f"{valid_text} {valid_text}",
        "symbol_heavy": valid_text.replace(" ", "# "),
        "repeated_lines": valid_text + "\nagain" * 5,
        "odd_word_length": valid_text.replace("w", "w" * 9),
        "shouting": valid_text.upper(),
    }
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        assert collect_by_doc_id(
            apply_cascade(documents(spark, texts_by_rule.values()), rules),
            "rejected_by",
        ) == dict(enumerate(texts_by_rule))


def test_cascade_short_circuits_after_rejection(spark, monkeypatch):
    monkeypatch.setitem(
        METRICS, "costly", "if(n_words < 50, raise_error('measured in vain'), 0)"
    )
    result_df = apply_cascade(
        documents(spark, ["short", make_random_text(1, 60)]),
        [TOO_SHORT, Rule("later", "costly + costly > 0")],
    )
    assert collect_by_doc_id(result_df, "kept") == {0: False, 1: True}


def test_rules_are_ordered_by_marginal_rejections_per_second():
    slow, fast, redundant, no_op = (
        Rule(name, "false") for name in ("slow", "quick", "shadowed", "idle")
    )
    seconds_by_rule = {no_op: 2.0, redundant: 1.0, slow: 4.0, fast: 1.0}
    plan = order_rules(
        seconds_by_rule,
        {slow: {0, 1, 2, 3, 4, 5}, fast: {0, 1, 2}, redundant: {0, 1}, no_op: set()},
        9,
    )
    assert [estimate.rule for estimate in plan] == [fast, slow, redundant, no_op]
    assert [estimate.rejected_share for estimate in plan] == [3 / 9, 3 / 6, 0, 0]


def test_plan_cascade_puts_selective_rule_first(spark):
    docs_df = documents(
        spark, [make_random_text(seed, 10 if seed % 2 else 60) for seed in range(2_000)]
    )
    first_estimate, _ = plan_cascade(
        docs_df, [Rule("never", "n_symbols > 0"), TOO_SHORT], sample_size=300
    )
    assert (
        first_estimate.rule == TOO_SHORT and 0.4 < first_estimate.rejected_share < 0.6
    )


def test_filter_on_kept_uses_no_python_udfs_and_computes_metrics_once(spark):
    plan = get_physical_plan(
        apply_cascade(documents(spark, ["a"]), DEFAULT_RULES).where("kept")
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("sort_array(") == plan.count("array_remove(") == 1


def test_handles_edge_case_inputs(spark):
    assert apply_quality_rules(documents(spark, []), [TOO_SHORT]).collect() == []
    docs_df = corpus.with_colliding_columns(
        create_literal_df(spark, [(None, "a"), (None, "a")], DOCUMENT_SCHEMA)
    )
    result_df = apply_cascade(docs_df, DEFAULT_RULES, ["n_words"])
    assert rows(result_df.select("doc_id", "n_words", "kept")) == [(None, 1, False)] * 2
    corpus.assert_input_columns_preserved(result_df, ["n_words", "rejected_by", "kept"])


def test_query_matches_reference_sql(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    corpus.assert_matches_sql(
        queries.quality_verdicts(spark, data_dir),
        data_dir,
        statements.QUALITY_VERDICTS_SQL,
    )
