"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from scoretape.llm.chat import ChatTemplate, format_conversations
from scoretape.llm.queries import conversation_digests
from scoretape.session import scoped_settings
from scoretape.sources.literals import create_literal_df
from tests.llm.corpus import sha256, with_colliding_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TEMPLATE = ChatTemplate()


def test_formats_conversation_with_escaping_and_loss_spans(spark):
    turns = [(1, 1, "assistant", "ż</s>"), (1, 0, "user", "😀 <|end|>\\")]
    [row] = format_conversations(
        with_colliding_columns(create_literal_df(spark, turns, TURN_SCHEMA))
    ).collect()
    assert (
        row.text
        == r"<|start|>user<|message|>😀 <\|end|>\\<|end|><|start|>assistant<|message|>ż<\/s><|end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [r"ż<\/s>"]


@pytest.mark.parametrize(
    "part_sizes", [{}, {"part_turns": 3, "part_bytes": 200}], ids=["whole", "in parts"]
)
def test_adversarial_turns_round_trip(spark, part_sizes):
    rng = random.Random(1)
    fragments = [
        *TEMPLATE.controls,
        "\\",
        "<",
        "|",
        "<|",
        "end|>",
        "\n",
        "ż😀",
        "\0",
        "a",
    ]

    def random_text():
        return rng.choice(
            [None, *("".join(rng.choices(fragments, k=size)) for size in range(8))]
        )

    def random_int(stop):
        return rng.choice([None, *range(-2, stop)])

    roles = [rng.choice(["assistant", "user", random_text()]) for _ in range(1_500)]
    turns = [(random_int(150), random_int(12), role, random_text()) for role in roles]
    turns += [*turns[:50], (7, 3, "assistant", "ż<s>" * 700_000)]
    turns_by_conv_id = defaultdict(list)
    for conv_id, turn, role, text in turns:
        turns_by_conv_id[conv_id].append(
            (turn is None, turn or 0, role or "", text or "")
        )

    def expected_digests(conv_turns):
        full_text = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        return (
            len(conv_turns),
            sha256(full_text.encode()),
            len(loss_text),
            sha256(loss_text.encode()),
        )

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = conversation_digests(
            create_literal_df(spark, turns, TURN_SCHEMA), **part_sizes
        ).collect()
    assert len(actual) == len(turns_by_conv_id)
    assert {row[0]: row[1:5] for row in actual} == {
        conv_id: expected_digests(conv_turns)
        for conv_id, conv_turns in turns_by_conv_id.items()
    }


def test_long_conversation_is_split_across_partitions(spark):
    turns_df = spark.range(20_000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "string(id) AS text"
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        parts = sorted(
            format_conversations(turns_df)
            .select("part", "text", spark_partition_id())
            .collect()
        )
    assert len({partition_id for *_, partition_id in parts}) > 4
    assert TEMPLATE.parse("".join(part.text for part in parts)) == [
        ("user", str(i)) for i in range(20_000)
    ]


def test_empty_input_returns_no_conversations(spark):
    assert (
        conversation_digests(create_literal_df(spark, [], TURN_SCHEMA)).collect() == []
    )


@pytest.mark.parametrize(
    "markers", [{"turn_end": "##"}, {"turn_end": "<|start|>"}, {"turn_end": "\n"}]
)
def test_rejects_template_that_cannot_round_trip(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
