"""Render conversations into training text with loss masks using vectorized byte operations."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from scoretape.llm.tables import text_or_empty
from scoretape.llm.tasks import map_batches
from scoretape.llm.words import lengths_to_offsets

_ESCAPE = "\\"
_SCATTER_WINDOW_BYTES = 2**20
_MAX_TURN = 2**63 - 1
_FORMATTED_SCHEMA = (
    "conv_id long, part struct<turn_block: long, piece: long>, text string, "
    "loss_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``header_end``, text and ``turn_end``.

    Roles and texts are escaped so that they cannot inject a turn: backslashes are doubled, and a backslash is
    inserted after the first character of any control token (the three delimiters and those in ``reserved``).
    """

    turn_start: str = "<|start|>"
    header_end: str = "<|message|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self.controls
        if any(len(control) < 2 or _ESCAPE in control for control in controls) or len(
            set(controls)
        ) < len(controls):
            raise ValueError(
                "control strings must differ, have two characters or more and hold no backslash"
            )
        for left in controls:
            for right in controls:
                if (left != right and left in right) or any(
                    right.startswith(left[i:]) for i in range(1, len(left))
                ):
                    raise ValueError(
                        f"{left!r} and {right!r} can overlap, so texts could not be read back"
                    )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.header_end, self.turn_end, *self.reserved)

    def escape(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _ESCAPE, 2 * _ESCAPE)
        for control in self.controls:
            texts = pc.replace_substring(
                texts, control, control[0] + _ESCAPE + control[1:]
            )
        return texts

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into one ``(role, text)`` tuple per turn."""
        turns = [
            turn.removeprefix(self.turn_start)
            for turn in formatted.split(self.turn_end)[:-1]
        ]
        return [
            tuple(map(self.unescape, turn.split(self.header_end))) for turn in turns
        ]


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1_024,
    part_bytes: int = 2**23,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, text, loss_spans)`` rows.

    Loss spans are code point offsets into ``text`` and cover the messages of the trained roles. A typical
    conversation produces one row. Longer ones are split into blocks of ``part_turns`` turn numbers, which are
    processed independently, and split again after about ``part_bytes`` bytes. Sort the rows by ``part`` to
    reconstruct the conversation. Individual turns are never split.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    turn = col("turn").cast("long")
    messages_df = turns_df.select(
        col("conv_id").cast("long"),
        coalesce(floor(turn / part_turns), lit(_MAX_TURN)).alias("turn_block"),
        struct(
            turn, text_or_empty("role").alias("role"), text_or_empty().alias("text")
        ).alias("said"),
    )
    turn_bytes = (
        octet_length("said.role")
        + octet_length("said.text")
        + sum(map(len, template.controls[:3]))
    )
    running_window = (
        Window.partitionBy("conv_id", "turn_block")
        .orderBy("said")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    messages_df = messages_df.withColumn(
        "piece",
        floor((F.sum(turn_bytes).over(running_window) - turn_bytes) / part_bytes),
    )
    grouped_df = messages_df.groupBy("conv_id", "turn_block", "piece").agg(
        sort_array(collect_list("said")).alias("turns")
    )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, spans = render_conversations(batch["turns"], template)
            yield batch.drop_columns("turns").append_column("text", text).append_column(
                "loss_spans", spans
            )

    parts_df = grouped_df.select(
        "conv_id", struct("turn_block", "piece").alias("part"), "turns"
    )
    return map_batches(parts_df, _FORMATTED_SCHEMA, format_batches)


def render_conversations(
    conversations: pa.ListArray, template: ChatTemplate
) -> tuple[pa.Array, pa.Array]:
    """Render lists of turns into texts and loss spans, writing all texts to a single preallocated buffer."""
    turns = conversations.flatten()
    turn_offsets = lengths_to_offsets(conversations.value_lengths().to_numpy())
    segments = [
        pa.repeat(template.turn_start, len(turns)),
        template.escape(turns.field("role")),
        pa.repeat(template.header_end, len(turns)),
        template.escape(turns.field("text")),
        pa.repeat(template.turn_end, len(turns)),
    ]
    segments_per_turn, content_idx = len(segments), 3
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )

    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    for segment_idx, segment in enumerate(segments):
        _scatter(
            segment,
            byte_offsets[segment_idx:-1:segments_per_turn],
            np.frombuffer(buffer, np.uint8),
        )
    text_offsets = pa.py_buffer(byte_offsets[turn_offsets * segments_per_turn])
    texts = pa.LargeStringArray.from_buffers(
        len(conversations), text_offsets, buffer
    ).cast(pa.string())

    trained_indices = np.flatnonzero(
        pc.is_in(turns.field("role"), pa.array(template.trained_roles, pa.string()))
    )
    span_offsets = np.searchsorted(trained_indices, turn_offsets)
    conv_starts = np.repeat(
        char_offsets[turn_offsets[:-1] * segments_per_turn], np.diff(span_offsets)
    )
    span_bounds = [
        char_offsets[trained_indices * segments_per_turn + content_idx + side]
        - conv_starts
        for side in (0, 1)
    ]
    spans = pa.StructArray.from_arrays(span_bounds, ["start", "end"])
    return texts, pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)


def _scatter(strings: pa.Array, target_offsets: np.ndarray, output: np.ndarray) -> None:
    """Copy each string's bytes to its target offset, in fixed-size windows to limit the index array's memory use."""
    offsets = lengths_to_offsets(pc.binary_length(strings).to_numpy())
    shifts = target_offsets - offsets[:-1]
    for start in range(0, offsets[-1], _SCATTER_WINDOW_BYTES):
        end = min(start + _SCATTER_WINDOW_BYTES, offsets[-1])
        indices = np.repeat(shifts, np.diff(offsets.clip(start, end))) + np.arange(
            start, end
        )
        output[indices] = np.frombuffer(strings.buffers()[2], np.uint8)[start:end]
