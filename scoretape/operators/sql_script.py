"""Splitting and running multi-statement SQL scripts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_COMMENT_PATTERN = r"--[^\n]*|/\*.*?\*/"
_QUOTED_PATTERN = r"'(?:\\.|[^'\\])*'" + r'|"(?:\\.|[^"\\])*"' + r"|`[^`]*`"
_STATEMENT_PATTERN = re.compile(
    rf"(?:{_COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])+", re.DOTALL
)


def split_statements(script: str) -> list[str]:
    """Split a script on semicolons outside quotes and comments, skipping empty and comment-only statements."""
    statements = _STATEMENT_PATTERN.findall(script)
    return [
        statement.strip()
        for statement in statements
        if re.sub(_COMMENT_PATTERN, "", statement, flags=re.DOTALL).strip()
    ]


def run_script(
    spark: SparkSession, script: str, parameters: Mapping[str, Any] | None = None
) -> Iterator[DataFrame]:
    """Yield each statement's result in order. A statement runs only when the caller advances the iterator to it.

    Named parameter markers (``:name``) are bound from ``parameters``.
    """
    for statement in split_statements(script):
        yield spark.sql(statement, args=dict(parameters or {}))
