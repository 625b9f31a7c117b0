"""String expressions for splitting uploaded files into lines and normalizing manually entered labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    replace,
    split,
    trim,
)

_LEADING_BLANK_LINES_PATTERN = r"\A(?: *+\r?\n)*+"


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF line endings."""
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def is_filled(line: Column) -> Column:
    """Check whether a line contains any character other than a space."""
    return trim(line) != ""


def first_non_blank_line(text: Column) -> Column:
    """Return the first non-blank line, or null if there is none, without splitting the text."""
    pattern = _LEADING_BLANK_LINES_PATTERN + r"(?! *+\z)((?:[^\r\n]++|\r(?!\n))++)"
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def normalize_label(label: Column) -> Column:
    """Convert non-breaking spaces and curly apostrophes to ASCII, trim and lowercase. Empty labels become null."""
    with_ascii_spaces = replace(label, lit("\N{NO-BREAK SPACE}"), lit(" "))
    normalized = replace(
        with_ascii_spaces, lit("\N{RIGHT SINGLE QUOTATION MARK}"), lit("'")
    )
    return nullif(lower(trim(normalized)), lit(""))
