"""Expressions for parsing CSV lines into cells. Cells may be quoted and are not trimmed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_replace,
    replace,
    substr,
    when,
)
from pyspark.sql.types import DataType, IntegralType

# Ordered from narrowest to widest: each type accepts every value that the preceding types accept.
CELL_TYPES = ("int", "bigint", "double", "string")

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"


@dataclass(frozen=True)
class CsvDialect:
    """CSV delimiter and quote character. A quote inside a quoted cell is escaped by doubling it."""

    sep: str = ","
    quote: str = '"'

    def __post_init__(self) -> None:
        if (
            len(self.sep) != 1
            or len(self.quote) != 1
            or len({self.sep, self.quote, "\n"}) < 3
        ):
            raise ValueError(
                "separator and quote must be two different characters, and no line feed"
            )

    def split(self, line: Column) -> Column:
        """Split a line into a variable-length array of cells. Empty cells become empty strings."""
        sep, quote = (
            char if char.isalnum() else f"\\{char}" for char in (self.sep, self.quote)
        )
        cell_pattern = f"(?:{quote}((?:[^{quote}]++|{quote}{quote})*+){quote}{sep}|([^{sep}]*+){sep})"
        # A line never contains a line feed, so it is safe to use one as a temporary delimiter.
        delimited = regexp_replace(concat(line, lit(self.sep)), cell_pattern, "\n$1$2")
        unescaped = replace(
            substr(delimited, lit(2)), lit(2 * self.quote), lit(self.quote)
        )
        return when(line.contains(self.quote), F.split(unescaped, "\n")).otherwise(
            F.split(line, sep)
        )


def split_cells(line: Column) -> Column:
    """Split a comma-separated line with optional double quotes into cells."""
    return CsvDialect().split(line)


def cell_or_null(cells: Column, index: Column) -> Column:
    """Return the cell at a zero-based index, or null if it is empty or missing."""
    cell = get(cells, index)
    return when(cell != "", cell)


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``, or return null. Integers must be digits with an optional sign, and in range."""
    if isinstance(data_type, IntegralType):
        return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast(data_type))
    return cell.try_cast(data_type)


def infer_type_index(cell: Column) -> Column:
    """Return the index in ``CELL_TYPES`` of the narrowest type that can represent the cell."""
    starts_with_letter = cell >= "A"
    # A failed cast throws internally, which is slow, so check the 32-bit range instead of casting to int.
    bigint_value = cell.try_cast("bigint")
    return (
        when(
            starts_with_letter | ~cell.rlike(_DECIMAL_PATTERN),
            CELL_TYPES.index("string"),
        )
        .when(cell.contains("."), CELL_TYPES.index("double"))
        .when(bigint_value.between(-(2**31), 2**31 - 1), CELL_TYPES.index("int"))
        .when(bigint_value.isNotNull(), CELL_TYPES.index("bigint"))
        .otherwise(CELL_TYPES.index("double"))
    )
