"""Column name sanitization for DataFrames and for header values stored as data."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, lit, lower, replace, translate

# Characters, other than the space, that common table formats reject in column names.
UNSAFE_CHARACTERS = "\t\n,;=(){}"
_UNDERSCORES = "_" * len(UNSAFE_CHARACTERS)


class ColumnNameCollisionError(ValueError):
    """Raised when two columns would have the same name after cleaning."""


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier so that spaces and dots are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def clean_column_names(df: DataFrame, safe: bool = False) -> DataFrame:
    """Replace spaces in column names with underscores. With ``safe``, also replace ``UNSAFE_CHARACTERS``."""
    names = [name.replace(" ", "_").strip("\t\r\n") for name in df.columns]
    if safe:
        names = [
            name.translate(str.maketrans(UNSAFE_CHARACTERS, _UNDERSCORES))
            for name in names
        ]
    name_counts = Counter(name.lower() for name in names)
    collisions = [
        raw_name
        for raw_name, name in zip(df.columns, names)
        if name_counts[name.lower()] > 1
    ]
    if collisions:
        raise ColumnNameCollisionError(
            f"these columns have the same name once cleaned: {collisions}"
        )
    return df.toDF(*names)


def spaces_to_underscores(name: Column) -> Column:
    return replace(name, lit(" "), lit("_"))


def normalize_header(name: Column) -> Column:
    """Lowercase a header and replace spaces with underscores, for matching against schema column names."""
    return lower(spaces_to_underscores(name))


def clean_name(name: Column) -> Column:
    """Replace spaces with underscores, then strip leading and trailing tabs."""
    return btrim(spaces_to_underscores(name), lit("\t"))


def safe_name(name: Column) -> Column:
    """Apply ``clean_name``, then replace ``UNSAFE_CHARACTERS`` with underscores."""
    return translate(clean_name(name), UNSAFE_CHARACTERS, _UNDERSCORES)
