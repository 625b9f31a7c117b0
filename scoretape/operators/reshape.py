"""Unpivoting wide tables and unioning tables with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from scoretape.functions.names import quoted
from scoretape.functions.numbers import nan_to_null


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def drop_all_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN with null in ``columns``, and drop rows where all of them are missing."""
    float_cols = [
        name
        for name in columns
        if isinstance(df.schema[name].dataType, (DoubleType, FloatType))
    ]
    return df.dropna(how="all", subset=list(columns)).withColumns(
        {name: nan_to_null(col(name)) for name in float_cols}
    )


def wide_to_long(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    prefixes: Mapping[str, str],
    value_schema: StructType,
    label_col: str,
) -> DataFrame:
    """Unpivot columns named ``<item prefix><field>`` (case-insensitive) into one row per input row and item.

    The result has ``id_cols``, the fields of ``value_schema``, and the item name in ``label_col``. Fields with no
    matching column are null, and rows whose fields are all missing are dropped.
    """
    if not prefixes:
        raise ValueError("name at least one item to reshape")
    columns_by_lowercase = {name.lower(): name for name in wide_df.columns}

    def resolve_field(prefix: str, field: StructField) -> Column:
        name = columns_by_lowercase.get((prefix + field.name).lower())
        return (
            (col(quoted(name)) if name else lit(None))
            .cast(field.dataType)
            .alias(field.name)
        )

    item_structs = [
        struct(
            *(resolve_field(prefix, field) for field in value_schema),
            lit(item).alias(label_col),
        )
        for item, prefix in prefixes.items()
    ]
    return drop_all_missing(
        wide_df.select(*id_cols, inline(array(*item_structs))), value_schema.names
    )
