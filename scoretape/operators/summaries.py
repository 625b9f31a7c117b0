"""Exact single-pass summary statistics: column profiles and pairwise linear fits."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    covar_pop,
    inline,
    length,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType

from scoretape.sources.literals import create_literal_df


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its non-null, null and distinct counts, min, max and most frequent value.

    Min and max are values for integer columns and string lengths for all others. Ties for the most frequent
    value are broken by ascending string order.
    """

    def to_value_struct(position: int, name: str) -> Column:
        is_integer = isinstance(df.schema[name].dataType, IntegralType)
        number, text = (col(name), lit(None)) if is_integer else (lit(None), col(name))
        return struct(
            lit(position).alias("position"),
            number.cast("bigint").alias("number"),
            text.cast("string").alias("text"),
        )

    long_df = df.select(
        inline(
            array(
                *(
                    to_value_struct(position, name)
                    for position, name in enumerate(columns)
                )
            )
        )
    )
    frequencies = long_df.groupBy("position", "number", "text").agg(
        count("*").alias("uses")
    )

    value = coalesce("text", col("number").cast("string"))
    value_or_length = coalesce("number", length("text"))
    non_null_frequency = when(value.isNotNull(), col("uses"))
    profiles = frequencies.groupBy("position").agg(
        F.sum(non_null_frequency).alias("filled_count"),
        F.sum(when(value.isNull(), col("uses"))).alias("null_count"),
        count(value).alias("distinct_count"),
        F.min(value_or_length).alias("smallest"),
        F.max(value_or_length).alias("largest"),
        min_by(value, when(value.isNotNull(), struct(-col("uses"), value))).alias(
            "top_value"
        ),
        F.max(non_null_frequency).alias("top_count"),
    )
    names_df = create_literal_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    count_cols = ["filled_count", "null_count", "distinct_count"]
    return (
        names_df.join(profiles, "position", "left")
        .drop("position")
        .fillna(0, count_cols)
    )


def pairwise_fits(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the Pearson correlation of each column pair and the regression slope of the second on the first.

    Each fit uses the rows where both columns are present. A statistic is null when it is undefined, because
    a column is constant or there are fewer than two rows.
    """
    pairs = [(pair_id, x, y) for pair_id, (x, y) in enumerate(combinations(columns, 2))]
    points = [
        struct(
            lit(pair_id).alias("pair"),
            col(x).cast("double").alias("x"),
            col(y).cast("double").alias("y"),
        )
        for pair_id, x, y in pairs
    ]
    fits = (
        df.select(inline(array(*points)))
        .dropna()
        .groupBy("pair")
        .agg(*linear_fit("x", "y"))
    )
    names_df = create_literal_df(
        df.sparkSession, pairs, "pair int, x_name string, y_name string"
    )
    return names_df.join(fits, "pair", "left").drop("pair").fillna(0, ["pair_count"])


def linear_fit(x: str, y: str, min_pairs: int = 2) -> list[Column]:
    """Return the ``pair_count``, ``correlation`` and ``slope`` aggregates for a regression of y on x.

    ``x`` and ``y`` must be null in the same rows. Constant columns are detected by comparing min and max, because
    floating-point error can leave their variance slightly off zero.
    """
    has_slope = (count(x) >= min_pairs) & (F.min(x) < F.max(x))
    covariance = covar_pop(x, y)
    correlation = try_divide(covariance, sqrt(var_pop(x) * var_pop(y)))
    return [
        count(x).alias("pair_count"),
        when(has_slope & (F.min(y) < F.max(y)), correlation).alias("correlation"),
        when(has_slope, try_divide(covariance, var_pop(x))).alias("slope"),
    ]
