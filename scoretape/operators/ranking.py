"""Ranks and percentiles within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, rank

from scoretape.session import get_shuffle_partitions

_MIN_GROUPS_PER_TASK = 10


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the ``row_number`` limit in each task before the shuffle, so a large group does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the non-null values of ``key`` whose rows would exceed a tenth of an average shuffle partition.

    The result is bounded at fewer than ten keys per shuffle partition, regardless of the input size.
    """
    min_groups = _MIN_GROUPS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    key_counts = df.groupBy(key).agg(count("*").alias("_size"))
    hot_keys = key_counts.filter(
        col("_size") > key_counts.agg(F.sum("_size")).scalar() / min_groups
    )
    return [row[key] for row in hot_keys.collect() if row[key] is not None]


def midrank_percentile(
    value_col: str, frequency_col: str | None, group_by: Sequence[str | Column]
) -> Column:
    """Return the percentage of a group that is below each histogram value, counting ties as half.

    Ranking a histogram instead of raw rows bounds each window by the number of distinct values.
    Without ``frequency_col`` the raw rows are ranked, which suits groups that are known to be small.
    """
    window = Window.partitionBy(*group_by).orderBy(value_col)
    row_count = F.sum(frequency_col) if frequency_col else count("*")
    cumulative_count = row_count.over(
        window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_size = row_count.over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    tie_count = (
        col(frequency_col)
        if frequency_col
        else cumulative_count - (rank().over(window) - 1)
    )
    return 100 * (cumulative_count - tie_count / 2) / group_size
