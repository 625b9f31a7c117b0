"""Student and school rankings, percentiles and score clusters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, count, desc, floor, lit, when

from scoretape.functions.numbers import count_true, total
from scoretape.operators.clustering import fit_kmeans
from scoretape.operators.effects import estimate_group_effects
from scoretape.operators.ranking import (
    find_hot_keys,
    midrank_percentile,
    top_n_per_group,
)
from scoretape.plans.students.columns import (
    EDUCATION_LEVEL_COL,
    SCORE_COLS,
    deduplicate_records,
    has_valid_scores,
    is_valid_score,
)
from scoretape.session import materialize
from scoretape.sources.datasets import read_dataset

_POINT_PARTITIONS = 8


def rank_top_students(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each school's top students by their best total of three valid scores, breaking ties by lowest ID."""
    best_totals = (
        results.filter(
            col("school_id").isNotNull()
            & col("student_id").isNotNull()
            & has_valid_scores()
        )
        .groupBy("school_id", "student_id")
        .agg(F.max(total(map(col, SCORE_COLS))).alias("best_total"))
    )
    ranked = top_n_per_group(
        best_totals, ["school_id"], [desc("best_total"), asc("student_id")], top_n
    )
    return ranked.select("school_id", "place", "student_id", "best_total")


def compute_percentile_ranks(results: DataFrame, score_col: str) -> DataFrame:
    """Compute the overall and within-school percentile rank of each record with a valid ``score_col``.

    Non-skewed schools are shuffled once, then deduplicated and ranked within their partition. Hot keys (large schools
    and null school IDs) are ranked using histograms instead, so a large school is never sorted in a single task.
    The overall histogram has at most 101 rows, so it is safe to broadcast.
    """
    valid_results = results.filter(is_valid_score(score_col))
    school_id = col("school_id")
    is_hot_key = school_id.isNull() | school_id.isin(
        find_hot_keys(valid_results, "school_id")
    )
    non_skewed = deduplicate_records(
        valid_results.filter(~is_hot_key), "school_id", score_col, within="school_id"
    )
    skewed = deduplicate_records(
        valid_results.filter(is_hot_key), "school_id", score_col
    )
    school_histograms = skewed.groupBy("school_id", score_col).agg(
        count("*").alias("uses")
    )
    partial_counts = school_histograms.select(score_col, "uses").union(
        non_skewed.select(score_col, lit(1))
    )
    overall = partial_counts.groupBy(score_col).agg(F.sum("uses").alias("uses"))
    overall = overall.select(
        score_col, midrank_percentile(score_col, "uses", []).alias("overall_percentile")
    )
    ranked = non_skewed.withColumn(
        "school_percentile", midrank_percentile(score_col, None, ["school_id"])
    )
    ranked = ranked.unionByName(
        _add_school_percentile_from_histograms(skewed, school_histograms, score_col)
    ).join(broadcast(overall), score_col)
    return ranked.select(*non_skewed.columns, "overall_percentile", "school_percentile")


def _add_school_percentile_from_histograms(
    records: DataFrame, school_histograms: DataFrame, score_col: str
) -> DataFrame:
    """Add ``school_percentile``, computed from each school's histogram of at most 101 scores and joined back.

    Including the score in the join key spreads each school across partitions. Adaptive query execution splits any
    partition that is still skewed.
    """
    school_percentiles = school_histograms.select(
        col("school_id").alias("cell_school"),
        col(score_col).alias("cell_score"),
        when(
            col("school_id").isNotNull(),
            midrank_percentile(score_col, "uses", ["school_id"]),
        ).alias("school_percentile"),
    )
    # Null-safe equality adds no not-null filter to the histogram side, so both sides reuse one shuffle of the results.
    join_condition = col("school_id").eqNullSafe(col("cell_school")) & (
        col(score_col) == col("cell_score")
    )
    ranked = records.join(
        school_percentiles.hint("shuffle_hash"), join_condition, "left"
    )
    return ranked.select(*records.columns, "school_percentile")


def adjust_school_means(
    results: DataFrame, score_col: str, shrinkage: float = 10.0
) -> DataFrame:
    """Compute each school's raw mean score and its mean adjusted for parental education level.

    ``shrinkage`` acts as a pseudo-count of average results that pulls each school towards the overall mean.
    """
    valid_results = results.filter(
        col("school_id").isNotNull() & is_valid_score(score_col)
    )
    records = deduplicate_records(
        valid_results, "school_id", EDUCATION_LEVEL_COL, score_col
    )
    return estimate_group_effects(
        records, "school_id", EDUCATION_LEVEL_COL, score_col, shrinkage
    ).select(
        "school_id",
        col("size").alias("result_count"),
        col("mean").alias("raw_mean"),
        (col("overall_mean") + col("effect")).alias("adjusted_mean"),
    )


def cluster_score_profiles(
    results: DataFrame, initial_thresholds: Sequence[int] = (150, 200, 250)
) -> DataFrame:
    """Assign each record with three valid scores to a k-means cluster (``profile``), numbered from lowest scoring.

    Clusters are initialized by splitting the total score at ``initial_thresholds``, and the final fit is never worse
    than that split. K-means runs on the distinct score triples, of which there are at most about a million.
    """
    records = materialize(
        deduplicate_records(results.filter(has_valid_scores()), *SCORE_COLS)
    )
    points = (
        records.groupBy(*SCORE_COLS)
        .agg(count("*").alias("weight"))
        .repartition(_POINT_PARTITIONS)
    )
    total_score = total(map(col, SCORE_COLS))
    initial_cluster = count_true(
        total_score >= threshold for threshold in initial_thresholds
    )
    # The grid has fewer than 20,000 cells and is finest along the total score, where clusters differ most.
    grid = [total_score, floor(col("math_score") / 8), floor(col("reading_score") / 8)]
    cluster_id = fit_kmeans(
        points, SCORE_COLS, grid, initial_cluster, len(initial_thresholds) + 1
    )
    return records.withColumn("profile", cluster_id)


def school_top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's top ten students by total score."""
    return rank_top_students(read_dataset(spark, data_dir, "student_results"))


def math_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's math percentile rank, overall and within its school."""
    return compute_percentile_ranks(
        read_dataset(spark, data_dir, "student_results"), "math_score"
    )


def school_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each school's mean math score, controlling for parental education level."""
    return adjust_school_means(
        read_dataset(spark, data_dir, "student_results"), "math_score"
    )


def student_score_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the results into four score profiles by running k-means to convergence."""
    return cluster_score_profiles(read_dataset(spark, data_dir, "student_results"))
