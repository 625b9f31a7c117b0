"""Preparation course effects, salary correlations and approximate distinct student counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sqrt,
    substring_index,
    trunc,
    try_divide,
    var_samp,
    when,
)

from scoretape.functions.dates import format_date
from scoretape.operators.joins import join_lookup
from scoretape.operators.summaries import pairwise_fits
from scoretape.plans.students.columns import (
    EDUCATION_LEVEL_COL,
    PREP_COURSE_COL,
    SCORE_COLS,
    EXAM_KEY_COLS,
    unpivot_scores,
    valid_score,
)
from scoretape.sources.datasets import read_dataset

# 2**15 registers give a standard error of 0.6% in a sketch of at most 32 kB.
_HLL_LG_CONFIG_K = 15


def compute_prep_course_gains(results: DataFrame, group_col: str) -> DataFrame:
    """Compare mean scores of students who finished the course and those who took none, per group and subject."""
    scores = unpivot_scores(
        results.filter(col(PREP_COURSE_COL).isin("finished", "none")),
        group_col,
        PREP_COURSE_COL,
    )
    prep_score, no_prep_score = (
        when(col(PREP_COURSE_COL) == status, col("score"))
        for status in ("finished", "none")
    )
    gain_variance = try_divide(var_samp(prep_score), count(prep_score)) + try_divide(
        var_samp(no_prep_score), count(no_prep_score)
    )
    gains = scores.groupBy(group_col, "subject").agg(
        count(prep_score).alias("n_finished"),
        count(no_prep_score).alias("n_none"),
        avg(prep_score).alias("mean_finished"),
        avg(no_prep_score).alias("mean_none"),
        (avg(prep_score) - avg(no_prep_score)).alias("gain"),
        sqrt(gain_variance).alias("std_error"),
    )
    return gains.filter(col("gain").isNotNull())


def compute_salary_correlations(
    results: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute pairwise correlations and regression slopes among parental salary and the three valid scores."""
    enriched_results = join_lookup(
        results.select("record_id", EDUCATION_LEVEL_COL, *SCORE_COLS),
        demographics,
        EDUCATION_LEVEL_COL,
    )
    variables = enriched_results.select(
        "avg_salary_pln", *(valid_score(name).alias(name) for name in SCORE_COLS)
    )
    return pairwise_fits(variables, variables.columns)


def estimate_distinct_students(
    results: DataFrame, demographics: DataFrame
) -> DataFrame:
    """Compute exact row counts and approximate distinct students per voivodeship, by month and for ``all`` months.

    One HyperLogLog sketch is built per voivodeship and month. The overall estimate is the union of the monthly sketches.
    """
    exam_attempts = results.select(EDUCATION_LEVEL_COL, *EXAM_KEY_COLS).dropna(
        subset=EXAM_KEY_COLS
    )
    sketches = (
        join_lookup(exam_attempts, demographics, EDUCATION_LEVEL_COL)
        .groupBy("voivodeship", trunc("exam_date", "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("student_id", _HLL_LG_CONFIG_K).alias("students"),
        )
    )
    periods = array(substring_index(format_date(col("month")), "-", 2), lit("all"))
    return (
        sketches.withColumn("exam_month", explode(periods))
        .groupBy("voivodeship", "exam_month")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("students")).alias("distinct_students"),
        )
    )


def prep_course_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preparation course score gain and its standard error, per parental education level and subject."""
    return compute_prep_course_gains(
        read_dataset(spark, data_dir, "student_results"), EDUCATION_LEVEL_COL
    )


def salary_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among parental salary and the three scores."""
    results = read_dataset(spark, data_dir, "student_results")
    return compute_salary_correlations(
        results, read_dataset(spark, data_dir, "parent_demographics")
    )


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct students who took exams per voivodeship, by month and overall."""
    results = read_dataset(spark, data_dir, "student_results")
    return estimate_distinct_students(
        results, read_dataset(spark, data_dir, "parent_demographics")
    )
