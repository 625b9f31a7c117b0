"""Standard exam result reports: filters, counts, and scores by parental region and salary.

Labels are compared as exact strings, rows are not deduplicated, and scores are not validated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from scoretape.functions.numbers import rounded_mean
from scoretape.operators.joins import join_lookup
from scoretape.plans.students.columns import (
    HIGH_SCORE_THRESHOLD,
    LABEL_COLS,
    EDUCATION_LEVEL_COL,
    PREP_COURSE_COL,
    SCORE_COLS,
    SUBJECTS,
)
from scoretape.sources.datasets import read_dataset

# Parental education levels that count as higher education.
HIGHER_DEGREES = ("bachelor's degree", "master's degree")


def filter_by_education_level(results: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Return results whose parental education level is one of ``levels``."""
    return results.filter(col(EDUCATION_LEVEL_COL).isin(list(levels)))


def filter_unprepared_high_scorers(
    results: DataFrame, genders: Sequence[str], threshold: int = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return results for the given genders with a math score above ``threshold`` and no preparation course."""
    return results.filter(
        col("gender").isin(list(genders))
        & (col(PREP_COURSE_COL) == "none")
        & (col("math_score") > threshold)
    )


def join_parent_salary(results: DataFrame, demographics: DataFrame) -> DataFrame:
    """The math and reading score of each result whose level the lookup has, with that level's city and salary."""
    enriched_results = join_lookup(results, demographics, EDUCATION_LEVEL_COL)
    return enriched_results.select(
        EDUCATION_LEVEL_COL, "city", "avg_salary_pln", "math_score", "reading_score"
    )


def aggregate_score_totals(
    results: DataFrame, *group_cols: str, subjects: Sequence[str] = SUBJECTS
) -> DataFrame:
    """Compute ``row_count`` and each subject's ``<subject>_sum`` and ``<subject>_count`` per group.

    These measures are additive, so every report below can be built from totals at its own or any finer grain. The
    lookup is then joined to a few aggregated rows rather than to every result, and one scan can feed several reports.
    """
    return results.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        *(F.sum(f"{subject}_score").alias(f"{subject}_sum") for subject in subjects),
        *(count(f"{subject}_score").alias(f"{subject}_count") for subject in subjects),
    )


def mean_score(subject: str) -> Column:
    """Return an aggregate over ``aggregate_score_totals`` output for a subject's mean, rounded to one decimal."""
    return rounded_mean(F.sum(f"{subject}_sum"), F.sum(f"{subject}_count"), 1)


def count_by_education_level(totals: DataFrame) -> DataFrame:
    """Count results per education level from the output of ``aggregate_score_totals``."""
    return totals.groupBy(EDUCATION_LEVEL_COL).agg(F.sum("row_count").alias("count"))


def sum_math_scores(totals: DataFrame) -> DataFrame:
    """Sum math scores per education level and gender from the output of ``aggregate_score_totals``."""
    return totals.groupBy(EDUCATION_LEVEL_COL, "gender").agg(
        F.sum("math_sum").alias("Total_Math")
    )


def average_scores_by_salary(placed_totals: DataFrame) -> DataFrame:
    """Mean math and reading scores per city and salary, from totals joined to the lookup."""
    return placed_totals.groupBy("city", "avg_salary_pln").agg(
        mean_score("math").alias("Avg_Math_Score"),
        mean_score("reading").alias("Avg_Reading_Score"),
    )


def compare_regions(placed_totals: DataFrame) -> DataFrame:
    """Compute mean math score, mean salary and math score count per region from totals joined to the lookup."""
    salary_sum = F.sum(col("avg_salary_pln").cast("decimal(19,0)") * col("row_count"))
    return placed_totals.groupBy("voivodeship", "city").agg(
        mean_score("math").alias("Avg_Math_Score"),
        rounded_mean(salary_sum.cast("double"), F.sum("row_count"), 0).alias(
            "Avg_Salary_PLN"
        ),
        F.sum("math_count").alias("Student_Count"),
    )


def rank_regions(results: DataFrame, demographics: DataFrame) -> DataFrame:
    """Build the regional report for any results DataFrame, sorted by mean math score descending."""
    report = compare_regions(
        join_lookup(
            aggregate_score_totals(results, EDUCATION_LEVEL_COL),
            demographics,
            EDUCATION_LEVEL_COL,
        )
    )
    return report.orderBy(desc("Avg_Math_Score"), "voivodeship", "city")


def score_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four label columns and three score columns needed for performance analysis."""
    return read_dataset(spark, data_dir, "student_results").select(
        *LABEL_COLS, *SCORE_COLS
    )


def education_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per parental education level, sorted by count descending."""
    totals = aggregate_score_totals(
        read_dataset(spark, data_dir, "student_results"), EDUCATION_LEVEL_COL
    )
    return count_by_education_level(totals).orderBy(desc("count"), EDUCATION_LEVEL_COL)


def math_total_by_education_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum math scores per parental education level and gender, sorted by level and sum, both descending."""
    totals = aggregate_score_totals(
        read_dataset(spark, data_dir, "student_results"), EDUCATION_LEVEL_COL, "gender"
    )
    return sum_math_scores(totals).orderBy(
        desc(EDUCATION_LEVEL_COL), desc("Total_Math"), "gender"
    )


def higher_education_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results of students whose parents hold a bachelor's or master's degree."""
    return filter_by_education_level(
        read_dataset(spark, data_dir, "student_results"), HIGHER_DEGREES
    )


def high_scorers_without_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results for female and male students who scored above 80 in math without a preparation course."""
    return filter_unprepared_high_scorers(
        read_dataset(spark, data_dir, "student_results"), ["female", "male"]
    )


def students_with_parent_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each result's math and reading score beside the city and mean salary of the parents' education level."""
    results = read_dataset(spark, data_dir, "student_results")
    return join_parent_salary(
        results, read_dataset(spark, data_dir, "parent_demographics")
    )


def salary_vs_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean math and reading scores per city and parental salary, lowest salary first."""
    totals = aggregate_score_totals(
        read_dataset(spark, data_dir, "student_results"), EDUCATION_LEVEL_COL
    )
    enriched_totals = join_lookup(
        totals,
        read_dataset(spark, data_dir, "parent_demographics"),
        EDUCATION_LEVEL_COL,
    )
    return average_scores_by_salary(enriched_totals).orderBy("avg_salary_pln", "city")


def regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each voivodeship and city by mean math score, with its mean parental salary and math score count."""
    results = read_dataset(spark, data_dir, "student_results")
    return rank_regions(results, read_dataset(spark, data_dir, "parent_demographics"))
