"""Summary tables for the student dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, least, lit, percentile

from scoretape.operators.joins import join_lookup
from scoretape.operators.reshape import union_by_name
from scoretape.plans.students import reports
from scoretape.plans.students.columns import (
    MAX_SCORE,
    LABEL_COLS,
    EDUCATION_LEVEL_COL,
    SUBJECTS,
    unpivot_scores,
)
from scoretape.session import materialize
from scoretape.sources.datasets import read_dataset
from scoretape.warehouse import Warehouse

SUMMARY_KEYS = {
    "education_counts": (EDUCATION_LEVEL_COL,),
    "math_totals": (EDUCATION_LEVEL_COL, "gender"),
    "salary_vs_scores": ("city", "avg_salary_pln"),
    "regional_report": ("voivodeship", "city"),
}


def refresh_summaries(
    results: DataFrame, demographics: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Overwrite the four summary tables from a single scan of the results, and return their row counts."""
    totals = materialize(
        reports.aggregate_score_totals(
            results, EDUCATION_LEVEL_COL, "gender", subjects=["math", "reading"]
        )
    )
    enriched_totals = join_lookup(totals, demographics, EDUCATION_LEVEL_COL)
    return warehouse.overwrite_all(
        {
            "education_counts": reports.count_by_education_level(totals),
            "math_totals": reports.sum_math_scores(totals),
            "salary_vs_scores": reports.average_scores_by_salary(enriched_totals),
            "regional_report": reports.compare_regions(enriched_totals),
        }
    )


def read_summaries_long(warehouse: Warehouse) -> DataFrame:
    """Read the summary tables in long format, with one row per summary, group and measure."""
    return union_by_name(
        _unpivot_summary(warehouse.read(name), name, key_cols)
        for name, key_cols in SUMMARY_KEYS.items()
    )


def _unpivot_summary(
    summary: DataFrame, summary_name: str, key_cols: tuple[str, ...]
) -> DataFrame:
    measure_cols = [column for column in summary.columns if column not in key_cols]
    second_key = col(key_cols[1]) if len(key_cols) > 1 else lit(None)
    wide_summary = summary.select(
        lit(summary_name).alias("summary"),
        col(key_cols[0]).cast("string").alias("key_1"),
        second_key.cast("string").alias("key_2"),
        *(col(measure).cast("double") for measure in measure_cols),
    )
    return wide_summary.unpivot(
        ["summary", "key_1", "key_2"], measure_cols, "measure", "amount"
    )


def build_filter_cube(results: DataFrame) -> DataFrame:
    """Compute row counts and mean scores for every combination of the four label filters, with subtotals.

    ``rolled_up`` is the grouping ID, with one bit set per rolled-up label. It distinguishes a subtotal from a null
    label. The cube runs on pre-aggregated totals to avoid expanding every input row into 16 grouping sets.
    """
    cube = reports.aggregate_score_totals(results, *LABEL_COLS).cube(*LABEL_COLS)
    measures = {"row_count": F.sum("row_count")} | {
        f"avg_{subject}": reports.mean_score(subject) for subject in SUBJECTS
    }
    totals = cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    return totals.select("rolled_up", *LABEL_COLS, *measures)


def compute_score_histogram(
    results: DataFrame, group_col: str, bin_width: int = 10
) -> DataFrame:
    """Compute the count and share of valid scores per subject, group and bin. The top bin includes ``MAX_SCORE``."""
    capped_score = least("score", lit(MAX_SCORE - 1))
    bin_start = (capped_score - capped_score % bin_width).alias("band_start")
    bin_counts = (
        unpivot_scores(results, group_col)
        .groupBy("subject", group_col, bin_start)
        .agg(count("*").alias("score_count"))
    )
    group_size = F.sum("score_count").over(Window.partitionBy("subject", group_col))
    return bin_counts.withColumn("share", col("score_count") / group_size)


def compute_box_plot_stats(results: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact min, max and quartiles per group and subject from a histogram of at most 101 scores."""
    histogram = (
        unpivot_scores(results, group_col)
        .groupBy(group_col, "subject", "score")
        .agg(count("*").alias("uses"))
    )
    quartiles = percentile("score", [0.25, 0.5, 0.75], col("uses"))
    return histogram.groupBy(group_col, "subject").agg(
        F.sum("uses").alias("score_count"),
        F.min("score").alias("lowest"),
        quartiles[0].alias("q1"),
        quartiles[1].alias("median"),
        quartiles[2].alias("q3"),
        F.max("score").alias("highest"),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the dashboard's four summary tables and read them back in long format."""
    warehouse = Warehouse.for_job(spark, "dashboard", data_dir)
    results = read_dataset(spark, data_dir, "student_results")
    refresh_summaries(
        results, read_dataset(spark, data_dir, "parent_demographics"), warehouse
    )
    return read_summaries_long(warehouse)


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and mean scores for every combination of the dashboard's four filters."""
    return build_filter_cube(read_dataset(spark, data_dir, "student_results"))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's score distribution by gender, in ten-point bins."""
    return compute_score_histogram(
        read_dataset(spark, data_dir, "student_results"), "gender"
    )


def score_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact box plot statistics per parental education level and subject."""
    return compute_box_plot_stats(
        read_dataset(spark, data_dir, "student_results"), EDUCATION_LEVEL_COL
    )
