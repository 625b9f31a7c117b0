"""Post-exam reports on upload delays, result corrections and resit score changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    lit,
    percentile,
    struct,
    when,
)

from scoretape.functions.text import normalize_label
from scoretape.operators.versions import latest_per_key
from scoretape.plans.students.columns import (
    LABEL_COLS,
    LATE_AFTER_DAYS,
    PREP_COURSE_COL,
    RESULT_VERSION_COLS,
    SCORE_COLS,
    EXAM_KEY_COLS,
    SUBJECTS,
    deduplicate_records,
    upload_delay_days,
    valid_score,
)
from scoretape.sources.datasets import read_dataset


def summarise_upload_delays(
    results: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Compute each school's result count, late count, and median, p90 and maximum upload delay in days.

    Records are deduplicated first. Percentiles are exact and computed from a histogram whose size is bounded by
    the date range.
    """
    complete_results = results.dropna(subset=["school_id", "exam_date"])
    records = deduplicate_records(
        complete_results, "school_id", upload_delay_days().alias("delay")
    )
    histogram = records.groupBy("school_id", "delay").agg(count("*").alias("uses"))
    percentiles = percentile("delay", [0.5, 0.9], col("uses"))
    return histogram.groupBy("school_id").agg(
        F.sum("uses").alias("result_count"),
        F.sum(when(col("delay") > late_after_days, col("uses")).otherwise(0)).alias(
            "late_count"
        ),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
        F.max("delay").alias("longest_days"),
    )


def find_corrections(results: DataFrame) -> DataFrame:
    """Return the first and latest record IDs and changed columns per student and exam date with multiple records."""
    compared_cols = ("school_id", *LABEL_COLS, *SCORE_COLS)
    record = struct(*RESULT_VERSION_COLS, *compared_cols)
    version_pairs = (
        results.dropna(subset=EXAM_KEY_COLS)
        .groupBy(*EXAM_KEY_COLS)
        .agg(F.min(record).alias("old"), F.max(record).alias("new"))
    )
    old, new = col("old"), col("new")
    changed_cols = [
        when(~old[name].eqNullSafe(new[name]), name) for name in compared_cols
    ]
    return version_pairs.filter(old.record_id != new.record_id).select(
        *EXAM_KEY_COLS,
        old.record_id.alias("first_record_id"),
        new.record_id.alias("latest_record_id"),
        new.uploaded_at.alias("corrected_at"),
        concat_ws(",", *changed_cols).alias("changed_columns"),
    )


def compute_resit_changes(results: DataFrame, label_col: str) -> DataFrame:
    """Compare students' first and last exam scores, per subject and normalized ``label_col`` at the last attempt.

    Uses the latest version of each attempt. A student is included only for subjects where both scores are valid.
    """
    versions = results.dropna(subset=EXAM_KEY_COLS).select(
        *EXAM_KEY_COLS, *RESULT_VERSION_COLS, label_col, *SCORE_COLS
    )
    attempt = struct("exam_date", label_col, *SCORE_COLS)
    resit_students = (
        latest_per_key(versions, EXAM_KEY_COLS, RESULT_VERSION_COLS)
        .groupBy("student_id")
        .agg(F.min(attempt).alias("first"), F.max(attempt).alias("last"))
        .filter(col("first.exam_date") < col("last.exam_date"))
    )
    subject_scores = inline(array(*map(_first_and_last_scores, SUBJECTS, SCORE_COLS)))
    scores = resit_students.select(
        normalize_label(col("last")[label_col]).alias(label_col), subject_scores
    )
    score_change = col("last_score") - col("first_score")
    return (
        scores.filter(score_change.isNotNull())
        .groupBy(label_col, "subject")
        .agg(
            count("*").alias("student_count"),
            count_if(score_change > 0).alias("improved_count"),
            avg("first_score").alias("mean_first"),
            avg(score_change).alias("mean_change"),
        )
    )


def _first_and_last_scores(subject: str, score: str) -> Column:
    first_score, last_score = (
        valid_score(f"{attempt}.{score}").alias(f"{attempt}_score")
        for attempt in ("first", "last")
    )
    return struct(lit(subject).alias("subject"), first_score, last_score)


def school_upload_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload delay statistics per school, to identify schools whose reports are still incomplete."""
    return summarise_upload_delays(read_dataset(spark, data_dir, "student_results"))


def student_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected exam results and their changed columns, which the merged history does not retain."""
    return find_corrections(read_dataset(spark, data_dir, "student_results"))


def student_resit_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return score changes between students' first and last attempts, by preparation course and subject."""
    return compute_resit_changes(
        read_dataset(spark, data_dir, "student_results"), PREP_COURSE_COL
    )
