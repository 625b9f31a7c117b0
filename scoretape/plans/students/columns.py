"""Schema, column definitions and score validation for exam results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, datediff, rank, row_number, when
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

EDUCATION_LEVEL_COL = "parental_level_of_education"
PREP_COURSE_COL = "test_preparation_course"
LABEL_COLS = ("gender", "lunch", EDUCATION_LEVEL_COL, PREP_COURSE_COL)
SUBJECTS = ("math", "reading", "writing")
SCORE_COLS = tuple(f"{subject}_score" for subject in SUBJECTS)

# A correction is a later version with the same exam key; a resit has the same student but a different exam date.
EXAM_KEY_COLS = ("student_id", "exam_date")
RESULT_VERSION_COLS = ("uploaded_at", "record_id")

MIN_SCORE = 0
MAX_SCORE = 100

# Exclusive thresholds for high scores and for late uploads (in days after the exam).
HIGH_SCORE_THRESHOLD = 80
LATE_AFTER_DAYS = 14

STUDENT_SCHEMA = StructType(
    [
        StructField("student_id", LongType()),
        *(StructField(name, StringType()) for name in LABEL_COLS),
        *(StructField(name, IntegerType()) for name in SCORE_COLS),
    ]
)


def is_valid_score(name: str) -> Column:
    return col(name).between(MIN_SCORE, MAX_SCORE)


def valid_score(name: str) -> Column:
    """Return the score, or null if it is out of range."""
    return when(is_valid_score(name), col(name))


def has_valid_scores() -> Column:
    math_valid, reading_valid, writing_valid = map(is_valid_score, SCORE_COLS)
    return math_valid & reading_valid & writing_valid


def upload_delay_days() -> Column:
    """Return the number of days between the exam and the upload of its result."""
    return datediff(col("uploaded_at").cast("date"), "exam_date")


def deduplicate_records(
    results: DataFrame, *columns: str | Column, within: str | None = None
) -> DataFrame:
    """Deduplicate by ``record_id``. Redelivered rows are exact duplicates, so only the selected columns are shuffled.

    If ``within`` names one of the columns, rows are partitioned by it and sorted by the others, so a downstream window
    with the same partitioning and ordering needs no extra shuffle or sort. That column must not have hot keys.
    """
    records = results.select("record_id", *columns)
    if within is None:
        return records.distinct()
    window = Window.partitionBy(within).orderBy(
        *records.drop(within, "record_id").columns, "record_id"
    )
    is_first_copy = row_number().over(window) == rank().over(window)
    return (
        records.withColumn("_is_first_copy", is_first_copy)
        .filter("_is_first_copy")
        .drop("_is_first_copy")
    )


def unpivot_scores(results: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the score columns to one row per valid score, with ``id_cols``, ``subject`` and ``score``."""
    wide_df = results.select(
        *id_cols,
        *(
            col(score_col).alias(subject)
            for subject, score_col in zip(SUBJECTS, SCORE_COLS)
        ),
    )
    return wide_df.unpivot(list(id_cols), list(SUBJECTS), "subject", "score").filter(
        is_valid_score("score")
    )
