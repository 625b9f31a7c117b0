"""Data quality checks for exam results, including lookup join coverage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    when,
    xxhash64,
)

from scoretape.functions.numbers import count_true
from scoretape.functions.text import normalize_label
from scoretape.operators.joins import join_lookup
from scoretape.operators.summaries import profile_columns
from scoretape.plans.students.columns import (
    LABEL_COLS,
    EDUCATION_LEVEL_COL,
    SCORE_COLS,
    deduplicate_records,
    is_valid_score,
)
from scoretape.session import ScratchSpace
from scoretape.sources.datasets import read_dataset
from scoretape.warehouse import Warehouse

CLEAN_TABLE = "results_clean"
QUARANTINE_TABLE = "results_quarantine"


class ReconciliationError(RuntimeError):
    """Raised when the clean and quarantine tables together do not contain every record exactly once."""


def compute_level_coverage(results: DataFrame, demographics: DataFrame) -> DataFrame:
    """Classify each education level in either table as ``matched``, ``unused`` or ``lost``, and count its results."""
    level_counts = results.groupBy(EDUCATION_LEVEL_COL).agg(
        count("*").alias("student_rows")
    )
    lookup_levels = demographics.select(
        EDUCATION_LEVEL_COL, "city", lit(True).alias("listed")
    )
    status = (
        when(col("listed").isNull(), "lost")
        .when(col("student_rows").isNull(), "unused")
        .otherwise("matched")
    )
    return level_counts.join(lookup_levels, EDUCATION_LEVEL_COL, "full").select(
        EDUCATION_LEVEL_COL,
        status.alias("status"),
        "city",
        coalesce("student_rows", lit(0)).alias("student_rows"),
    )


def find_label_variants(results: DataFrame) -> DataFrame:
    """List each ``spelling`` that normalization changes, per label column, with its normalized form and row count."""
    label_values = results.unpivot([], list(LABEL_COLS), "column_name", "spelling")
    spelling_counts = label_values.groupBy("column_name", "spelling").agg(
        count("*").alias("row_count")
    )
    normalized = spelling_counts.select(
        "column_name",
        "spelling",
        normalize_label(col("spelling")).alias("tidied"),
        "row_count",
    )
    return normalized.filter(~col("spelling").eqNullSafe(col("tidied")))


def flag_invalid_results(results: DataFrame, demographics: DataFrame) -> DataFrame:
    """Normalize labels and add ``problems``, a comma-separated list of failed rules that is empty for valid rows."""
    columns = ["record_id", "student_id", *LABEL_COLS, *SCORE_COLS]
    normalized = results.select(*columns).withColumns(
        {name: normalize_label(col(name)) for name in LABEL_COLS}
    )
    known_levels = demographics.select(EDUCATION_LEVEL_COL, lit(True).alias("known"))
    rules = {
        "no_student": col("student_id").isNull(),
        "unknown_level": col("known").isNull(),
        "missing_score": count_true(col(name).isNull() for name in SCORE_COLS) > 0,
        "score_range": count_true(~is_valid_score(name) for name in SCORE_COLS) > 0,
    }
    failed_rules = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return join_lookup(normalized, known_levels, EDUCATION_LEVEL_COL, "left").select(
        *columns, failed_rules.alias("problems")
    )


def validate_results(
    results: DataFrame, demographics: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the clean and quarantine tables, reconcile them against the source, and return their union.

    The results are read, deduplicated, counted and validated once. Both tables are written from that output.
    """
    source_totals = Observation()
    records = deduplicate_records(
        results, "student_id", *LABEL_COLS, *SCORE_COLS
    ).observe(source_totals, *control_totals())
    is_clean = col("problems") == ""
    with ScratchSpace(warehouse.spark) as scratch:
        flagged = scratch.store(flag_invalid_results(records, demographics))
        clean = flagged.filter(is_clean).drop("problems")
        quarantined = flagged.filter(~is_clean)
        warehouse.overwrite_all({CLEAN_TABLE: clean, QUARANTINE_TABLE: quarantined})
    stored = (
        warehouse.read(CLEAN_TABLE)
        .withColumn("problems", lit(""))
        .unionByName(warehouse.read(QUARANTINE_TABLE))
    )
    check_control_totals(source_totals.get, stored)
    return stored


def control_totals() -> list[Column]:
    """Return aggregates for the ``records`` count and a 64-bit ``checksum`` of record IDs. Neither needs a shuffle."""
    return [
        count("*").alias("records"),
        bit_xor(xxhash64("record_id")).alias("checksum"),
    ]


def check_control_totals(expected: Mapping[str, int | None], stored: DataFrame) -> None:
    """Raise unless ``stored`` matches ``expected``, the ``control_totals`` of the deduplicated source records."""
    actual = stored.agg(*control_totals()).first().asDict()
    if actual != expected:
        raise ReconciliationError(
            f"the {actual['records']} stored rows are not the {expected['records']} delivered records"
        )


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which results the lookup join drops and which lookup rows are unused."""
    results = read_dataset(spark, data_dir, "student_results")
    return compute_level_coverage(
        results, read_dataset(spark, data_dir, "parent_demographics")
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the manually entered variants of each label, which form separate report groups unless normalized."""
    return find_label_variants(read_dataset(spark, data_dir, "student_results"))


def students_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the four label columns and three score columns, as an alternative to inspecting every row."""
    return profile_columns(
        read_dataset(spark, data_dir, "student_results"), [*LABEL_COLS, *SCORE_COLS]
    )


def students_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize labels and split the results into a clean table and a quarantine table with failure reasons."""
    return validate_results(
        read_dataset(spark, data_dir, "student_results"),
        read_dataset(spark, data_dir, "parent_demographics"),
        Warehouse.for_job(spark, "validation", data_dir),
    )
