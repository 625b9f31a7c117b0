"""Streaming jobs that update student tables from uploads and exam results. Late data is never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    lit,
    try_divide,
    weekday,
)
from pyspark.sql.streaming import StreamingQuery

from scoretape.operators.joins import join_lookup
from scoretape.plans.students.columns import (
    LATE_AFTER_DAYS,
    EDUCATION_LEVEL_COL,
    STUDENT_SCHEMA,
    upload_delay_days,
    valid_score,
)
from scoretape.plans.students.reports import compare_regions, aggregate_score_totals
from scoretape.plans.uploads.load import typed_student_columns
from scoretape.session import ScratchSpace, run_concurrently
from scoretape.sources.datasets import SCHEMAS, read_dataset
from scoretape.sources.literals import create_literal_df
from scoretape.sources.uploads import UploadFolder, Uploads, UploadTable
from scoretape.streaming.replay import replay_as_stream
from scoretape.streaming.runner import StreamRunner
from scoretape.streaming.state import (
    update_running_totals,
    deduplicate_stream,
    large_state_settings,
)
from scoretape.warehouse import Warehouse

INGESTED_TABLE = "ingested_students"
REJECTED_TABLE = "ingested_rejected_files"
REGIONAL_TABLE = "live_regional_report"
WEEKLY_TABLE = "weekly_exam_summary"
WEEKLY_TOTALS_TABLE = "weekly_exam_totals"


def ingest_csv_uploads(files: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Append the student records of each incoming CSV file to a table exactly once, and record rejected files.

    ``files`` either has a ``file_text`` column or comes from ``stream_upload_folder``. Both tables are partitioned
    by batch ID, so a replayed batch overwrites its own rows.
    """

    def build_tables(uploads: Uploads, batch_id: int) -> dict[str, DataFrame]:
        scan = uploads.read_csv(STUDENT_SCHEMA)
        batch_id_col = lit(batch_id).cast("bigint").alias("batch_id")
        return {
            INGESTED_TABLE: scan.cells.select(
                "file_id", *typed_student_columns(), batch_id_col
            ),
            REJECTED_TABLE: scan.rejected.select("*", batch_id_col),
        }

    def write_batch(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        with ScratchSpace(warehouse.spark) as scratch:
            uploads = (
                UploadTable(batch_df)
                if "file_text" in batch_df.columns
                else UploadFolder.of_batch(batch_df, scratch)
            )
            outputs = build_tables(uploads, batch_id).items()
            writes = (
                partial(warehouse.replace_partitions, *output, "batch_id")
                for output in outputs
            )
            run_concurrently(warehouse.spark, *writes)

    empty_uploads = UploadTable(
        create_literal_df(files.sparkSession, [], SCHEMAS["student_csv_files"])
    )
    for table, df in build_tables(empty_uploads, 0).items():
        runner.warehouse.ensure_table(table, df.schema, "batch_id")
    return runner.start(INGESTED_TABLE, files, write_batch)


def ingested_students(warehouse: Warehouse) -> DataFrame:
    """Return the student records written so far by ``ingest_csv_uploads``."""
    return warehouse.read(INGESTED_TABLE).drop("batch_id")


def start_regional_report_stream(
    results: DataFrame, demographics: DataFrame, runner: StreamRunner
) -> StreamingQuery:
    """Maintain a regional report table that matches the batch report over all results received so far.

    The join runs before the aggregation, so the state has no more rows than the lookup table.
    """
    enriched_results = join_lookup(results, demographics, EDUCATION_LEVEL_COL)
    totals = aggregate_score_totals(
        enriched_results, "voivodeship", "city", "avg_salary_pln", subjects=["math"]
    )
    return runner.start_report(REGIONAL_TABLE, totals, compare_regions)


def follow_exam_weeks(
    results: DataFrame, runner: StreamRunner, late_after_days: int = LATE_AFTER_DAYS
) -> StreamingQuery:
    """Maintain a summary table with the result count, late upload count and mean math score per exam week.

    Redelivered results are deduplicated with no watermark, so the state keeps one small row per result.
    """
    exam_date = col("exam_date")
    records = results.filter(exam_date.isNotNull()).select(
        "record_id",
        date_sub(exam_date, weekday(exam_date)).alias("week_start"),
        (upload_delay_days() > late_after_days).alias("is_late"),
        valid_score("math_score").alias("math"),
    )

    def update_summary(
        new_records: DataFrame, batch_id: int, warehouse: Warehouse
    ) -> None:
        batch_totals = _aggregate_weekly_totals(new_records)
        totals = update_running_totals(
            warehouse, WEEKLY_TOTALS_TABLE, batch_totals, ["week_start"], batch_id
        )
        warehouse.overwrite(WEEKLY_TABLE, _build_weekly_summary(totals))

    runner.warehouse.ensure_table(
        WEEKLY_TABLE, _build_weekly_summary(_aggregate_weekly_totals(records)).schema
    )
    settings = large_state_settings(results.sparkSession)
    return runner.start(
        WEEKLY_TABLE, deduplicate_stream(records), update_summary, "append", settings
    )


def _aggregate_weekly_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("week_start").agg(
        count("*").alias("result_count"),
        count_if("is_late").alias("late_count"),
        F.sum("math").alias("math_sum"),
        count("math").alias("math_count"),
    )


def _build_weekly_summary(totals: DataFrame) -> DataFrame:
    avg_math = try_divide("math_sum", "math_count").alias("avg_math")
    return totals.select("week_start", "result_count", "late_count", avg_math)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all CSV uploads as a stream, restarting once midway, and return the new student table."""
    files = read_dataset(spark, data_dir, "student_csv_files").select(
        "file_id", "file_name", "file_text"
    )
    warehouse = Warehouse.fresh(spark, "upload_stream")
    replay_as_stream(files, ingest_csv_uploads, warehouse)
    return ingested_students(warehouse)


def stream_regional_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all exam results as a stream, restarting once midway, and return the regional report."""
    results = read_dataset(spark, data_dir, "student_results").select(
        EDUCATION_LEVEL_COL, "math_score"
    )
    demographics = read_dataset(spark, data_dir, "parent_demographics")
    warehouse = Warehouse.fresh(spark, "region_stream")
    replay_as_stream(
        results,
        lambda stream_df, runner: start_regional_report_stream(
            stream_df, demographics, runner
        ),
        warehouse,
    )
    return warehouse.read(REGIONAL_TABLE)


def stream_weekly_exam_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all exam results as a stream, restarting once midway, and return the weekly summary."""
    results = read_dataset(spark, data_dir, "student_results")
    warehouse = Warehouse.fresh(spark, "week_stream")
    replay_as_stream(
        results.select("record_id", "math_score", "exam_date", "uploaded_at"),
        follow_exam_weeks,
        warehouse,
    )
    return warehouse.read(WEEKLY_TABLE)
