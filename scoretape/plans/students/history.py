"""Exam result history, maintained with incremental upserts instead of full reloads."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scoretape.functions.dates import start_of_day
from scoretape.operators.versions import MergeReport, VersionedTable
from scoretape.plans.students.columns import RESULT_VERSION_COLS, EXAM_KEY_COLS
from scoretape.sources.datasets import read_dataset
from scoretape.warehouse import Warehouse

NULL_KEY_TABLE = "results_without_key"


def result_history(warehouse: Warehouse) -> VersionedTable:
    """Return the table holding the latest result per student and exam date, partitioned by exam date."""
    return VersionedTable(
        warehouse,
        "results",
        EXAM_KEY_COLS,
        RESULT_VERSION_COLS,
        partition="day",
        partition_from="exam_date",
    )


def merge_results(
    batch: DataFrame, batch_name: str, warehouse: Warehouse
) -> MergeReport:
    """Upsert new and corrected results into the history table.

    Rows with a null student ID or exam date are quarantined in the ``batch_name`` partition, so replaying a batch
    under the same name is idempotent for both tables.
    """

    def quarantine(null_key_rows: DataFrame) -> None:
        warehouse.replace_partitions(
            NULL_KEY_TABLE,
            null_key_rows.withColumn("batch_name", lit(batch_name)),
            "batch_name",
        )

    return result_history(warehouse).merge(batch, quarantine)


def students_upsert(
    spark: SparkSession,
    data_dir: str,
    delayed_from: date = date(2024, 3, 1),
    delayed_until: date = date(2024, 6, 1),
) -> DataFrame:
    """Build the history from three upload batches, with the middle batch arriving last and then being replayed."""
    results = read_dataset(spark, data_dir, "student_results")
    is_early = col("uploaded_at") < start_of_day(delayed_from)
    is_recent = col("uploaded_at") >= start_of_day(delayed_until)
    batch_filters = {
        "early": is_early,
        "recent": is_recent,
        "delayed": ~is_early & ~is_recent,
    }
    warehouse = Warehouse.fresh(spark, "result_history")
    for batch_name in ("early", "recent", "delayed", "delayed"):
        merge_results(results.filter(batch_filters[batch_name]), batch_name, warehouse)
    return result_history(warehouse).read()
