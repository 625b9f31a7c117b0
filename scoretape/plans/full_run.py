"""Resumable end-to-end pipeline for a shared cluster that may shut down at any time."""

from __future__ import annotations

import hashlib
import logging
import re
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scoretape.markers import find_markers, set_marker
from scoretape.plans.market.bars import DEFAULT_AS_OF
from scoretape.plans.market.refresh import MARKET_TABLE, refresh_market
from scoretape.plans.students import reports
from scoretape.plans.students.columns import LABEL_COLS, SCORE_COLS
from scoretape.plans.students.dashboard import refresh_summaries
from scoretape.plans.uploads.load import STUDENT_TABLE, load_csv
from scoretape.sources.datasets import read_dataset
from scoretape.sources.prices import RecordedPriceSource
from scoretape.sources.uploads import open_uploads
from scoretape.warehouse import Warehouse

log = logging.getLogger(__name__)

_PROGRESS_PATH = "_progress/full_run"


def run_loads(
    data_dir: str, warehouse: Warehouse, as_of: date, stop_after: str | None = None
) -> DataFrame:
    """Build the student table, then the market table, and return the schema's tables with their row counts.

    A progress marker in the schema directory records how many tables are complete for this input and ``as_of``.
    A restarted run does not depend on the catalog: it recovers the completed tables from storage and builds the rest.
    The marker is removed on completion, so the next run reloads its input. If ``stop_after`` is set, the run stops
    after that table.
    """
    spark = warehouse.spark

    def build_students() -> None:
        load_csv(open_uploads(spark, data_dir, "student_csv_files"), warehouse)

    def build_market() -> None:
        source = RecordedPriceSource(read_dataset(spark, data_dir, "market_responses"))
        refresh_market(
            read_dataset(spark, data_dir, "watchlist"), as_of, source, warehouse
        )

    builders = {STUDENT_TABLE: build_students, MARKET_TABLE: build_market}
    warehouse.recover_tables()
    progress_path = f"{warehouse.folder()}/{_PROGRESS_PATH}"
    run_id = hashlib.sha256(f"{as_of} {data_dir}".encode()).hexdigest()[:16]
    completed_count = _count_completed_tables(warehouse, run_id)
    for step, (table, build) in enumerate(builders.items(), 1):
        if step <= completed_count and warehouse.exists(table):
            log.info("%s is already built for this run", table)
        else:
            build()
            set_marker(
                spark,
                progress_path,
                f"{run_id}-{step}" if step < len(builders) else None,
            )
        if table == stop_after:
            break
    log.info("schemas in the catalog: %s", warehouse.schemas())
    return warehouse.row_counts()


def _count_completed_tables(warehouse: Warehouse, run_id: str) -> int:
    for marker in find_markers(
        warehouse.spark, warehouse.folder(), _PROGRESS_PATH
    ).values():
        marker_run_id, completed_count = marker.split("-")
        if marker_run_id == run_id:
            return int(completed_count)
        # Clear the other run's marker: this run is about to overwrite the tables it marks as complete.
        set_marker(warehouse.spark, f"{warehouse.folder()}/{_PROGRESS_PATH}", None)
    return 0


def run_everything(data_dir: str, warehouse: Warehouse, as_of: date) -> DataFrame:
    """Run both loads, write the student reports and dashboard summaries, and return each table's row count."""
    run_loads(data_dir, warehouse, as_of)
    students = warehouse.read(STUDENT_TABLE)
    demographics = read_dataset(warehouse.spark, data_dir, "parent_demographics")
    refresh_summaries(students, demographics, warehouse)
    warehouse.overwrite_all(
        {
            "score_columns": students.select(*LABEL_COLS, *SCORE_COLS),
            "higher_education_students": reports.filter_by_education_level(
                students, reports.HIGHER_DEGREES
            ),
            "female_high_scorers": reports.filter_unprepared_high_scorers(
                students, ["female"]
            ),
            "male_high_scorers": reports.filter_unprepared_high_scorers(
                students, ["male"]
            ),
            "students_with_parent_salary": reports.join_parent_salary(
                students, demographics
            ),
        }
    )
    return warehouse.row_counts()


def full_run_restart(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Simulate a cluster restart: stop after the student table, resume from storage alone, and return row counts."""
    warehouse = Warehouse.fresh(spark, "full_run")
    run_loads(data_dir, warehouse, as_of, stop_after=STUDENT_TABLE)
    # Use a new schema name over the same directory to simulate the empty catalog of a new application.
    return run_loads(
        data_dir, replace(warehouse, schema=f"{warehouse.schema}_restarted"), as_of
    )


def shared_cluster_run(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Run the loads, reports and dashboard in a per-user schema, using only the DataFrame and SQL APIs."""
    user = re.sub(
        "[^a-z0-9]", "_", spark.sql("SELECT lower(current_user())").first()[0]
    )
    return run_everything(
        data_dir, Warehouse.for_job(spark, f"user_{user}", data_dir), as_of
    )
