"""Tests for the tables that jobs write, including reruns and recovery from interruptions."""

import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

import scoretape
from scoretape.functions.text import normalize_label
from scoretape.operators.versions import MergeReport
from scoretape.plans import full_run
from scoretape.plans.market import history as market_history
from scoretape.plans.students import dashboard, history, quality
from scoretape.plans.students.columns import EDUCATION_LEVEL_COL, STUDENT_SCHEMA
from scoretape.plans.uploads.load import students_csv_load
from scoretape.sources.datasets import read_dataset
from tests.helpers import make_dataset_df, rows

AS_OF = date(2024, 6, 17)


@pytest.fixture
def results(spark, data_dirs):
    return read_dataset(spark, data_dirs["awkward"], "student_results")


@pytest.fixture
def demographics(spark, data_dirs):
    return read_dataset(spark, data_dirs["awkward"], "parent_demographics")


def test_dashboard_refresh_writes_one_table_per_summary_and_is_idempotent(
    results, demographics, warehouse
):
    dashboard.refresh_summaries(results, demographics, warehouse)
    first_run_rows = rows(dashboard.read_summaries_long(warehouse))
    dashboard.refresh_summaries(results, demographics, warehouse)
    assert rows(dashboard.read_summaries_long(warehouse)) == first_run_rows
    assert {table: warehouse.read(table).columns for table in warehouse.tables()} == {
        "education_counts": [EDUCATION_LEVEL_COL, "count"],
        "math_totals": [EDUCATION_LEVEL_COL, "gender", "Total_Math"],
        "salary_vs_scores": [
            "city",
            "avg_salary_pln",
            "Avg_Math_Score",
            "Avg_Reading_Score",
        ],
        "regional_report": [
            "voivodeship",
            "city",
            "Avg_Math_Score",
            "Avg_Salary_PLN",
            "Student_Count",
        ],
    }


def test_validation_excludes_invalid_rows_from_clean_table(
    results, demographics, warehouse
):
    quality.validate_results(results, demographics, warehouse)
    clean_df = warehouse.read(quality.CLEAN_TABLE)
    quarantine_df = warehouse.read(quality.QUARANTINE_TABLE)
    assert rows(
        quality.flag_invalid_results(clean_df, demographics)
        .select("problems")
        .distinct()
    ) == [("",)]
    assert quarantine_df.where("problems = ''").isEmpty()


@pytest.mark.parametrize(
    "stored_ids", [[1], [1, 1], [1, 2, 2], [1, 2, 3], [1, 3], [1, 2, 3, 3]]
)
def test_reconciliation_detects_missing_duplicate_or_unexpected_records(
    spark, stored_ids
):
    source_df, stored_df = (
        spark.tvf.explode(lit(ids)).toDF("record_id") for ids in ([1, 1, 2], stored_ids)
    )
    expected_totals = (
        source_df.distinct().agg(*quality.control_totals()).first().asDict()
    )
    quality.check_control_totals(expected_totals, source_df.distinct())
    with pytest.raises(quality.ReconciliationError):
        quality.check_control_totals(expected_totals, stored_df)


def test_normalize_label_is_idempotent(results):
    normalized = normalize_label(col(EDUCATION_LEVEL_COL))
    assert results.where(~normalized.eqNullSafe(normalize_label(normalized))).isEmpty()


def test_null_key_results_are_quarantined_once(results, warehouse):
    batches = {
        "low": results.where("record_id < 300"),
        "high": results.where("record_id >= 300"),
    }
    for batch_name in ("low", "high", "low"):
        history.merge_results(batches[batch_name], batch_name, warehouse)
    null_key_df = results.where("student_id IS NULL OR exam_date IS NULL").distinct()
    assert rows(warehouse.read(history.NULL_KEY_TABLE).drop("batch_name")) == rows(
        null_key_df
    )


def make_result_record(record_id, student_id, exam_date=date(2024, 1, 8), **overrides):
    """Build a synthetic student result record."""
    key = {"student_id": student_id, "exam_date": exam_date}
    return {
        "record_id": record_id,
        **key,
        "uploaded_at": datetime(2024, 1, 9),
        **overrides,
    }


def test_merge_scans_batch_once_for_history_and_quarantine(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    history.merge_results(
        make_dataset_df(spark, "student_results", [make_result_record(1, 1)]),
        "first",
        warehouse,
    )
    batch_df = make_dataset_df(
        spark,
        "student_results",
        [
            make_result_record(2, 1),
            make_result_record(3, 2),
            make_result_record(4, None),
        ],
    )
    assert history.merge_results(
        batch_df.mapInArrow(count_rows, batch_df.schema), "second", warehouse
    ) == MergeReport(1, 1)
    assert rows(
        warehouse.read(history.NULL_KEY_TABLE).select("record_id", "batch_name")
    ) == [(4, "second")]
    assert rows_read.value == 3


def test_null_key_results_drop_only_exact_duplicates(spark, warehouse):
    null_key_rows = [
        make_result_record(1, None, math_score=5),
        make_result_record(1, None, reading_score=5),
        make_result_record(2, None, gender=""),
        make_result_record(2, None),
        make_result_record(3, 7, None),
        make_result_record(4, 7, None),
        make_result_record(None, None, None, uploaded_at=None),
    ]
    batches = {
        "first": null_key_rows * 2,
        "empty": [],
        "keyless": null_key_rows * 2,
        "mixed": [*null_key_rows, make_result_record(5, 7)] * 2,
    }
    reports = [
        history.merge_results(
            make_dataset_df(spark, "student_results", batches[name]), name, warehouse
        )
        for name in batches
    ]
    assert reports == [MergeReport(0, 0)] * 3 + [MergeReport(1, 0)]
    quarantine_df = warehouse.read(history.NULL_KEY_TABLE)
    assert rows(quarantine_df.drop("batch_name")) == rows(
        make_dataset_df(spark, "student_results", null_key_rows * 3)
    )
    assert rows(history.result_history(warehouse).read()) == rows(
        make_dataset_df(spark, "student_results", [make_result_record(5, 7)])
    )


def test_merge_bars_returns_history_row_count(spark, data_dirs, warehouse):
    bars_df = read_dataset(spark, data_dirs["awkward"], "market_bars")
    batches = [
        bars_df.where(col("ticker") == ticker) for ticker in ("FLAT", "ALONE", "FLAT")
    ]
    assert [market_history.merge_bars(batch_df, warehouse) for batch_df in batches] == [
        95,
        96,
        96,
    ]
    assert (
        market_history.merge_bars(bars_df, warehouse, rows_before=96)
        == warehouse.read("bars").count()
    )


def test_restarted_run_skips_completed_table_and_builds_remaining(
    spark, data_dirs, warehouse, monkeypatch
):
    def interrupt_run(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(full_run, "refresh_market", interrupt_run)
        full_run.run_loads(data_dirs["sf0.001"], warehouse, AS_OF)
    assert warehouse.tables() == ["students"]
    student_files = warehouse.read("students").inputFiles()

    # Use an unregistered schema to simulate a new application, whose catalog would not contain the old one.
    warehouse = replace(
        warehouse, spark=spark.newSession(), schema=f"{warehouse.schema}_forgotten"
    )
    table_counts = rows(full_run.run_loads(data_dirs["sf0.001"], warehouse, AS_OF))
    assert [table for table, _ in table_counts] == ["global_market_data", "students"]
    assert warehouse.read("students").inputFiles() == student_files

    next_day_counts = rows(
        full_run.run_loads(data_dirs["sf0.001"], warehouse, date(2024, 6, 18))
    )
    assert warehouse.read("students").inputFiles() != student_files
    assert next_day_counts[1] == table_counts[1]


def test_table_is_rebuilt_after_interrupted_write(data_dirs, warehouse):
    warehouse.ensure_table("students", STUDENT_SCHEMA)
    assert all(
        row_count > 0
        for _, row_count in rows(
            full_run.run_loads(data_dirs["sf0.001"], warehouse, AS_OF)
        )
    )


def test_interrupted_rebuild_invalidates_earlier_run(
    spark, data_dirs, warehouse, monkeypatch
):
    def truncate_table_and_interrupt(*args):
        warehouse.overwrite("students", spark.createDataFrame([], STUDENT_SCHEMA))
        raise KeyboardInterrupt

    expected_counts = rows(
        full_run.run_loads(
            data_dirs["sf0.001"], warehouse, AS_OF, stop_after="students"
        )
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(full_run, "load_csv", truncate_table_and_interrupt)
        full_run.run_loads(
            data_dirs["sf0.001"], warehouse, date(2024, 6, 18), stop_after="students"
        )
    assert (
        rows(
            full_run.run_loads(
                data_dirs["sf0.001"], warehouse, AS_OF, stop_after="students"
            )
        )
        == expected_counts
    )


def test_rerun_after_completed_run_rebuilds_tables(data_dirs, warehouse):
    table_counts = rows(full_run.run_loads(data_dirs["awkward"], warehouse, AS_OF))
    student_files = warehouse.read("students").inputFiles()
    assert (
        rows(full_run.run_loads(data_dirs["awkward"], warehouse, AS_OF)) == table_counts
    )
    assert warehouse.read("students").inputFiles() != student_files


def test_shared_cluster_run_writes_both_loads_and_all_reports(spark, data_dirs):
    table_counts = dict(rows(full_run.shared_cluster_run(spark, data_dirs["sf0.001"])))
    students_pdf = students_csv_load(spark, data_dirs["sf0.001"]).toPandas()
    assert len(table_counts) == 11 and all(table_counts.values())
    assert (
        table_counts["students"] == table_counts["score_columns"] == len(students_pdf)
    )
    assert table_counts["education_counts"] == students_pdf[
        EDUCATION_LEVEL_COL
    ].nunique(dropna=False)
    gender_counts = students_pdf.query(
        "math_score > 80 and test_preparation_course == 'none'"
    ).gender.value_counts()
    assert (table_counts["female_high_scorers"], table_counts["male_high_scorers"]) == (
        gender_counts["female"],
        gender_counts["male"],
    )


def test_library_avoids_apis_unsupported_on_shared_clusters():
    for file in Path(scoretape.__file__).parent.rglob("*.py"):
        assert not re.search(
            r"\.(sparkContext|rdd|newSession|_j[a-z]+|_sc)\b", file.read_text("utf-8")
        ), file
