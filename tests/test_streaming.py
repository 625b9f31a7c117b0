"""Test streams with shuffled batches of edge-case rows, restarts, and a crash between a write and its commit."""

import random
from collections import defaultdict
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from math import inf
from statistics import fmean

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scoretape import Warehouse
from scoretape.plans.students.reports import regional_report
from scoretape.plans.uploads.load import students_csv_load
from scoretape.sources.datasets import read_dataset, stream_dataset
from scoretape.streaming import market, students
from scoretape.streaming.runner import StreamRunner
from scoretape.streaming.state import deduplicate_stream
from tests import awkward
from tests.helpers import make_arrow_table, rows

RECORDS = awkward.build_datasets()


@dataclass(frozen=True)
class CrashingRunner(StreamRunner):
    def start(self, name, stream_df, process_batch, *args):
        def process_then_crash(*batch_args):
            process_batch(*batch_args)
            raise ConnectionError("made-up cluster stop")

        return super().start(name, stream_df, process_then_crash, *args)


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def run(dataset_name, job):
        shuffled = random.Random(1).sample(
            RECORDS[dataset_name], len(RECORDS[dataset_name])
        )

        def write_input_files(*parts):
            for part in parts:
                pq.write_table(
                    make_arrow_table(dataset_name, shuffled[part::4]),
                    tmp_path / f"{part}.parquet",
                )

        def run_stream(runner):
            job(
                stream_dataset(spark, str(tmp_path), dataset_name, files_per_batch=1),
                runner,
            ).awaitTermination()

        write_input_files(0)
        run_stream(StreamRunner(warehouse))
        write_input_files(1, 2, 3)
        with pytest.raises(StreamingQueryException, match="made-up cluster stop"):
            run_stream(CrashingRunner(warehouse))
        run_stream(StreamRunner(warehouse))

    return run


def test_each_upload_is_ingested_or_rejected_exactly_once(
    spark, data_dirs, warehouse, deliver
):
    deliver("student_csv_files", students.ingest_csv_uploads)
    ingested_df = students.ingested_students(warehouse)
    assert rows(ingested_df.drop("file_id")) == rows(
        students_csv_load(spark, data_dirs["awkward"])
    )
    rejected_df = warehouse.read(students.REJECTED_TABLE).select("file_id")
    expected_ids = [
        (file["file_id"],)
        for file in RECORDS["student_csv_files"]
        if file["file_text"] != awkward.HEADER
    ]
    assert (
        rows(ingested_df.select("file_id").distinct().union(rejected_df))
        == expected_ids
    )


def test_streaming_regional_report_matches_batch_report(
    spark, data_dirs, warehouse, deliver
):
    demographics_df = read_dataset(spark, data_dirs["awkward"], "parent_demographics")
    deliver(
        "student_results",
        lambda results_df, runner: students.start_regional_report_stream(
            results_df, demographics_df, runner
        ),
    )
    assert rows(warehouse.read(students.REGIONAL_TABLE)) == rows(
        regional_report(spark, data_dirs["awkward"])
    )


def test_weekly_summary_counts_each_record_once(warehouse, deliver):
    results_by_week = defaultdict(dict)
    for result in RECORDS["student_results"]:
        if exam_date := result.get("exam_date"):
            results_by_week[exam_date - timedelta(days=exam_date.weekday())][
                result["record_id"]
            ] = result
    expected = [
        (
            week,
            len(results),
            sum(
                (result["uploaded_at"].date() - result["exam_date"]).days > 14
                for result in results.values()
            ),
            fmean(
                result["math_score"]
                for result in results.values()
                if result["math_score"] in range(101)
            ),
        )
        for week, results in sorted(results_by_week.items())
    ]
    deliver("student_results", students.follow_exam_weeks)
    assert rows(warehouse.read(students.WEEKLY_TABLE)) == expected


def test_deduplicate_stream_emits_rows_once_and_drops_duplicates_before_shuffle(
    spark, warehouse, tmp_path
):
    def run_stream(file_name, ids):
        pq.write_table(pa.table({"id": ids}), tmp_path / file_name)
        stream_df = deduplicate_stream(
            spark.readStream.schema("id bigint").parquet(str(tmp_path))
        )
        query = StreamRunner(warehouse).start(
            "sightings", stream_df, lambda batch_df, *_: emitted.append(rows(batch_df))
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].customMetrics[
            "numDroppedDuplicateRows"
        ]

    emitted = []
    warehouse.create_schema()
    assert run_stream("first", [1, None] * 100_000) == 0
    assert run_stream("second", [1, None, 2] * 100_000) == 2
    assert emitted == [[(None,), (1,)], [(2,)]]


def test_latest_quotes_reflect_late_and_revised_closes(warehouse, deliver):
    closes_by_ticker = defaultdict(dict)
    for bar in sorted(
        RECORDS["market_bars"],
        key=lambda bar: (bar["trade_date"], bar["fetched_at"], bar["bar_id"]),
    ):
        if 0 < (bar.get("close_price") or 0) < inf:
            closes_by_ticker[bar["ticker"]][bar["trade_date"]] = bar["close_price"]
    expected = []
    for ticker, closes_by_date in sorted(closes_by_ticker.items()):
        previous, latest = [None, *closes_by_date.values()][-2:]
        expected.append(
            (
                ticker,
                max(closes_by_date),
                latest,
                previous,
                previous and latest / previous - 1,
            )
        )
    deliver("market_bars", market.follow_latest_quotes)
    assert rows(market.read_latest_quotes(warehouse)) == expected


def test_batch_writes_only_updated_tickers_and_recovers_from_failed_write(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        bars_df = stream_dataset(spark, str(tmp_path), "market_bars")
        market.follow_latest_quotes(
            bars_df, StreamRunner(warehouse), slots=3
        ).awaitTermination()

    def write_bars(day, tickers):
        bar = {
            "bar_id": day,
            "trade_date": date(2024, 1, day),
            "close_price": day,
            "fetched_at": datetime(2024, 2, 1),
        }
        pq.write_table(
            make_arrow_table(
                "market_bars", [bar | {"ticker": str(t)} for t in tickers]
            ),
            tmp_path / str(day),
        )

    def truncate_partition_and_crash(warehouse, table, df):
        spark.sql(f"TRUNCATE TABLE {warehouse.qualified(table)} PARTITION (slot = 0)")
        raise ConnectionError("made-up cluster stop")

    for day, tickers in ((1, range(5_000)), (2, range(50))):
        write_bars(day, tickers)
        run_stream()
    assert rows(warehouse.read(market.QUOTES_TABLE).groupBy("batch_id").count()) == [
        (0, 5_000),
        (1, 50),
    ]
    write_bars(3, range(20))
    run_stream()
    write_bars(4, range(10))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up cluster stop"
    ):
        patch.setattr(Warehouse, "_swap_partitions", truncate_partition_and_crash)
        run_stream()
    run_stream()
    close_counts_df = (
        market.read_latest_quotes(warehouse)
        .groupBy("close_price", "previous_close")
        .count()
    )
    assert set(rows(close_counts_df)) == {
        (1, None, 4_950),
        (2, 1, 30),
        (3, 2, 10),
        (4, 3, 10),
    }


def test_streaming_api_health_matches_batch_counts(
    spark, data_dirs, warehouse, deliver
):
    deliver("market_responses", market.follow_api_health)
    health_rows = rows(warehouse.read(market.HEALTH_TABLE))
    assert health_rows == rows(
        market.aggregate_hourly_health(
            read_dataset(spark, data_dirs["awkward"], "market_responses")
        )
    )
    assert [sum(counts) for counts in list(zip(*health_rows))[1:]] == [21, 8, 10, 1, 2]


parametrize_stream_jobs = pytest.mark.parametrize(
    ("name", "job", "table"),
    [
        ("student_csv_files", students.ingest_csv_uploads, students.INGESTED_TABLE),
        ("student_results", students.follow_exam_weeks, students.WEEKLY_TABLE),
        ("market_bars", market.follow_latest_quotes, market.QUOTES_TABLE),
        ("market_responses", market.follow_api_health, market.HEALTH_TABLE),
    ],
)


@parametrize_stream_jobs
def test_stream_resumes_when_tables_are_missing_from_catalog(
    spark, warehouse, tmp_path, name, job, table
):
    location = Warehouse.fresh(spark, "forgetful").location + " with spaces"
    for part in range(2):
        pq.write_table(
            make_arrow_table(name, RECORDS[name][part::2]), tmp_path / f"{part}.parquet"
        )
        restarted_warehouse = replace(
            Warehouse.fresh(spark, "restarted"), location=location
        )
        for target in (warehouse, restarted_warehouse):
            job(
                stream_dataset(spark, str(tmp_path), name), StreamRunner(target)
            ).awaitTermination()
    assert rows(restarted_warehouse.read(table)) == rows(warehouse.read(table))


@parametrize_stream_jobs
def test_no_input_or_empty_batch_produces_empty_table(
    spark, warehouse, tmp_path, name, job, table
):
    for _ in range(2):
        job(
            stream_dataset(spark, str(tmp_path), name), StreamRunner(warehouse)
        ).awaitTermination()
        assert warehouse.read(table).isEmpty()
        pq.write_table(make_arrow_table(name, []), tmp_path / "empty.parquet")


def test_stream_with_trigger_interval_keeps_running(spark, warehouse, tmp_path):
    responses = RECORDS["market_responses"]
    runner = StreamRunner(warehouse, interval="100 milliseconds")
    query = market.follow_api_health(
        stream_dataset(spark, str(tmp_path), "market_responses"), runner
    )
    try:
        for file_count in (1, 2):
            # Write to a hidden name and then rename, so the stream never reads a partially written file.
            pq.write_table(
                make_arrow_table("market_responses", responses),
                tmp_path / "_unfinished",
            )
            (tmp_path / "_unfinished").rename(tmp_path / f"{file_count}.parquet")
            # Wait twice: the first call may return after a directory listing that started before the file existed.
            query.processAllAvailable()
            query.processAllAvailable()
            assert rows(warehouse.read(market.HEALTH_TABLE).groupBy().sum("calls")) == [
                (file_count * len(responses),)
            ]
    finally:
        query.stop()
