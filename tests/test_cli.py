"""End-to-end tests of every CLI command, invoked as a scheduler would. Uploads and API responses are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from scoretape.cli import main
from scoretape.jobs import find_jobs
from tests import awkward
from tests.helpers import make_arrow_table, rows

UPLOAD_CSV = f"{awkward.HEADER}\n1,female,packed,high school,none,50,60,70\n"


@pytest.fixture
def command(warehouse):
    def run_cli(*args):
        main(
            [
                "--schema",
                warehouse.schema,
                "--location",
                warehouse.location,
                *map(str, args),
            ]
        )

    return run_cli


def test_list_prints_each_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == find_jobs().keys()
    assert all(description.endswith(".") for description in descriptions.values())


def test_saved_result_can_be_queried_by_sql_script(
    command, data_dirs, tmp_path, capsys
):
    command("run", "regional_report", data_dirs["awkward"], "--save-as", "regions")
    capsys.readouterr()
    script = tmp_path / "check.sql"
    script.write_text(
        "SHOW TABLES IN IDENTIFIER(:schema); SELECT city FROM IDENTIFIER(:schema || '.regions');"
    )
    command("sql", script)
    output = capsys.readouterr().out
    assert "regions" in output and "Remisów" in output


def test_import_uses_explicit_schema(command, warehouse, tmp_path):
    (tmp_path / "a.json").write_text('{"math score": 7, "other": 1}')
    command("import", "json", tmp_path, "scores", "--columns", "`math score` int")
    assert warehouse.read("scores").dtypes == [("math_score", "int")]


def test_import_supports_reader_options_ragged_rows_and_schema_changes(
    command, warehouse, tmp_path
):
    (tmp_path / "a.csv").write_text("math score;note\n7;a")
    command("import", "csv", tmp_path, "scores", "--option", "sep=;")
    assert rows(warehouse.read("scores")) == [(7, "a")]
    (tmp_path / "b.csv").write_text("math score;note\n5000000000")
    command(
        "import",
        "csv",
        tmp_path,
        "scores",
        "--option",
        "sep=;",
        "--tolerant",
        "--allow-changed-columns",
    )
    assert rows(warehouse.read("scores").select("math_score", "_line_shape")) == [
        (7, "full"),
        (5_000_000_000, "short"),
    ]


def test_refresh_dashboard_uses_loaded_uploads(command, warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(UPLOAD_CSV)
    command("load-students", "csv", tmp_path)
    command("refresh-dashboard")
    assert rows(warehouse.read("regional_report")) == [
        ("Wielkopolskie", "Poznań", 50.0, 6400.0, 1)
    ]


def test_new_application_discovers_existing_tables(
    command, warehouse, tmp_path, capsys
):
    (tmp_path / "a.csv").write_text(UPLOAD_CSV)
    command("load-students", "csv", tmp_path)
    main(
        [
            "--schema",
            f"{warehouse.schema}_unknown",
            "--location",
            warehouse.location,
            "refresh-dashboard",
        ]
    )
    assert "Poznań" in capsys.readouterr().out


def test_refresh_market_fetches_from_url_template(command, warehouse, tmp_path):
    (tmp_path / "A").write_text(
        json.dumps(
            [{"Date": day, "Close": 1.5} for day in ("2024-01-02", "2024-01-03")]
        )
    )
    command(
        "refresh-market",
        tmp_path.as_uri() + "/{ticker}",
        "--as-of",
        "2024-01-03",
        "--tickers",
        "A",
    )
    assert rows(warehouse.read("global_market_data").select("Date", "Ticker")) == [
        ("2024-01-02", "A")
    ]


def test_full_run_and_merges_write_to_same_schema(command, warehouse, data_dirs):
    data_dir = data_dirs["awkward"]
    command("full-run", data_dir, "--as-of", "2024-06-17")
    command("merge-results", f"{data_dir}/student_results.parquet", "first")
    command("merge-bars", f"{data_dir}/market_bars.parquet")
    row_counts = dict(rows(warehouse.row_counts()))
    assert list(row_counts) == [
        "bars",
        "global_market_data",
        "results",
        "results_without_key",
        "students",
    ]
    assert all(row_counts.values())


def test_load_by_name_maps_columns_by_header(command, warehouse, tmp_path):
    (tmp_path / "a.csv").write_text(UPLOAD_CSV)
    (tmp_path / "b.csv").write_text("Math Score,student id\n90,2")
    command("load-by-name", tmp_path)
    assert rows(warehouse.read("students").select("student_id", "math_score")) == [
        (1, 50),
        (2, 90),
    ]


def test_merged_results_can_be_validated(command, warehouse, data_dirs):
    command("merge-results", f"{data_dirs['awkward']}/student_results.parquet", "first")
    command(
        "validate",
        "results",
        "--lookup",
        f"{data_dirs['awkward']}/parent_demographics.parquet",
    )
    row_counts = dict(rows(warehouse.row_counts()))
    assert (
        0
        < row_counts["results_clean"]
        == row_counts["results"] - row_counts["results_quarantine"]
    )


def test_follow_uploads_ingests_each_file_once(command, warehouse, tmp_path):
    for filename in ("a.csv", "b.csv"):
        (tmp_path / filename).write_text(UPLOAD_CSV)
        command("follow", "uploads", tmp_path)
    assert rows(
        warehouse.read("ingested_students").select("student_id", "batch_id")
    ) == [(1, 0), (1, 1)]


@pytest.mark.parametrize(
    ("stream", "name", "table"),
    [
        ("regions", "student_results", "live_regional_report"),
        ("weeks", "student_results", "weekly_exam_summary"),
        ("quotes", "market_bars", "latest_quotes"),
        ("api-health", "market_responses", "api_health"),
    ],
)
def test_follow_stream_populates_target_table(
    command, warehouse, tmp_path, stream, name, table
):
    pq.write_table(
        make_arrow_table(name, awkward.build_datasets()[name]),
        tmp_path / "arrived.parquet",
    )
    command("follow", stream, tmp_path)
    assert not warehouse.read(table).isEmpty()
