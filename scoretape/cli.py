"""Command-line interface. Each command is a job that a scheduler can run and safely retry."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from scoretape.functions.csv_text import CsvDialect
from scoretape.jobs import find_jobs, get_job_summary
from scoretape.operators.sql_script import run_script
from scoretape.plans.file_import import READERS, import_files
from scoretape.plans.full_run import run_everything, run_loads
from scoretape.plans.market.history import merge_bars
from scoretape.plans.market.refresh import FETCH_OUTCOMES_TABLE, refresh_live
from scoretape.plans.students.dashboard import refresh_summaries, read_summaries_long
from scoretape.plans.students.history import merge_results
from scoretape.plans.students.quality import validate_results
from scoretape.plans.table_check import check_table
from scoretape.plans.uploads.load import (
    POLISH_DEMOGRAPHICS,
    STUDENT_TABLE,
    load_csv,
    load_csv_by_name,
    load_json,
)
from scoretape.plans.uploads.tolerant import import_csv_permissive
from scoretape.session import build_session, release_intermediates
from scoretape.sources.datasets import SCHEMAS, read_files, stream_dataset
from scoretape.sources.literals import create_literal_df
from scoretape.sources.live_prices import LivePriceSource
from scoretape.sources.uploads import open_uploads, stream_upload_folder
from scoretape.streaming import market, students
from scoretape.streaming.runner import StreamRunner
from scoretape.warehouse import Warehouse

Command = Callable[[Warehouse, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv`` (default: the process arguments) and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, job in find_jobs().items():
            print(f"{name:33} {get_job_summary(job)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("scoretape").setLevel(logging.INFO)
    spark = build_session(settings=dict(options.conf))
    warehouse = Warehouse(spark, options.schema, options.location, options.table_format)
    if (
        spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        and "." not in options.schema
    ):
        warehouse.recover_tables()
    try:
        result_df = options.command(warehouse, options)
        if result_df is not None:
            result_df.show(options.show, truncate=40)
    finally:
        release_intermediates(spark)


def _run_job(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Run a job by name on a directory of Parquet datasets."""
    result_df = find_jobs()[options.job](warehouse.spark, options.data_dir)
    if options.save_as is None:
        return result_df
    warehouse.overwrite(options.save_as, result_df)
    return warehouse.read(options.save_as)


def _import_files(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Overwrite a table with data from CSV or JSON Lines files, sanitizing the column names."""
    path = options.path
    table = options.table
    reader_options = dict(options.option)
    allow_schema_change = options.allow_changed_columns
    if not options.tolerant:
        import_files(
            path,
            options.file_format,
            warehouse,
            table,
            options.columns,
            allow_schema_change,
            **reader_options,
        )
    elif (
        options.file_format == "csv"
        and not options.columns
        and reader_options.keys() <= {"sep", "quote"}
    ):
        import_csv_permissive(
            path, warehouse, table, CsvDialect(**reader_options), allow_schema_change
        )
    else:
        raise SystemExit(
            "--tolerant reads CSV, infers its columns, and takes only the options sep and quote"
        )
    return check_table(warehouse, options.table, options.show)


def _load_students(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Overwrite the student table with the uploads in a directory and record rejected input."""
    uploads = open_uploads(
        warehouse.spark, options.folder, f"student_{options.file_format}_files"
    )
    if options.file_format == "csv":
        load_csv(uploads, warehouse, audit=warehouse)
    else:
        load_json(uploads, warehouse)
    return check_table(warehouse, STUDENT_TABLE, options.show)


def _load_by_name(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Overwrite the student table with CSV uploads of any layout, matching columns by name."""
    load_csv_by_name(
        open_uploads(warehouse.spark, options.folder, "student_csv_files"), warehouse
    )
    return check_table(warehouse, STUDENT_TABLE, options.show)


def _validate(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Split an exam results table into clean and quarantine tables, and count the validation errors."""
    validated_df = validate_results(
        warehouse.read(options.table),
        _build_demographics(warehouse, options),
        warehouse,
    )
    return validated_df.groupBy("problems").count().orderBy("count", ascending=False)


def _refresh_dashboard(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Rebuild the dashboard summary tables from an exam results table."""
    refresh_summaries(
        warehouse.read(options.table),
        _build_demographics(warehouse, options),
        warehouse,
    )
    return read_summaries_long(warehouse)


def _refresh_market(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Overwrite the year-to-date market table with prices from the live API."""
    if options.watchlist:
        tickers_df = read_files(warehouse.spark, options.watchlist, "watchlist")
    else:
        tickers_df = create_literal_df(
            warehouse.spark, [(ticker,) for ticker in options.tickers], "ticker string"
        )
    source = LivePriceSource(options.url, options.calls_per_second, options.connections)
    report = refresh_live(tickers_df, source, warehouse, options.as_of)
    failed_count = (
        warehouse.read(FETCH_OUTCOMES_TABLE).filter("outcome = 'failed'").count()
    )
    if failed_count and not report.fresh_tickers:
        raise SystemExit(
            f"nothing was written: no ticker delivered bars, and every call failed for {failed_count}"
        )
    return report.table


def _full_run(warehouse: Warehouse, options: Namespace) -> DataFrame:
    """Build the student and market tables from a dataset directory, skipping previously completed steps."""
    return (run_everything if options.reports else run_loads)(
        options.data_dir, warehouse, options.as_of
    )


def _upsert_results(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert a Parquet batch of new and corrected exam results into the history table."""
    merge_results(
        read_files(warehouse.spark, options.path, "student_results"),
        options.batch_name,
        warehouse,
    )


def _upsert_bars(warehouse: Warehouse, options: Namespace) -> None:
    """Upsert a Parquet batch of new, late-arriving and revised bars into the history table."""
    merge_bars(read_files(warehouse.spark, options.path, "market_bars"), warehouse)


def _stream_files(warehouse: Warehouse, options: Namespace) -> None:
    """Stream new files from a directory into a table, resuming from the last checkpoint."""
    runner = StreamRunner(warehouse, options.interval)

    def read_stream(dataset: str) -> DataFrame:
        return stream_dataset(warehouse.spark, options.folder, dataset)

    match options.stream:
        case "uploads":
            query = students.ingest_csv_uploads(
                stream_upload_folder(warehouse.spark, options.folder), runner
            )
        case "regions":
            lookup_df = _build_demographics(warehouse, options)
            query = students.start_regional_report_stream(
                read_stream("student_results"), lookup_df, runner
            )
        case "weeks":
            query = students.follow_exam_weeks(read_stream("student_results"), runner)
        case "quotes":
            query = market.follow_latest_quotes(read_stream("market_bars"), runner)
        case _:
            query = market.follow_api_health(read_stream("market_responses"), runner)
    query.awaitTermination()


def _run_sql_script(warehouse: Warehouse, options: Namespace) -> None:
    """Run the statements of a SQL file in order; ``IDENTIFIER(:schema)`` resolves to the target schema."""
    script = Path(options.file).read_text(encoding="utf-8")
    for result_df in run_script(
        warehouse.spark, script, {"schema": warehouse.quoted_schema}
    ):
        if result_df.columns:
            result_df.show(options.show, truncate=40)


def _build_demographics(warehouse: Warehouse, options: Namespace) -> DataFrame:
    if options.lookup:
        return read_files(warehouse.spark, options.lookup, "parent_demographics")
    return create_literal_df(
        warehouse.spark, POLISH_DEMOGRAPHICS, SCHEMAS["parent_demographics"]
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="scoretape",
        description="Load, check and report on exam results and market prices.",
    )
    parser.add_argument(
        "--schema",
        default="scoretape",
        help="the target schema, as NAME or CATALOG.NAME",
    )
    parser.add_argument(
        "--location", help="where to keep the schema's tables if it has to be created"
    )
    parser.add_argument(
        "--table-format",
        default="parquet",
        help="any table provider that the cluster has",
    )
    key_value_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "KEY=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="how many result rows to print",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser(
        "list", help="List the jobs that run can start."
    ).set_defaults(command=None)

    as_of_parent, lookup_parent, format_parent = (
        ArgumentParser(add_help=False) for _ in range(3)
    )
    as_of_parent.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the first day to leave out",
    )
    lookup_parent.add_argument(
        "--lookup", help="Parquet files that replace the built-in parent demographics"
    )
    format_parent.add_argument("file_format", choices=READERS)

    def add_command(
        name: str,
        command: Command,
        *positionals: str,
        parents: Sequence[ArgumentParser] = (),
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=get_job_summary(command),
            description=get_job_summary(command),
            parents=parents,
        )
        subparser.set_defaults(command=command)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=find_jobs(), metavar="job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--save-as", metavar="TABLE", help="store the result in the target schema"
    )

    import_parser = add_command(
        "import", _import_files, "path", "table", parents=[format_parent]
    )
    import_parser.add_argument(
        "--columns", help="the files' columns in DDL; without it they are inferred"
    )
    import_parser.add_argument(
        "--option", help="an option of the reader, such as sep=;", **key_value_kwargs
    )
    import_parser.add_argument(
        "--tolerant",
        action="store_true",
        help="load and count short and long lines of any layout",
    )
    import_parser.add_argument(
        "--allow-changed-columns",
        action="store_true",
        help="replace a table of other columns",
    )
    add_command("load-students", _load_students, "folder", parents=[format_parent])
    add_command("load-by-name", _load_by_name, "folder")
    add_command("validate", _validate, "table", parents=[lookup_parent])
    add_command(
        "refresh-dashboard", _refresh_dashboard, parents=[lookup_parent]
    ).add_argument("--table", default=STUDENT_TABLE)

    market_parser = add_command(
        "refresh-market", _refresh_market, parents=[as_of_parent]
    )
    market_parser.add_argument(
        "url", help="the API's address, with {ticker}, {start} and {end} to fill in"
    )
    ticker_group = market_parser.add_mutually_exclusive_group(required=True)
    ticker_group.add_argument("--tickers", nargs="+")
    ticker_group.add_argument("--watchlist", help="Parquet files with a ticker column")
    market_parser.add_argument(
        "--calls-per-second", type=float, default=LivePriceSource.calls_per_second
    )
    market_parser.add_argument(
        "--connections", type=int, default=LivePriceSource.connections
    )

    full_run_parser = add_command(
        "full-run", _full_run, "data_dir", parents=[as_of_parent]
    )
    full_run_parser.add_argument(
        "--reports",
        action="store_true",
        help="also store every report and the dashboard's summaries",
    )
    add_command("merge-results", _upsert_results, "path", "batch_name")
    add_command("merge-bars", _upsert_bars, "path")

    follow_parser = add_command("follow", _stream_files, parents=[lookup_parent])
    follow_parser.add_argument(
        "stream", choices=["uploads", "regions", "weeks", "quotes", "api-health"]
    )
    follow_parser.add_argument("folder")
    follow_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream ends once it has caught up",
    )
    add_command("sql", _run_sql_script, "file")
    return parser
