"""Helpers for building small datasets and comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scoretape.plans.market.refresh import DOWNLOAD_FIELDS, DOWNLOAD_TICKERS
from scoretape.sources.datasets import SCHEMAS

_WIDE_COLUMNS = [
    f"{ticker}_{field}"
    for ticker in DOWNLOAD_TICKERS[:6]
    for field in DOWNLOAD_FIELDS.split(", ")
]
ALL_SCHEMAS = SCHEMAS | {
    "market_wide": ", ".join(
        [
            "download_id bigint",
            "fetched_at timestamp_ntz",
            "bar_time timestamp_ntz",
            *_WIDE_COLUMNS,
        ]
    ).lower()
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(name, records):
    """Convert dictionaries to an Arrow table with the dataset's schema. Missing keys become null."""
    columns = [column.split() for column in ALL_SCHEMAS[name].split(", ")]
    return pa.Table.from_pylist(
        records, pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    )


def make_dataset_df(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records), ALL_SCHEMAS[name])


def write_datasets(data_dir, records_by_name):
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, records_by_name.get(name, [])),
            Path(data_dir) / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the datasets in `data_dir` and return the result as an Arrow table."""
    with duckdb.connect() as db:
        for name in ALL_SCHEMAS:
            db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(db.sql(sql))


def rows(df):
    """Collect a DataFrame's rows as tuples, in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def get_physical_plan(df):
    """Return the physical plan as a string. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that column names, types and rows match DuckDB's, and row order too if the query ends in ORDER BY."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        list(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    if not sql.splitlines()[-1].startswith("ORDER BY"):
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_key(row):
    """Sort by non-float values first, so that floating-point error cannot misalign the compared rows."""
    exact_key = [
        (value is not None, 0 if value is None or isinstance(value, float) else value)
        for value in row
    ]
    return exact_key, [value for value in row if isinstance(value, float)]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
