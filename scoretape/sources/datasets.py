"""Schemas and readers for the Parquet input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FILES_PER_BATCH = 1_000

_UPLOADED_FILES_SCHEMA = "file_id bigint, school_id bigint, file_name string, uploaded_at timestamp_ntz, file_text string"

SCHEMAS = {
    "student_results": (
        "record_id bigint, student_id bigint, school_id bigint, gender string, lunch string, "
        "parental_level_of_education string, test_preparation_course string, "
        "math_score int, reading_score int, writing_score int, exam_date date, uploaded_at timestamp_ntz"
    ),
    "student_csv_files": _UPLOADED_FILES_SCHEMA,
    "student_json_files": _UPLOADED_FILES_SCHEMA,
    "parent_demographics": "parental_level_of_education string, city string, voivodeship string, avg_salary_pln bigint",
    "watchlist": "ticker string, market_group string",
    "market_responses": "response_id bigint, ticker string, fetched_at timestamp_ntz, http_status int, payload string",
    "market_bars": (
        "bar_id bigint, ticker string, trade_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume bigint, fetched_at timestamp_ntz"
    ),
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return read_files(spark, f"{data_dir}/{name}.parquet", name)


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of the named dataset.

    If no schema is declared, as for a download with one column per ticker, it is inferred from the files.
    """
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(path)


def stream_dataset(
    spark: SparkSession,
    input_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a dataset's Parquet files from ``input_dir`` in arrival order."""
    return stream_parquet(spark, input_dir, SCHEMAS[name], files_per_batch)


def stream_parquet(
    spark: SparkSession, input_dir: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories using the given schema."""
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    ).parquet(input_dir)
