"""Markers that persist across applications, stored as partition directory names so a file listing can read them."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_EMPTY_PLACEHOLDER = "always.empty"


def set_marker(spark: SparkSession, directory: str, value: str | None) -> None:
    """Overwrite ``directory`` with the marker ``value`` (letters, digits and hyphens only). None clears the marker."""
    _build_marker_df(spark, value).write.save(
        directory, "text", "overwrite", partitionBy="marker"
    )


def find_markers(spark: SparkSession, root: str, pattern: str) -> dict[str, str]:
    """Map each directory under ``root`` that matches the glob pattern and has a marker to its marker value."""
    files = list_files(spark, root, f"{pattern}/marker=*/part-*")
    return dict(file.rpartition("/")[0].rsplit("/marker=", 1) for file in files)


def list_files(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List the files under ``root`` that match the glob pattern. ``root`` must be managed by this library."""
    # Spark logs and raises an error if a glob matches nothing, so keep an empty placeholder directory to match.
    _build_marker_df(spark, None).write.save(
        f"{root}/{_EMPTY_PLACEHOLDER}", "text", "ignore", partitionBy="marker"
    )
    files_df = spark.read.load(
        f"{root}/{{{_EMPTY_PLACEHOLDER},{pattern}}}",
        "binaryFile",
        recursiveFileLookup=True,
    )
    return [unquote(file) for file in files_df.inputFiles()]


def _build_marker_df(spark: SparkSession, value: str | None) -> DataFrame:
    df = spark.range(int(value is not None), numPartitions=1)
    return df.select(lit("").alias("text"), lit(value).cast("string").alias("marker"))
