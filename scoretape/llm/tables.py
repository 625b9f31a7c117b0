"""Helpers shared by all operators for reading corpus tables and handling input columns and intermediate results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from scoretape.session import ScratchSpace

INPUT_ROW = "input_row"

_STAGE_SPARK_CONF = {
    # Split skewed join keys across tasks, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Shuffle files are no longer needed once a result has been written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def create_scratch(spark: SparkSession) -> ScratchSpace:
    """Create a scratch space on shared storage for intermediate results that must survive executor loss."""
    return ScratchSpace(spark, _STAGE_SPARK_CONF)


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def input_row() -> Column:
    """Pack all input columns into a struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias(INPUT_ROW)


def restore_input_columns(df: DataFrame, added_columns: Sequence[str]) -> DataFrame:
    """Unpack the ``input_row`` struct and append ``added_columns``, which replace input columns of the same name."""
    added_names = {name.lower() for name in added_columns}
    input_names = [
        name
        for name in df.schema[INPUT_ROW].dataType.names
        if name.lower() not in added_names
    ]
    return df.select(
        *(col(INPUT_ROW).getField(name).alias(name) for name in input_names),
        *added_columns,
    )
