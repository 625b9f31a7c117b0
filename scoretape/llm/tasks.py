"""Memory-efficient Arrow UDF helpers for processing long texts in Python workers."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from scoretape.llm.tables import text_or_empty

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22


def map_batches(
    df: DataFrame, schema: str, func: Callable[..., Iterator], *args: object
) -> DataFrame:
    """Apply ``func(batches, *args)`` with ``mapInArrow``, using small batches and releasing memory afterwards."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches, *args)
        release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_texts(
    spark: SparkSession, return_type: str, func: Callable[[pa.Array], pa.Array]
) -> Column:
    """Like ``map_batches``, but compute one value per row from ``text``. Nulls are passed as empty strings."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, batches)
        release_memory()

    _limit_arrow_batch_size(spark)
    return arrow_udf(run, return_type)(text_or_empty())


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and glibc allocators both retain it until explicitly released."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size, unless the session already sets a limit.

    Spark's default batches of up to 64 MB are held in several off-heap copies. The setting cannot be restored
    afterwards, because it is only read when the caller executes the plan.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
