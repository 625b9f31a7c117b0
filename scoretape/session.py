"""Spark session helpers and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_DEFAULT_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}
_MAX_CONCURRENT_JOBS = 8
_DEFAULT_SHUFFLE_PARTITIONS = 200
_RUN_ID = f"run-{uuid.uuid4().hex}"
_INTERMEDIATE_DIR = "intermediate"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. It uses UTC and disables the Spark UI unless overridden by ``settings``."""
    builder = SparkSession.builder.appName("scoretape")
    if master:
        builder = builder.master(master)
    return builder.config(map=_DEFAULT_SETTINGS | dict(settings or {})).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which serves as a proxy for cluster size."""
    value = spark.conf.get("spark.sql.shuffle.partitions")
    return int(value) if value.isdigit() else _DEFAULT_SHUFFLE_PARTITIONS


def new_work_path(spark: SparkSession, label: str) -> str:
    """An unused path in this run's part of the folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_run_dir(spark)}/{label}-{uuid.uuid4().hex}"


def _get_run_dir(spark: SparkSession) -> str:
    base_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or _get_local_temp_dir(
        spark.conf.get("spark.master", "")
    )
    return f"{base_dir.rstrip('/')}/{_RUN_ID}"


@cache
def _get_local_temp_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file:{tempfile.mkdtemp(prefix='scoretape-')}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    The result survives executor loss, has truncated lineage, and gives the optimiser accurate size statistics.
    Its files are kept until ``release_intermediates`` is called.
    """
    return ScratchSpace(rows.sparkSession).store(rows)


def materialize_with_metrics(
    rows: DataFrame, metrics: Mapping[str, Column], output_cols: Sequence[str] = ("*",)
) -> tuple[DataFrame, dict]:
    """Materialize ``output_cols`` and compute ``metrics``, which may aggregate any input column, in the same pass."""
    return ScratchSpace(rows.sparkSession).store_and_measure(rows, metrics, output_cols)


def release_intermediates(spark: SparkSession) -> None:
    """Delete this run's intermediate results. DataFrames that read them cannot be used afterwards."""
    _clear_directory(spark, f"{_get_run_dir(spark)}/{_INTERMEDIATE_DIR}")


class ScratchSpace:
    """Shared storage for intermediate results. When used as a context manager, it deletes them on exit.

    ``settings`` are applied to the session while a result is computed.
    """

    def __init__(
        self, spark: SparkSession, settings: Mapping[str, str] | None = None
    ) -> None:
        self._spark = spark
        self._settings = settings or {}
        self._folder = new_work_path(spark, f"{_INTERMEDIATE_DIR}/rows")
        self._is_used = False

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        if self._is_used:
            _clear_directory(self._spark, self._folder)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write the rows to Parquet and read them back."""
        path = self._new_path()
        with scoped_settings(self._spark, self._settings):
            rows.write.parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_and_measure(
        self,
        rows: DataFrame,
        metrics: Mapping[str, Column],
        output_cols: Sequence[str] = ("*",),
        split_by: Sequence[str] = (),
    ) -> tuple[DataFrame, dict]:
        """Store ``output_cols`` and compute ``metrics``, which may aggregate any input column, in the same pass.

        ``split_by`` lists boolean columns to partition by; see ``store_split``.
        """
        observation = Observation()
        observed_df = rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
        output_df = observed_df.select(*output_cols)
        stored_df = (
            self.store_split(output_df, split_by) if split_by else self.store(output_df)
        )
        return stored_df, observation.get

    def store_split(self, rows: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
        """Store the rows partitioned by the boolean ``flag_cols``, so filters on them get partition pruning."""
        path = self._new_path()
        # A task sorts its rows by partition unless it is allowed more concurrent writers than there are partitions.
        writer_settings = {
            "spark.sql.maxConcurrentOutputFileWriters": str(2 ** len(flag_cols) + 1)
        }
        with scoped_settings(self._spark, {**self._settings, **writer_settings}):
            rows.write.parquet(path, partitionBy=list(flag_cols))
        return self._spark.read.schema(rows.schema).parquet(path)

    def store_bucketed(self, rows: DataFrame, key: str, num_buckets: int) -> DataFrame:
        """Store the rows bucketed by ``key`` so joins on it do not shuffle them. Each task should hold few keys."""
        table = f"bucketed_{uuid.uuid4().hex}"
        with scoped_settings(self._spark, self._settings):
            rows.write.bucketBy(num_buckets, key).saveAsTable(
                table, "parquet", path=self._new_path()
            )
        stored_df = self._spark.table(table)
        # The catalog entry was only needed for the bucketing metadata; dropping an external table keeps its files.
        self._spark.sql(f"DROP TABLE {table}")
        return stored_df

    def _new_path(self) -> str:
        self._is_used = True
        return f"{self._folder}/{uuid.uuid4().hex}"


def _clear_directory(spark: SparkSession, path: str) -> None:
    """Overwrite a directory with an empty DataFrame, which works on any file system and needs no JVM access."""
    spark.range(0, numPartitions=1).write.parquet(path, mode="overwrite")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply session settings for the duration of a block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
