"""Repartitioning to increase parallelism before expensive parsing of long text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from scoretape.session import get_shuffle_partitions

_SMALL_SCAN_FILES = 4


def repartition_if_few_files(
    df: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` if ``scan`` (``df`` itself by default) reads only a few files.

    Text compresses so well that a single row group may hold most of the work. Inputs with many files are not shuffled.
    """
    if len((scan or df).inputFiles()) > _SMALL_SCAN_FILES:
        return df
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
