"""Stateful deduplication and running totals that persist across micro-batches and restarts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scoretape.streaming.runner import SHUFFLE_PARTITIONS_KEY
from scoretape.warehouse import Warehouse

# Each partition's state store is committed on every batch, so Spark's default of 200 is too high for most streams.
_SMALL_STATE_PARTITIONS = "16"
_ARROW_BATCHES_PER_CHUNK = 50


def large_state_settings(spark: SparkSession) -> dict[str, str]:
    """Return Spark settings for state that grows with the data: on-disk RocksDB with changelog checkpointing."""
    return {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        SHUFFLE_PARTITIONS_KEY: spark.conf.get(
            SHUFFLE_PARTITIONS_KEY, _SMALL_STATE_PARTITIONS
        ),
    }


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it. Columns must not be nested.

    ``dropDuplicates`` alone would shuffle every copy of a row to one task, so each task deduplicates locally first.
    """
    columns = stream_df.columns

    def deduplicate_locally(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, _ARROW_BATCHES_PER_CHUNK):
            yield from pa.Table.from_batches(chunk).group_by(
                columns, use_threads=False
            ).aggregate([]).to_batches()

    return stream_df.mapInArrow(
        deduplicate_locally, stream_df.schema.toNullable()
    ).dropDuplicates()


def update_running_totals(
    warehouse: Warehouse,
    table: str,
    batch_totals: DataFrame,
    keys: Sequence[str],
    batch_id: int,
) -> DataFrame:
    """Add a batch's totals to the running totals exactly once, and return the updated totals.

    Even and odd batches write to separate partitions, each reading from the other. An interrupted or replayed
    batch therefore always finds the previous batch's totals intact.
    """
    parity = lit(batch_id % 2)
    warehouse.ensure_table(
        table, batch_totals.withColumn("parity", parity).schema, "parity"
    )
    previous_totals = (
        warehouse.read(table)
        .filter((col("parity") != parity) & lit(batch_id > 0))
        .drop("parity")
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in batch_totals.columns if name not in keys
    ]
    totals = previous_totals.unionByName(batch_totals).groupBy(*keys).agg(*sum_exprs)
    warehouse.replace_partitions(table, totals.withColumn("parity", parity), "parity")
    return warehouse.read(table).filter(col("parity") == parity).drop("parity")
