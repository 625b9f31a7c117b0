"""Deduplicating versioned records and upserting them into a warehouse table."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
)

from scoretape.operators.joins import broadcast_if_small, estimate_row_bytes
from scoretape.session import ScratchSpace, get_shuffle_partitions, run_concurrently
from scoretape.warehouse import Warehouse

log = logging.getLogger(__name__)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``version_cols`` for each key.

    This uses an aggregation, so keys with many versions are partially aggregated in each task before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*version_cols, *other_cols)).alias("_newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*df.columns)


@dataclass(frozen=True)
class MergeReport:
    """Counts of the rows inserted and replaced by a merge."""

    inserted: int
    replaced: int


@dataclass(frozen=True)
class VersionedTable:
    """A warehouse table that holds the latest version of each key.

    ``partition`` names a non-null batch column. It must be derived from the key, so that all versions of a key are in
    the same partition, and have low cardinality, like dates or hash buckets. If it is just a copy of the key column
    ``partition_from``, batches omit it and it is added after deduplication.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    version: Sequence[str]
    partition: str
    partition_from: str | None = None

    def read(self) -> DataFrame:
        self.warehouse.finish_rewrite(self.name)
        return self.warehouse.read(self.name).drop(self.partition)

    def merge(
        self, batch: DataFrame, quarantine: Callable[[DataFrame], None] | None = None
    ) -> MergeReport:
        """Upsert a batch, appending new keys and rewriting only the partitions that contain updated rows.

        Existing rows are compared without a shuffle as long as the batch's keys can be broadcast. The result does not
        depend on batch boundaries or order. The merge is idempotent: replaying a batch leaves the table's files
        untouched, and an interrupted merge loses no existing rows and can be retried.

        If ``quarantine`` is given, rows with a null key column are deduplicated and passed to it instead of merged.
        """
        spark = self.warehouse.spark
        has_null_key = (
            reduce(or_, (col(key).isNull() for key in self.keys))
            if quarantine
            else lit(False)
        )
        is_new_table = self.warehouse.ensure_table(
            self.name, self._with_partition(batch).schema, self.partition
        )
        with ScratchSpace(spark) as scratch:
            if not self.warehouse.finish_rewrite(self.name) and is_new_table:
                # The initial load has no existing rows to compare against, so it is written without staging.
                null_key_df = batch.filter(has_null_key).distinct()
                write = partial(self._load, batch.filter(~has_null_key))
            else:
                staged_df, batch_stats, null_key_df = self._set_down(
                    batch, has_null_key, scratch
                )
                write = partial(self._merge_newest, staged_df, batch_stats, scratch)
            report = (
                run_concurrently(spark, write, partial(quarantine, null_key_df))[0]
                if quarantine
                else write()
            )
        log.info("merged into %s: %s", self.name, report)
        return report

    def _load(self, batch: DataFrame) -> MergeReport:
        latest_df = self._with_partition(latest_per_key(batch, self.keys, self.version))
        return MergeReport(
            self.warehouse.append(self.name, self._by_partition(latest_df)), replaced=0
        )

    def _set_down(
        self, batch: DataFrame, has_null_key: Column, scratch: ScratchSpace
    ) -> tuple[DataFrame, dict, DataFrame]:
        """Stage the batch in one pass and return the latest row per key, their metrics, and distinct null-key rows.

        The latest rows have a ``_may_be_stored`` flag; filtering on it prunes the other rows from the scan.
        """
        # Group null-key rows by all columns, so only exact duplicates are dropped and null does not become a hot key.
        batch = batch.withColumn(
            "_whole_row", when(has_null_key, struct(*batch.columns))
        )
        latest_df = latest_per_key(
            batch, [*self.keys, "_whole_row"], self.version
        ).drop("_whole_row")
        flags = {
            "_has_key": ~has_null_key,
            "_may_be_stored": ~has_null_key & self._may_be_stored(),
        }
        has_key, may_be_stored = map(col, flags)
        metrics = {
            "rows": count_if(has_key),
            "partitions": collect_set(when(may_be_stored, col(self.partition))),
            "key_bytes": F.sum(
                when(may_be_stored, estimate_row_bytes([*self.keys, *self.version]))
            ),
        }
        flagged_df = self._with_partition(latest_df).withColumns(flags)
        staged_df, batch_stats = scratch.store_and_measure(
            flagged_df, metrics, split_by=list(flags)
        )
        return (
            staged_df.filter(has_key).drop("_has_key"),
            batch_stats,
            staged_df.filter(~has_key).select(latest_df.columns),
        )

    def _merge_newest(
        self, staged_df: DataFrame, batch_stats: dict, scratch: ScratchSpace
    ) -> MergeReport:
        keys = list(self.keys)
        partition = col(self.partition)
        is_replaced = col("_is_replaced")
        candidates_df = staged_df.filter("_may_be_stored")

        def maybe_broadcast(keys_df: DataFrame) -> DataFrame:
            return broadcast_if_small(keys_df, batch_stats["key_bytes"] or 0)

        version = struct(*self.version)
        incoming_versions = maybe_broadcast(
            candidates_df.select(*keys, version.alias("_offered"))
        )
        matched_df = self._stored(batch_stats["partitions"]).join(
            incoming_versions, keys
        )
        matched_df = matched_df.select(
            *keys, partition, (col("_offered") > version).alias("_is_replaced")
        )
        changed_partitions = collect_set(when(is_replaced, partition))
        metrics = {
            "rows": count("*"),
            "replaced": count_if(is_replaced),
            "partitions": changed_partitions,
        }
        matched_df, match_stats = scratch.store_and_measure(matched_df, metrics)

        def select_upserts(df: DataFrame) -> DataFrame:
            columns = df.drop("_may_be_stored").columns
            if match_stats["rows"] > match_stats["replaced"]:
                df = df.join(
                    maybe_broadcast(matched_df.filter(~is_replaced).select(keys)),
                    keys,
                    "left_anti",
                )
            return self._by_partition(df.select(columns))

        report = MergeReport(
            batch_stats["rows"] - match_stats["rows"], match_stats["replaced"]
        )
        in_changed_partition = partition.isin(match_stats["partitions"])
        if report.replaced:
            replaced_keys = maybe_broadcast(matched_df.filter(is_replaced).select(keys))
            unchanged_df = self._stored(match_stats["partitions"]).join(
                replaced_keys, keys, "left_anti"
            )
            rewritten_df = select_upserts(
                candidates_df.filter(in_changed_partition)
            ).unionByName(unchanged_df)
            self.warehouse.rewrite_partitions(self.name, rewritten_df)
        if report.inserted:
            self.warehouse.append(
                self.name, select_upserts(staged_df.filter(~in_changed_partition))
            )
        return report

    def _may_be_stored(self) -> Column:
        """Return a predicate that is false for rows whose partition does not exist yet, as their keys must be new."""
        existing_partitions = self.warehouse.partitions(self.name, self.partition)
        partition = col(self.partition)
        return (
            lit(True)
            if existing_partitions is None
            else coalesce(partition.isin(existing_partitions), lit(False))
        )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        partition = col(self.partition_from or self.partition).alias(self.partition)
        return df.select(*df.drop(self.partition).columns, partition)

    def _stored(self, partitions: list) -> DataFrame:
        return self.warehouse.read(self.name).filter(
            col(self.partition).isin(partitions)
        )

    def _by_partition(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column; adaptive query execution splits large partitions across tasks.

        Unlike range partitioning, this does not compute the input a second time to sample it.
        """
        return df.hint(
            "rebalance", get_shuffle_partitions(df.sparkSession), col(self.partition)
        )
