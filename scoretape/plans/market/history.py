"""Price history maintenance: upserts, year-to-date refreshes and snapshot diffs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by, struct, when

from scoretape.functions.dates import DateRange, start_of_day
from scoretape.operators.versions import VersionedTable, latest_per_key
from scoretape.plans.market.bars import (
    BAR_KEY,
    BAR_VALUES,
    BAR_VERSION,
    drop_empty_versions,
    is_known_as_of,
)
from scoretape.sources.datasets import read_dataset
from scoretape.sources.literals import create_literal_df
from scoretape.warehouse import EmptyResultError, Warehouse

log = logging.getLogger(__name__)

YEAR_TO_DATE_TABLE = "bars_year_to_date"
_RUN_LOG_SCHEMA = "as_of date, written boolean, row_count bigint, ticker_count bigint, first_date date, last_date date"


def bar_history(warehouse: Warehouse) -> VersionedTable:
    """Return the history table, which holds the latest version per ticker and day and is partitioned by day."""
    return VersionedTable(warehouse, "bars", BAR_KEY, BAR_VERSION, partition="day")


def merge_bars(
    batch: DataFrame, warehouse: Warehouse, rows_before: int | None = None
) -> int:
    """Upsert new, late-arriving and revised bars into the history table and return its new row count.

    Versions whose values are all missing are ignored. Pass ``rows_before`` to avoid recounting the table.
    """
    history = bar_history(warehouse)
    report = history.merge(
        drop_empty_versions(batch).withColumn("day", col("trade_date"))
    )
    row_count = (
        history.read().count() if rows_before is None else rows_before + report.inserted
    )
    log.info("the price history holds %d rows", row_count)
    return row_count


def refresh_year_to_date(feed: DataFrame, as_of: date, warehouse: Warehouse) -> bool:
    """Overwrite the year-to-date table with the bars known on ``as_of``. If there are none, skip and return False."""
    known_bars = drop_empty_versions(feed).filter(
        is_known_as_of(DateRange.year_to_date(as_of))
    )
    try:
        warehouse.refresh(
            YEAR_TO_DATE_TABLE, latest_per_key(known_bars, BAR_KEY, BAR_VERSION)
        )
    except EmptyResultError:
        log.warning(
            "no bars of this year are known on %s; the table is left as it was", as_of
        )
        return False
    return True


def replay_refreshes(
    feed: DataFrame, run_dates: Sequence[date], warehouse: Warehouse
) -> DataFrame:
    """Refresh the year-to-date table for each date in order and return the table's statistics after each run."""
    runs = []
    for as_of in run_dates:
        written = refresh_year_to_date(feed, as_of, warehouse)
        table_stats = (0, 0, None, None)
        if warehouse.exists(YEAR_TO_DATE_TABLE):
            agg_exprs = (
                count("*"),
                count_distinct("ticker"),
                F.min("trade_date"),
                F.max("trade_date"),
            )
            table_stats = warehouse.read(YEAR_TO_DATE_TABLE).agg(*agg_exprs).first()
        runs.append((as_of, written, *table_stats))
    return create_literal_df(warehouse.spark, runs, _RUN_LOG_SCHEMA)


def diff_snapshots(feed: DataFrame, old_as_of: date, new_as_of: date) -> DataFrame:
    """Return the bars added or revised between the ``old_as_of`` and ``new_as_of`` snapshots.

    The old snapshot's versions are a subset of the new snapshot's, so one aggregation computes both without a join.
    """
    if old_as_of > new_as_of:
        raise ValueError("the old snapshot must not be later than the new one")
    date_range = DateRange.year_to_date(new_as_of)
    values = struct(*BAR_VALUES)
    version = struct(*BAR_VERSION)
    old_version = when(is_known_as_of(DateRange(date_range.start, old_as_of)), version)
    snapshots = (
        drop_empty_versions(feed)
        .filter(is_known_as_of(date_range))
        .groupBy(*BAR_KEY)
        .agg(
            max_by(values, old_version).alias("old"),
            max_by(values, version).alias("new"),
        )
    )
    return snapshots.filter(~col("old").eqNullSafe(col("new"))).select(
        *BAR_KEY,
        when(col("old").isNull(), "added").otherwise("revised").alias("change_kind"),
        col("old.close_price").alias("old_close"),
        col("new.close_price").alias("new_close"),
        col("old.volume").alias("old_volume"),
        col("new.volume").alias("new_volume"),
    )


def market_upsert(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2024, 4, 1), date(2024, 5, 1), date(2024, 6, 1)),
) -> DataFrame:
    """Build the price history by upserting the feed in batches split by fetch time, then replay the second batch."""
    feed = read_dataset(spark, data_dir, "market_bars")
    cutoff_filters = [
        lit(True),
        *(col("fetched_at") >= start_of_day(cutoff) for cutoff in cutoffs),
        lit(False),
    ]
    batches = [
        feed.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(cutoff_filters)
    ]
    warehouse = Warehouse.fresh(spark, "bar_history")
    row_count = 0
    for batch in (*batches, batches[1]):
        row_count = merge_bars(batch, warehouse, row_count)
    return bar_history(warehouse).read()


def market_year_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new table before, on and after 1 January, when the empty date range must not truncate the table."""
    run_dates = (date(2023, 12, 29), date(2024, 1, 1), date(2024, 1, 16))
    return replay_refreshes(
        read_dataset(spark, data_dir, "market_bars"),
        run_dates,
        Warehouse.fresh(spark, "rollover"),
    )


def market_refresh_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars added or revised between the 1 April and 1 May 2024 refreshes."""
    return diff_snapshots(
        read_dataset(spark, data_dir, "market_bars"), date(2024, 4, 1), date(2024, 5, 1)
    )
