"""Deduplication of the versioned bar feed to one bar per ticker and day.

Versions are deduplicated with an aggregation first. That leaves at most one row per ticker and calendar day,
regardless of polling frequency, so per-ticker window partitions stay small.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag

from scoretape.functions.dates import DateRange, start_of_day
from scoretape.functions.numbers import is_finite_positive, relative_change
from scoretape.operators.reshape import drop_all_missing
from scoretape.operators.versions import latest_per_key

BAR_KEY = ("ticker", "trade_date")
BAR_VERSION = ("fetched_at", "bar_id")
PRICES = ("open_price", "high_price", "low_price", "close_price")
BAR_VALUES = (*PRICES, "volume")

# Jobs on stored datasets use a fixed as-of date so that their results are reproducible.
DEFAULT_AS_OF = date(2024, 6, 17)


def ticker_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by trade date. Requires one row per ticker and day."""
    return Window.partitionBy("ticker").orderBy("trade_date")


def drop_empty_versions(feed: DataFrame) -> DataFrame:
    """Convert NaN to null and drop versions whose values are all missing."""
    return drop_all_missing(
        feed.select(*BAR_KEY, *BAR_VALUES, *BAR_VERSION), BAR_VALUES
    )


def get_latest_values(feed: DataFrame, *value_cols: str) -> DataFrame:
    """Return ``value_cols`` from the latest version for each ticker and day."""
    return latest_per_key(
        feed.select(*BAR_KEY, *value_cols, *BAR_VERSION), BAR_KEY, BAR_VERSION
    ).drop(*BAR_VERSION)


def get_latest_valid_bars(feed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest version per ticker and day, keeping it only if its ``close_price`` is finite and positive."""
    return get_latest_values(feed, "close_price", *extra_cols).filter(
        is_finite_positive(col("close_price"))
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the ticker's previous bar, regardless of gaps. It is null for the first bar."""
    return bars.withColumn(
        "daily_return",
        relative_change(col("close_price"), lag("close_price").over(ticker_window())),
    )


def compute_daily_returns(feed: DataFrame) -> DataFrame:
    """Return ``ticker``, ``trade_date`` and ``daily_return`` for the latest valid bars, except each ticker's first."""
    returns = with_daily_return(get_latest_valid_bars(feed)).select(
        *BAR_KEY, "daily_return"
    )
    return returns.filter(col("daily_return").isNotNull())


def is_known_as_of(date_range: DateRange) -> Column:
    """Return a predicate for versions with a trade date in ``date_range`` that were fetched before the range ended."""
    return date_range.contains(col("trade_date")) & (
        col("fetched_at") < start_of_day(date_range.end)
    )
