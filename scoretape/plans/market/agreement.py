"""Reconciliation of closing prices across downloads and between the price API and the bar feed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, to_date

from scoretape.functions.dates import DateRange
from scoretape.plans.market.bars import (
    BAR_KEY,
    DEFAULT_AS_OF,
    drop_empty_versions,
    get_latest_values,
)
from scoretape.plans.market.refresh import (
    DOWNLOAD_TICKERS,
    unpivot_downloads,
    get_latest_bars,
)
from scoretape.sources.datasets import read_dataset
from scoretape.sources.prices import PriceSource, RecordedPriceSource


def find_restated_closes(downloads: DataFrame, tickers: Sequence[str]) -> DataFrame:
    """Return the first, latest, lowest and highest close for each ticker and day where downloads disagree.

    Duplicate days within a single download are not restatements; the highest close is used.
    """
    bars = unpivot_downloads(
        downloads, tickers, keep=["download_id", "fetched_at"]
    ).filter(col("Close").isNotNull())
    closes = bars.groupBy("Ticker", "Date", "download_id").agg(
        F.max("fetched_at").alias("fetched_at"), F.max("Close").alias("Close")
    )
    version = struct("fetched_at", "download_id", "Close")
    close_stats = closes.groupBy("Ticker", "Date").agg(
        F.min(version)["Close"].alias("first_close"),
        F.max(version)["Close"].alias("latest_close"),
        F.min("Close").alias("lowest_close"),
        F.max("Close").alias("highest_close"),
    )
    return close_stats.filter(col("lowest_close") < col("highest_close"))


def reconcile_closes(
    tickers: DataFrame, source: PriceSource, feed: DataFrame, as_of: date
) -> DataFrame:
    """Count each requested ticker's year-to-date days with matching, differing, API-only and feed-only closes.

    Each source contributes its latest non-empty bar per day. The comparison is null-safe, so two null closes match.
    """
    date_range = DateRange.year_to_date(as_of)
    requested = tickers.select("ticker").distinct()
    api_closes = get_latest_bars(
        source.fetch(requested, date_range), date_range
    ).select(
        col("Ticker").alias("ticker"),
        to_date("Date").alias("trade_date"),
        struct("Close").alias("api"),
    )
    feed_closes = get_latest_values(
        drop_empty_versions(feed).filter(date_range.contains(col("trade_date"))),
        "close_price",
    )
    joined = api_closes.join(
        feed_closes.select(*BAR_KEY, struct("close_price").alias("feed")),
        list(BAR_KEY),
        "full",
    )

    in_api = col("api").isNotNull()
    in_feed = col("feed").isNotNull()
    closes_match = col("api.Close").eqNullSafe(col("feed.close_price"))
    conditions = {
        "agreeing_days": in_api & in_feed & closes_match,
        "differing_days": in_api & in_feed & ~closes_match,
        "api_only_days": ~in_feed,
        "feed_only_days": ~in_api,
    }
    counts = joined.groupBy("ticker").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    return requested.join(counts, "ticker", "left").fillna(0, list(conditions))


def market_download_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report closes restated by later downloads, which a full refresh would silently overwrite."""
    return find_restated_closes(
        read_dataset(spark, data_dir, "market_wide"), DOWNLOAD_TICKERS
    )


def market_source_reconciliation(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile dates and closes between the price API and the bar feed for each watchlist ticker."""
    source = RecordedPriceSource(read_dataset(spark, data_dir, "market_responses"))
    watchlist = read_dataset(spark, data_dir, "watchlist")
    return reconcile_closes(
        watchlist, source, read_dataset(spark, data_dir, "market_bars"), as_of
    )
