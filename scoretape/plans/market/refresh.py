"""Full refresh of the year-to-date market table from the price API."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, when
from pyspark.sql.types import StructType

from scoretape.functions.dates import DateRange, format_date
from scoretape.operators.partitioning import repartition_if_few_files
from scoretape.operators.reshape import drop_all_missing, wide_to_long
from scoretape.operators.versions import latest_per_key
from scoretape.plans.market.bars import DEFAULT_AS_OF
from scoretape.session import materialize_with_metrics
from scoretape.sources.datasets import read_dataset
from scoretape.sources.prices import (
    PriceSource,
    RecordedPriceSource,
    bars_received,
    parse_response_bars,
)
from scoretape.sources.replayed_prices import ReplayPriceSource
from scoretape.warehouse import EmptyResultError, Warehouse

log = logging.getLogger(__name__)

MARKET_TABLE = "global_market_data"
FETCH_OUTCOMES_TABLE = "market_fetch_outcomes"
MARKET_VALUES = ("Open", "High", "Low", "Close", "Adj_Close", "Volume")

# The tickers requested in a wide-format download, and the schema of the fields for each ticker returned.
DOWNLOAD_TICKERS = ("ZORVA", "QELUM", "VUNTO", "KYBRA", "MOXEL", "DRAVU", "NULVO")
DOWNLOAD_FIELDS = "Open double, High double, Low double, Close double, Volume bigint"


@dataclass(frozen=True)
class RefreshReport:
    """Result of a refresh. ``table`` is the stored table after the run, unchanged if ``rows_written`` is 0.

    Of the requested tickers, ``fresh_tickers`` counts those with new bars, ``carried_tickers`` lists those that failed
    and kept their existing bars, and ``skipped_tickers`` lists those that returned no bars.
    """

    rows_written: int
    table: DataFrame
    fresh_tickers: int
    carried_tickers: DataFrame
    skipped_tickers: DataFrame


def get_latest_bars(responses: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the latest non-empty bar for each ticker and day in ``date_range``."""
    bars = drop_all_missing(
        parse_response_bars(responses).filter(date_range.contains(col("Date"))),
        MARKET_VALUES,
    )
    latest_bars = latest_per_key(
        bars, ["ticker", "Date"], ["fetched_at", "response_id", "position"]
    )
    return latest_bars.select(
        format_date(col("Date")).alias("Date"),
        *MARKET_VALUES,
        col("ticker").alias("Ticker"),
    )


def refresh_market(
    tickers: DataFrame,
    as_of: date,
    source: PriceSource,
    warehouse: Warehouse,
    table: str = MARKET_TABLE,
) -> RefreshReport:
    """Fetch each ``ticker``'s bars from 1 January up to ``as_of`` and overwrite the table with them.

    If no bars are returned, for example on 1 January or during an API outage, the table is left unchanged and the
    report shows zero rows written.
    """
    date_range = DateRange.year_to_date(as_of)
    requested = tickers.select("ticker").distinct()
    bars = get_latest_bars(source.fetch(requested, date_range), date_range)
    try:
        return _build_refresh_report(
            warehouse.refresh(table, bars),
            warehouse.read(table),
            requested,
            failed=requested.limit(0),
        )
    except EmptyResultError:
        return _build_empty_report(bars, requested, warehouse, table)


def refresh_live(
    tickers: DataFrame,
    source: PriceSource,
    warehouse: Warehouse,
    today: date | None = None,
    table: str = MARKET_TABLE,
) -> RefreshReport:
    """Refresh the table up to today from the live API and write each ticker's fetch outcome to a separate table.

    If every attempt for a ticker fails, its existing year-to-date bars are retained, so a temporary API outage
    only loses the latest prices, not the ticker's history. If no ticker has new bars, the table is left unchanged.
    """
    date_range = DateRange.year_to_date(today or date.today())
    requested = tickers.select("ticker").distinct()
    responses = source.fetch(requested, date_range)
    warehouse.overwrite(
        FETCH_OUTCOMES_TABLE, summarise_fetch_outcomes(requested, responses)
    )
    failed = (
        warehouse.read(FETCH_OUTCOMES_TABLE)
        .filter(col("outcome") == "failed")
        .select("ticker")
    )
    bars, metrics = materialize_with_metrics(
        get_latest_bars(responses, date_range), {"bars": count("*")}
    )
    if not metrics["bars"]:
        return _build_empty_report(bars, requested, warehouse, table)
    if not warehouse.ensure_table(table, bars.schema):
        existing_bars = warehouse.read(table).filter(
            date_range.contains(to_date("Date"))
        )
        bars = bars.unionByName(
            existing_bars.join(
                failed, existing_bars.Ticker == failed.ticker, "left_semi"
            )
        )
    return _build_refresh_report(
        warehouse.refresh(table, bars), warehouse.read(table), requested, failed
    )


def _build_empty_report(
    bars: DataFrame, requested: DataFrame, warehouse: Warehouse, table: str
) -> RefreshReport:
    log.warning("no ticker delivered bars of this year; %s is left as it was", table)
    stored_bars = warehouse.read(table) if warehouse.exists(table) else bars.limit(0)
    return RefreshReport(0, stored_bars, 0, requested.limit(0), requested)


def _build_refresh_report(
    rows_written: int, stored_bars: DataFrame, requested: DataFrame, failed: DataFrame
) -> RefreshReport:
    stored_tickers = stored_bars.select(
        stored_bars.Ticker.alias("ticker"), lit(True).alias("is_held")
    ).distinct()
    flagged = requested.join(stored_tickers, "ticker", "left").join(
        failed.withColumn("has_failed", lit(True)), "ticker", "left"
    )
    status_col = (
        when(col("is_held").isNull(), "skipped")
        .when(col("has_failed"), "carried")
        .otherwise("fresh")
    )
    statuses = flagged.select("ticker", status_col.alias("fate"))
    stats_by_status = {
        status: stats
        for status, *stats in statuses.groupBy("fate")
        .agg(count("*"), F.min("ticker"))
        .collect()
    }
    if "carried" in stats_by_status:
        log.warning(
            "%d requested tickers, such as %r, failed and keep their old bars",
            *stats_by_status["carried"],
        )
    if "skipped" in stats_by_status:
        log.warning(
            "%d requested tickers, such as %r, have no bars and were skipped",
            *stats_by_status["skipped"],
        )
    carried, skipped = (
        statuses.filter(col("fate") == status).select("ticker")
        for status in ("carried", "skipped")
    )
    return RefreshReport(
        rows_written, stored_bars, stats_by_status["fresh"][0], carried, skipped
    )


def summarise_fetch_outcomes(tickers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the call, failure and bar counts, last success time and fetch outcome for each requested ticker."""
    bar_counts = repartition_if_few_files(responses, "response_id").select(
        "ticker", "fetched_at", bars_received().alias("bars")
    )
    ticker_stats = bar_counts.groupBy("ticker").agg(
        count("*").alias("calls"),
        count_if(col("bars").isNull()).alias("failed_calls"),
        F.sum("bars").alias("bars_received"),
        F.max(when(col("bars").isNotNull(), col("fetched_at"))).alias(
            "last_success_at"
        ),
    )
    outcome = (
        when(col("calls") == 0, "never_called")
        .when(col("failed_calls") == col("calls"), "failed")
        .when(col("bars_received") == 0, "empty")
        .otherwise("delivered")
    )
    requested = tickers.select("ticker").distinct().join(ticker_stats, "ticker", "left")
    return requested.fillna(0, ["calls", "failed_calls", "bars_received"]).withColumn(
        "outcome", outcome
    )


def unpivot_downloads(
    downloads: DataFrame, tickers: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot ``<ticker>_<field>`` columns to one row per download, day and ticker, dropping rows with no values."""
    wide_df = downloads.withColumn("Date", format_date(col("bar_time")))
    prefixes = {ticker.upper(): f"{ticker}_" for ticker in tickers}
    return wide_to_long(
        wide_df,
        [*keep, "Date"],
        prefixes,
        StructType.fromDDL(DOWNLOAD_FIELDS),
        "Ticker",
    )


def market_ytd_refresh(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the market table for the watchlist from the recorded responses, and return it."""
    source = RecordedPriceSource(read_dataset(spark, data_dir, "market_responses"))
    warehouse = Warehouse.for_job(spark, "market_refresh", data_dir)
    return refresh_market(
        read_dataset(spark, data_dir, "watchlist"), as_of, source, warehouse
    ).table


def market_live_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live refresh, including retries, against the recorded API calls, as of the date of the last call."""
    responses = read_dataset(spark, data_dir, "market_responses")
    today = responses.agg(F.max("fetched_at").cast("date")).first()[0]
    warehouse = Warehouse.for_job(spark, "live_refresh", data_dir)
    return refresh_live(
        read_dataset(spark, data_dir, "watchlist"),
        ReplayPriceSource(responses),
        warehouse,
        today,
    ).table


def market_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the price API fetch outcome for each watchlist ticker so that none is skipped silently."""
    return summarise_fetch_outcomes(
        read_dataset(spark, data_dir, "watchlist"),
        read_dataset(spark, data_dir, "market_responses"),
    )


def market_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot wide-format downloads to one row per download, ticker and day, dropping days with no data."""
    return unpivot_downloads(
        read_dataset(spark, data_dir, "market_wide"),
        DOWNLOAD_TICKERS,
        keep=["download_id"],
    )
