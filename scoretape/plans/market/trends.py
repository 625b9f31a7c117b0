"""Per-ticker time series analytics: year-to-date summaries, monthly candles and moving averages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    max_by,
    min_by,
    row_number,
    stddev_samp,
    trunc,
    when,
)

from scoretape.functions.dates import DateRange
from scoretape.functions.numbers import is_finite_positive, relative_change
from scoretape.operators.smoothing import with_exponential_averages
from scoretape.plans.market.bars import (
    DEFAULT_AS_OF,
    get_latest_valid_bars,
    ticker_window,
    with_daily_return,
)
from scoretape.sources.datasets import read_dataset


def _valid_price(col_name: str) -> Column:
    return when(is_finite_positive(col(col_name)), col(col_name))


def _valid_volume() -> Column:
    return when(col("volume") >= 0, col("volume"))


def summarise_year_to_date(
    tickers: DataFrame, feed: DataFrame, as_of: date
) -> DataFrame:
    """Compute each requested ticker's return, maximum drawdown and total volume from 1 January up to ``as_of``."""
    bars = get_latest_valid_bars(
        feed.filter(DateRange.year_to_date(as_of).contains(col("trade_date"))), "volume"
    )
    running_peak = F.max("close_price").over(
        ticker_window().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    first_close = min_by("close_price", "trade_date")
    last_close = max_by("close_price", "trade_date")
    summaries = (
        bars.withColumn("drawdown", 1 - col("close_price") / running_peak)
        .groupBy("ticker")
        .agg(
            count("*").alias("bar_count"),
            first_close.alias("first_close"),
            last_close.alias("last_close"),
            relative_change(last_close, first_close).alias("ytd_return"),
            F.max("drawdown").alias("max_drawdown"),
            F.sum(_valid_volume()).alias("total_volume"),
        )
    )
    return (
        tickers.select("ticker")
        .distinct()
        .join(summaries, "ticker", "left")
        .fillna(0, ["bar_count"])
    )


def aggregate_monthly_candles(feed: DataFrame) -> DataFrame:
    """Aggregate daily bars per ticker and month: first open, highest high, lowest low, last close and total volume."""
    bars = get_latest_valid_bars(
        feed, "open_price", "high_price", "low_price", "volume"
    )
    valid_open_date = when(is_finite_positive(col("open_price")), col("trade_date"))
    return bars.groupBy(
        "ticker", trunc("trade_date", "month").alias("month_start")
    ).agg(
        count("*").alias("bar_count"),
        min_by("open_price", valid_open_date).alias("open_price"),
        F.max(_valid_price("high_price")).alias("high_price"),
        F.min(_valid_price("low_price")).alias("low_price"),
        max_by("close_price", "trade_date").alias("close_price"),
        F.sum(_valid_volume()).alias("volume"),
    )


def compute_rolling_metrics(feed: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute daily returns and the rolling mean close and volatility, which are null until the window is full."""
    rolling_window = ticker_window().rowsBetween(1 - window_size, Window.currentRow)
    row_num = row_number().over(ticker_window())
    return with_daily_return(get_latest_valid_bars(feed)).withColumns(
        {
            f"mean_close_{window_size}": when(
                row_num >= window_size, avg("close_price").over(rolling_window)
            ),
            f"volatility_{window_size}": when(
                row_num > window_size, stddev_samp("daily_return").over(rolling_window)
            ),
        }
    )


def compute_emas(feed: DataFrame, spans: Sequence[int] = (12, 26)) -> DataFrame:
    """Compute an exponential moving average of the close (``ema_<span>``) per span over each ticker's full history."""
    spans_by_col = {f"ema_{span}": span for span in spans}
    return with_exponential_averages(
        get_latest_valid_bars(feed), "ticker", "trade_date", "close_price", spans_by_col
    )


def market_ytd_summary(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each watchlist ticker's year-to-date return, maximum drawdown and total volume."""
    watchlist = read_dataset(spark, data_dir, "watchlist")
    return summarise_year_to_date(
        watchlist, read_dataset(spark, data_dir, "market_bars"), as_of
    )


def market_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily prices into monthly candles per ticker."""
    return aggregate_monthly_candles(read_dataset(spark, data_dir, "market_bars"))


def market_rolling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's closes with the daily return, 20-day moving average and 20-day volatility."""
    return compute_rolling_metrics(read_dataset(spark, data_dir, "market_bars"))


def market_ema_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages for each ticker."""
    return compute_emas(read_dataset(spark, data_dir, "market_bars"))
