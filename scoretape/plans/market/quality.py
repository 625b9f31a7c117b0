"""Data quality checks for invalid bars and missing trading days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    greatest,
    lag,
    lead,
    least,
    row_number,
    when,
)

from scoretape.functions.numbers import count_true, is_finite_positive, nan_to_null
from scoretape.plans.market.bars import BAR_KEY, BAR_VALUES, PRICES, ticker_window
from scoretape.sources.datasets import read_dataset


def find_rule_violations(feed: DataFrame) -> DataFrame:
    """Return one row per bar version and violated rule. Comparisons with missing values are not violations."""
    prices = [nan_to_null(col(name)) for name in PRICES]
    open_price, high_price, low_price, close_price = prices
    null_count = count_true(value.isNull() for value in (*prices, col("volume")))
    rules = {
        "all_missing": null_count == len(BAR_VALUES),
        "partly_missing": null_count.between(1, len(BAR_VALUES) - 1),
        "bad_price": count_true(~is_finite_positive(price) for price in prices) > 0,
        "high_below_low": high_price < low_price,
        "outside_range": (greatest(open_price, close_price) > high_price)
        | (least(open_price, close_price) < low_price),
        "negative_volume": col("volume") < 0,
    }
    violations = explode(
        array(*(when(is_violated, name) for name, is_violated in rules.items()))
    ).alias("broken_rule")
    return (
        feed.select("bar_id", violations, *BAR_KEY)
        .filter(col("broken_rule").isNotNull())
        .distinct()
    )


def find_gaps(feed: DataFrame) -> DataFrame:
    """Find each ticker's gaps: consecutive trading days with no valid close, between two days that have one.

    A trading day is a day on which any ticker has a valid close. The calendar has one row per day, so it is
    small enough for a single-partition window and a broadcast join.
    """
    ticker_dates = feed.filter(is_finite_positive(col("close_price"))).select(*BAR_KEY)
    calendar_window = Window.orderBy("trade_date")
    calendar = (
        ticker_dates.select("trade_date")
        .distinct()
        .withColumns(
            {
                "day_no": row_number().over(calendar_window),
                "day_before": lag("trade_date").over(calendar_window),
                "day_after": lead("trade_date").over(calendar_window),
            }
        )
    )
    intervals = (
        ticker_dates.distinct()
        .join(broadcast(calendar), "trade_date")
        .select(
            "ticker",
            lag("day_after").over(ticker_window()).alias("gap_start"),
            col("day_before").alias("gap_end"),
            (col("day_no") - lag("day_no").over(ticker_window()) - 1).alias(
                "missing_days"
            ),
        )
    )
    return intervals.filter(col("missing_days") > 0)


def market_bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bars with missing or invalid values before they are loaded into the market table."""
    return find_rule_violations(read_dataset(spark, data_dir, "market_bars"))


def market_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ranges of trading days missing from each ticker's history so that they can be backfilled."""
    return find_gaps(read_dataset(spark, data_dir, "market_bars"))
