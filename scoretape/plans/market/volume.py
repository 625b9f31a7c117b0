"""Trading volume analytics: daily turnover quantiles and next-day volume forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lit,
    ln,
    percentile_approx,
    row_number,
    trunc,
    when,
)

from scoretape.operators.regression import Evaluation, evaluate, fit_model
from scoretape.plans.market.bars import (
    BAR_KEY,
    get_latest_values,
    get_latest_valid_bars,
    ticker_window,
)
from scoretape.session import materialize
from scoretape.sources.datasets import read_dataset

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_SKETCH_ACCURACY = 2_000
_TRADING_DAYS_PER_WEEK = 5
_TRADING_DAYS_PER_MONTH = 20


def estimate_turnover_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute monthly bar counts and approximate percentiles of turnover (close * volume) from one mergeable sketch."""
    bars = get_latest_valid_bars(feed, "volume").filter(col("volume") >= 0)
    turnover = col("close_price") * col("volume")
    quantiles = percentile_approx(
        turnover,
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_SKETCH_ACCURACY,
    )
    return bars.groupBy(trunc("trade_date", "month").alias("month_start")).agg(
        count("*").alias("bar_count"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def forecast_volumes(feed: DataFrame, holdout_start: date) -> Evaluation:
    """Forecast the log volume of each holdout bar from the ticker's earlier bars and report the ``mae``.

    A single linear model for all tickers is trained on the days before ``holdout_start``. It predicts the deviation
    from the trailing five-day mean, using the deviations of the last two days and the longer-term means as features.
    Errors are also reported for two baselines: the previous day's value and the five-day mean.
    """
    window = ticker_window()
    log_volume = col("log_volume")
    week_mean = col("week_mean")
    bars = (
        get_latest_values(feed, "volume")
        .filter(col("volume") > 0)
        .select(*BAR_KEY, ln("volume").alias("log_volume"))
    )
    features = {
        "previous": lag(log_volume).over(window),
        "before_previous": lag(log_volume, 2).over(window),
        "month_mean": avg(log_volume).over(
            window.rowsBetween(-_TRADING_DAYS_PER_MONTH, -1)
        ),
        "overall_mean": avg(log_volume).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }
    full_week_mean = when(
        row_number().over(window) > _TRADING_DAYS_PER_WEEK,
        avg(log_volume).over(window.rowsBetween(-_TRADING_DAYS_PER_WEEK, -1)),
    )
    features_df = materialize(
        bars.withColumns(features | {"week_mean": full_week_mean}).filter(
            week_mean.isNotNull()
        )
    )

    is_holdout = col("trade_date") >= lit(holdout_start)
    train_df = features_df.filter(~is_holdout).withColumns(
        {"label": log_volume - week_mean, "weight": lit(1.0)}
    )
    predicted_deviation = fit_model(
        train_df, [col(name) - week_mean for name in features]
    ).linear
    forecasts = features_df.filter(is_holdout).withColumn(
        "predicted_log_volume", week_mean + predicted_deviation
    )

    prediction_cols = {
        "mae": "predicted_log_volume",
        "mae_previous_day": "previous",
        "mae_week_mean": "week_mean",
    }
    metrics = {
        name: avg(F.abs(col(prediction_col) - log_volume))
        for name, prediction_col in prediction_cols.items()
    }
    return evaluate(
        "volume forecast",
        forecasts,
        metrics,
        keep=[*BAR_KEY, "log_volume", "predicted_log_volume"],
    )


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daily turnover across all tickers, by month."""
    return estimate_turnover_quantiles(read_dataset(spark, data_dir, "market_bars"))


def market_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each ticker's volume one trading day ahead, from 1 May 2024 onwards."""
    return forecast_volumes(
        read_dataset(spark, data_dir, "market_bars"), date(2024, 5, 1)
    ).predictions
