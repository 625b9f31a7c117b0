"""Cross-ticker analytics: top movers, calendar alignment, group indices, benchmark betas and correlated peers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    greatest,
    last,
    lead,
    lit,
    product,
    sequence,
    weekday,
    when,
)

from scoretape.functions.dates import DateRange
from scoretape.functions.numbers import relative_change
from scoretape.operators.joins import join_dimension
from scoretape.operators.neighbours import find_most_correlated
from scoretape.operators.ranking import top_n_per_group
from scoretape.operators.summaries import linear_fit
from scoretape.plans.market.bars import (
    DEFAULT_AS_OF,
    compute_daily_returns,
    get_latest_valid_bars,
    ticker_window,
)
from scoretape.sources.datasets import read_dataset

_SATURDAY = 5


def rank_top_movers(feed: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers (``up``) and losers (``down``), breaking ties by ticker in ascending order."""
    direction = when(col("daily_return") > 0, "up").otherwise("down")
    movers = (
        compute_daily_returns(feed)
        .filter(col("daily_return") != 0)
        .withColumn("direction", direction)
    )
    ranked = top_n_per_group(
        movers,
        ["trade_date", "direction"],
        [F.abs("daily_return").desc(), asc("ticker")],
        top_n,
    )
    return ranked.select("trade_date", "direction", "place", "ticker", "daily_return")


def align_closes(
    watchlist: DataFrame, feed: DataFrame, date_range: DateRange
) -> DataFrame:
    """Forward-fill each watchlist ticker's close over the weekdays in ``date_range``, with the price's age in days.

    Each bar is exploded into the dates up to the ticker's next bar, which avoids a calendar join. A ticker's series
    starts at its first bar, and its last bar is carried forward to the end of the range.
    """
    history = feed.filter(col("trade_date") < lit(date_range.end))
    tickers = watchlist.select("ticker").distinct()
    bars = get_latest_valid_bars(
        join_dimension(history, tickers, ["ticker"], "left_semi", spread_by=["bar_id"])
    )
    fill_bounds = {
        "first_day": greatest("trade_date", lit(date_range.start)),
        "last_day": date_sub(
            coalesce(lead("trade_date").over(ticker_window()), lit(date_range.end)), 1
        ),
    }
    effective_bars = bars.withColumns(fill_bounds).filter(
        col("first_day") <= col("last_day")
    )
    filled = effective_bars.withColumn(
        "calendar_date", explode(sequence("first_day", "last_day"))
    )
    return filled.filter(weekday("calendar_date") < _SATURDAY).select(
        "ticker",
        "calendar_date",
        col("trade_date").alias("price_date"),
        "close_price",
        datediff("calendar_date", "trade_date").alias("age_days"),
    )


def compute_group_indices(watchlist: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute each market group's mean daily return and compound it into an index with a base of 100."""
    members = (
        watchlist.filter(col("market_group").isNotNull())
        .select("ticker", "market_group")
        .distinct()
    )
    group_returns = (
        compute_daily_returns(feed)
        .join(members, "ticker")
        .groupBy("market_group", "trade_date")
        .agg(count("*").alias("member_count"), avg("daily_return").alias("mean_return"))
    )
    group_window = Window.partitionBy("market_group").orderBy("trade_date")
    cumulative_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return group_returns.withColumn(
        "index_level", 100 * product(1 + col("mean_return")).over(cumulative_window)
    )


def compute_betas(feed: DataFrame, benchmark: str, min_pairs: int = 20) -> DataFrame:
    """Compute each ticker's beta and correlation against the benchmark, over the days on which both have a bar.

    The benchmark has at most one bar per calendar day, so it is small enough to broadcast.
    """
    benchmark_closes = get_latest_valid_bars(
        feed.filter(col("ticker") == benchmark)
    ).select("trade_date", col("close_price").alias("benchmark_close"))
    # Keep days without a benchmark bar, with null closes, so tickers with no overlapping days still get a row.
    closes = (
        get_latest_valid_bars(feed)
        .join(broadcast(benchmark_closes), "trade_date", "left")
        .withColumn(
            "own_close", when(col("benchmark_close").isNotNull(), col("close_price"))
        )
    )
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    returns = {
        f"{prefix}_return": relative_change(
            col(f"{prefix}_close"), last(f"{prefix}_close", True).over(preceding_window)
        )
        for prefix in ("benchmark", "own")
    }
    fits = (
        closes.withColumns(returns)
        .groupBy("ticker")
        .agg(*linear_fit("benchmark_return", "own_return", min_pairs))
    )
    return fits.select(
        "ticker", "pair_count", col("slope").alias("beta"), "correlation"
    )


def find_closest_peers(feed: DataFrame, min_returns: int = 60) -> DataFrame:
    """Find the approximate nearest neighbour by return correlation for each ticker with enough returns.

    Each series covers every day on which any ticker has a return, with missing returns filled with 0.
    """
    return find_most_correlated(
        compute_daily_returns(feed), "ticker", "trade_date", "daily_return", min_returns
    )


def market_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and losers for each trading day."""
    return rank_top_movers(read_dataset(spark, data_dir, "market_bars"))


def market_aligned_closes(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Align watchlist closes to a common year-to-date calendar, forward-filling holidays and gaps."""
    watchlist = read_dataset(spark, data_dir, "watchlist")
    feed = read_dataset(spark, data_dir, "market_bars")
    return align_closes(watchlist, feed, DateRange.year_to_date(as_of))


def market_group_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight price index for each market group in the watchlist."""
    return compute_group_indices(
        read_dataset(spark, data_dir, "watchlist"),
        read_dataset(spark, data_dir, "market_bars"),
    )


def market_beta(
    spark: SparkSession, data_dir: str, benchmark: str = "ZORVA"
) -> DataFrame:
    """Compute each ticker's beta and correlation against the benchmark, which defaults to the index fund."""
    return compute_betas(read_dataset(spark, data_dir, "market_bars"), benchmark)


def approx_correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's most correlated peer by daily return, using an approximate search."""
    return find_closest_peers(read_dataset(spark, data_dir, "market_bars"))
