"""Streaming jobs that update market tables from price bars and API responses. Late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from scoretape.functions.dates import start_of_hour
from scoretape.functions.numbers import is_finite_positive, relative_change
from scoretape.operators.joins import broadcast_if_small, estimate_row_bytes
from scoretape.operators.ranking import top_n_per_group
from scoretape.operators.versions import latest_per_key
from scoretape.plans.market.bars import BAR_KEY, BAR_VERSION
from scoretape.session import ScratchSpace
from scoretape.sources.datasets import read_dataset
from scoretape.sources.http_client import HTTP_OK, HTTP_TOO_MANY_REQUESTS
from scoretape.sources.prices import bars_received
from scoretape.streaming.replay import replay_as_stream
from scoretape.streaming.runner import StreamRunner
from scoretape.warehouse import Warehouse

QUOTES_TABLE = "latest_quotes"
HEALTH_TABLE = "api_health"

_QUOTE_BUCKETS = 32
_QUOTE_COLS = ("trade_date", "close_price", *BAR_VERSION)


def follow_latest_quotes(
    feed: DataFrame, runner: StreamRunner, slots: int = _QUOTE_BUCKETS
) -> StreamingQuery:
    """Maintain a table of each ticker's latest close and its change from the previous close.

    Each row stores the bar versions of the ticker's last two trading days, which is all that a new, late or revised
    bar can affect. Each batch writes its tickers to one of ``slots`` partitions, chosen round-robin, and the latest
    row per ticker is the current one. The batch also copies forward the current rows of the next slot, on average a
    small fraction of the table. As a result, no batch overwrites a needed row, even if it is interrupted or retried.
    """
    closes = feed.filter(is_finite_positive(col("close_price"))).select(
        "ticker", *_QUOTE_COLS
    )

    def build_batch_quotes(closes: DataFrame, batch_id: int) -> DataFrame:
        batch_cols = {
            "batch_id": lit(batch_id).cast("bigint"),
            "slot": lit(batch_id % slots),
        }
        return _build_latest_quotes(closes).withColumns(batch_cols)

    def upsert(batch_df: DataFrame, batch_id: int, warehouse: Warehouse) -> None:
        existing_quotes = warehouse.read(QUOTES_TABLE).filter(
            col("slot") != batch_id % slots
        )
        is_expiring = col("slot") == (batch_id + 1) % slots
        changed_tickers = batch_df.select("ticker", lit(True).alias("is_changed"))
        candidate_tickers = changed_tickers.union(
            existing_quotes.filter(is_expiring).select("ticker", lit(False))
        )
        affected_tickers = candidate_tickers.groupBy("ticker").agg(
            bool_or("is_changed").alias("is_changed")
        )
        with ScratchSpace(warehouse.spark) as scratch:
            affected_tickers, metrics = scratch.store_and_measure(
                affected_tickers,
                {"size": F.sum(estimate_row_bytes(affected_tickers.columns))},
            )
            versions = existing_quotes.join(
                broadcast_if_small(affected_tickers, metrics["size"] or 0), "ticker"
            )
            current_quotes = latest_per_key(versions, ["ticker"], ["batch_id"]).filter(
                col("is_changed") | is_expiring
            )
            stored_closes = current_quotes.select("ticker", inline("last_days"))
            warehouse.replace_partitions(
                QUOTES_TABLE,
                build_batch_quotes(batch_df.unionByName(stored_closes), batch_id),
                "slot",
            )

    runner.warehouse.ensure_table(
        QUOTES_TABLE, build_batch_quotes(closes, 0).schema, "slot"
    )
    return runner.start(QUOTES_TABLE, closes, upsert)


def read_latest_quotes(warehouse: Warehouse) -> DataFrame:
    """Return the latest quote per ticker from the table written by ``follow_latest_quotes``."""
    quotes = warehouse.read(QUOTES_TABLE).drop("last_days", "slot")
    return latest_per_key(quotes, ["ticker"], ["batch_id"]).drop("batch_id")


def _build_latest_quotes(closes: DataFrame) -> DataFrame:
    last_days = top_n_per_group(
        latest_per_key(closes, BAR_KEY, BAR_VERSION),
        ["ticker"],
        [desc("trade_date")],
        2,
    )
    latest_close, previous_close = (
        F.max(when(col("place") == rank, col("close_price"))) for rank in (1, 2)
    )
    return last_days.groupBy("ticker").agg(
        F.max("trade_date").alias("trade_date"),
        latest_close.alias("close_price"),
        previous_close.alias("previous_close"),
        relative_change(latest_close, previous_close).alias("daily_change"),
        sort_array(collect_list(struct(*_QUOTE_COLS))).alias("last_days"),
    )


def aggregate_hourly_health(responses: DataFrame) -> DataFrame:
    """Count API calls per hour, in total and by outcome: good, broken (HTTP 200 but unusable), throttled or failed."""
    outcome = (
        when(bars_received().isNotNull(), "good")
        .when(col("http_status") == HTTP_OK, "broken")
        .when(col("http_status") == HTTP_TOO_MANY_REQUESTS, "throttled")
        .otherwise("failed")
    )
    calls = responses.select(
        start_of_hour(col("fetched_at")).alias("hour_start"), outcome.alias("outcome")
    )
    outcomes = ("good", "broken", "throttled", "failed")
    return calls.groupBy("hour_start").agg(
        count("*").alias("calls"),
        *(count_if(col("outcome") == name).alias(f"{name}_calls") for name in outcomes),
    )


def follow_api_health(responses: DataFrame, runner: StreamRunner) -> StreamingQuery:
    """Maintain a table of ``aggregate_hourly_health`` results for the price API. The state has one row per hour."""
    return runner.start_report(HEALTH_TABLE, aggregate_hourly_health(responses))


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all bars as a stream, restarting once midway, and return the latest quotes."""
    warehouse = Warehouse.fresh(spark, "quote_stream")
    replay_as_stream(
        read_dataset(spark, data_dir, "market_bars").select("ticker", *_QUOTE_COLS),
        follow_latest_quotes,
        warehouse,
    )
    return read_latest_quotes(warehouse)


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all API responses as a stream, restarting once midway, and return the hourly counts."""
    responses = read_dataset(spark, data_dir, "market_responses").select(
        "fetched_at", "http_status", "payload"
    )
    warehouse = Warehouse.fresh(spark, "health_stream")
    replay_as_stream(responses, follow_api_health, warehouse)
    return warehouse.read(HEALTH_TABLE)
