"""The price source interface, and parsing of API responses into daily bars."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from scoretape.functions.dates import DateRange, parse_iso_date
from scoretape.functions.json_text import parse_json_array, json_array_size
from scoretape.functions.names import clean_column_names
from scoretape.operators.joins import join_dimension
from scoretape.operators.partitioning import repartition_if_few_files
from scoretape.sources.http_client import HTTP_OK

# Schema of one element of the payload array, using the API's field names.
API_BAR_SCHEMA = StructType(
    [
        StructField("Date", StringType()),
        *(
            StructField(name, DoubleType())
            for name in ("Open", "High", "Low", "Close", "Adj Close")
        ),
        StructField("Volume", LongType()),
    ]
)


class PriceSource(Protocol):
    """Source of bars for the market refresh: recorded responses, the live API or a provider's client."""

    def fetch(self, tickers_df: DataFrame, date_range: DateRange) -> DataFrame:
        """Request the bars in the date range for each distinct ``ticker``.

        Returns one row per call, including failed calls, with the ``market_responses`` schema.
        Payloads may contain dates outside the range.
        """


@dataclass(frozen=True)
class RecordedPriceSource:
    """Serves requests from a table of recorded responses."""

    responses: DataFrame

    def fetch(self, tickers_df: DataFrame, date_range: DateRange) -> DataFrame:
        responses_df = repartition_if_few_files(self.responses, "response_id")
        return join_dimension(
            responses_df, tickers_df, ["ticker"], "left_semi", spread_by=["response_id"]
        )


def bars_received() -> Column:
    """Return a response's bar count, or null unless it has status 200 and a valid JSON array as its payload."""
    return when(col("http_status") == HTTP_OK, json_array_size(col("payload")))


def parse_response_bars(responses_df: DataFrame) -> DataFrame:
    """Explode valid responses into one row per bar, with clean column names and its ``position`` in the payload.

    ``Date`` is the exchange-local date, or null if the bar's date is missing or invalid.
    """
    successful_df = responses_df.filter(col("http_status") == HTTP_OK)
    exploded_bars = posexplode(parse_json_array(col("payload"), API_BAR_SCHEMA)).alias(
        "position", "bar"
    )
    flattened_df = (
        successful_df.select("response_id", "ticker", "fetched_at", exploded_bars)
        .select("*", "bar.*")
        .drop("bar")
    )
    return clean_column_names(flattened_df).withColumn(
        "Date", parse_iso_date(col("Date"))
    )
