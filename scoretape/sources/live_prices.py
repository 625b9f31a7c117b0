"""Call the live price API from the executors, so that neither tickers nor responses are collected to the driver."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, url_encode, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scoretape.functions.dates import DateRange
from scoretape.session import materialize
from scoretape.sources.http_client import RetryingHttpClient

_API_CALL_SCHEMA = "ticker string, attempt int, fetched_at timestamp_ntz, http_status int, payload string"
_CALLS_PER_BATCH = 200


@dataclass(frozen=True)
class LivePriceSource:
    """Fetches each ticker from ``url``, a template with ``{ticker}``, ``{start}`` and an exclusive ``{end}``.

    Tickers are partitioned across ``connections`` tasks, which share the ``calls_per_second`` rate limit equally.
    Calls are read-only, so failed tasks are safe to retry.
    """

    url: str
    calls_per_second: float = 5.0
    connections: int = 4
    client: RetryingHttpClient = field(default_factory=RetryingHttpClient)

    def requests(self, tickers_df: DataFrame, date_range: DateRange) -> DataFrame:
        """Return the ``ticker`` and ``url`` of each request, or no rows if the date range is empty."""
        template = self.url.replace("{start}", str(date_range.start)).replace(
            "{end}", str(date_range.end)
        )
        encoded_ticker = F.replace(url_encode("ticker"), lit("+"), lit("%20"))
        url = F.replace(lit(template), lit("{ticker}"), encoded_ticker)
        return tickers_df.where(lit(date_range.start < date_range.end)).select(
            "ticker", url.alias("url")
        )

    def fetch(self, tickers_df: DataFrame, date_range: DateRange) -> DataFrame:
        """Return one row per API call. The result is materialized eagerly, so reusing it never repeats the calls."""
        client = replace(self.client, pause=self.connections / self.calls_per_second)
        arrow_schema = to_arrow_schema(StructType.fromDDL(_API_CALL_SCHEMA))

        def call_api(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            calls = (
                (
                    request["ticker"],
                    attempt,
                    datetime.now(UTC).replace(tzinfo=None),
                    response.status,
                    response.body,
                )
                for batch in batches
                for request in batch.to_pylist()
                for attempt, response in enumerate(client.get(request["url"]))
            )
            for call_batch in batched(calls, _CALLS_PER_BATCH):
                yield pa.record_batch(list(zip(*call_batch)), schema=arrow_schema)

        calls_df = (
            self.requests(tickers_df, date_range)
            .repartition(self.connections, "url")
            .mapInArrow(call_api, _API_CALL_SCHEMA)
        )
        response_id = xxhash64("ticker", "fetched_at", "attempt").alias("response_id")
        return materialize(
            calls_df.select(
                response_id, "ticker", "fetched_at", "http_status", "payload"
            )
        )
