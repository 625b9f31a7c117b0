"""Replay recorded calls through the live HTTP client, to test a refresh or a retry policy offline."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from scoretape.functions.dates import DateRange
from scoretape.operators.joins import join_dimension
from scoretape.session import materialize
from scoretape.sources.http_client import RetryingHttpClient, HttpResponse

_CALLS_PER_BATCH = 200


@dataclass(frozen=True)
class ReplayPriceSource:
    """Replays recorded API responses to ``client``, including throttling, errors and truncated payloads.

    Calls for each ticker and day are grouped into requests, each ending at the first non-retryable response.
    The client consumes a request's responses in order until it stops retrying; any that remain are dropped.
    Calls are partitioned by ticker and day to avoid skew from frequently polled tickers.
    """

    responses: DataFrame
    client: RetryingHttpClient = field(
        default_factory=lambda: RetryingHttpClient(first_backoff=0)
    )

    def fetch(self, tickers_df: DataFrame, date_range: DateRange) -> DataFrame:
        """Return one row per call that the client made."""
        base_client = self.client
        arrow_schema = to_arrow_schema(self.responses.schema)

        def to_response(call: dict) -> HttpResponse:
            return HttpResponse(call["http_status"], call["payload"])

        def group_into_requests(calls: Iterable[dict]) -> Iterator[list[dict]]:
            for _, daily_calls in groupby(
                calls, lambda call: (call["ticker"], call["fetched_at"].date())
            ):
                attempts = []
                for call in daily_calls:
                    attempts.append(call)
                    if not to_response(call).is_worth_retrying():
                        yield attempts
                        attempts = []
                yield attempts

        def replay_calls(calls: Iterable[dict]) -> Iterator[dict]:
            pending_calls = deque()
            client = replace(
                base_client,
                send=lambda url, timeout: to_response(pending_calls.popleft()),
            )
            for attempts in filter(None, group_into_requests(calls)):
                pending_calls = deque(attempts)
                yield from (
                    call for call, _ in zip(attempts, client.get(attempts[0]["ticker"]))
                )

        def replay_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            calls = replay_calls(
                chain.from_iterable(batch.to_pylist() for batch in batches)
            )
            return (
                pa.RecordBatch.from_pylist(call_batch, arrow_schema)
                for call_batch in batched(calls, _CALLS_PER_BATCH)
            )

        responses_df = join_dimension(
            self.responses,
            tickers_df,
            ["ticker"],
            "left_semi",
            spread_by=["response_id"],
        )
        partitioned_df = responses_df.repartition(
            "ticker", col("fetched_at").cast("date")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "ticker", "fetched_at", "response_id"
        )
        return materialize(
            sorted_df.mapInArrow(replay_partition, self.responses.schema)
        )
