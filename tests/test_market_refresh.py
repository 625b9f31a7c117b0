"""Tests for the year-to-date market refresh and its price sources. All URLs and responses are synthetic."""

import email.message
import io
import json
import urllib.error
import urllib.request
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.errors import PythonException

from scoretape.functions.dates import DateRange
from scoretape.plans.market import refresh
from scoretape.plans.market.refresh import (
    FETCH_OUTCOMES_TABLE,
    MARKET_TABLE,
    refresh_live,
    refresh_market,
)
from scoretape.sources import http_client
from scoretape.sources.client_prices import create_client_price_source
from scoretape.sources.http_client import (
    ApiUnavailableError,
    RetryingHttpClient,
    HttpResponse,
    http_get,
)
from scoretape.sources.live_prices import LivePriceSource
from scoretape.sources.prices import RecordedPriceSource
from scoretape.sources.replayed_prices import ReplayPriceSource
from tests.helpers import make_dataset_df, rows, run_sql

PAYLOAD = json.dumps(
    [
        {
            "Date": "2024-01-02T00:00:00+09:00",
            "Close": 1.5,
            "Adj Close": 1.25,
            "Volume": 10,
        }
    ]
)
AS_OF = date(2024, 2, 1)


def watchlist(spark, *tickers):
    return make_dataset_df(
        spark, "watchlist", [{"ticker": ticker} for ticker in tickers]
    )


@pytest.fixture
def recorded(spark):
    response = {
        "response_id": 1,
        "ticker": "A",
        "fetched_at": datetime(2024, 1, 3),
        "http_status": 200,
    }
    return RecordedPriceSource(
        make_dataset_df(spark, "market_responses", [response | {"payload": PAYLOAD}])
    )


def test_refresh_reports_skipped_tickers_and_is_idempotent(spark, warehouse, recorded):
    for _ in range(2):
        report = refresh_market(
            watchlist(spark, "A", "A", "a"), AS_OF, recorded, warehouse
        )
        assert report.rows_written == 1
        assert rows(report.skipped_tickers) == [("a",)]
        assert rows(report.table) == [
            ("2024-01-02", None, None, None, 1.5, 1.25, 10, "A")
        ]


def test_empty_refresh_does_not_create_or_overwrite_table(spark, warehouse, recorded):
    watchlist_df = watchlist(spark, "A")
    new_year = date(2025, 1, 1)
    assert refresh_market(watchlist_df, new_year, recorded, warehouse).rows_written == 0
    assert not warehouse.exists(MARKET_TABLE)
    refresh_market(watchlist_df, AS_OF, recorded, warehouse)
    report = refresh_market(watchlist_df, new_year, recorded, warehouse)
    assert (report.rows_written, report.table.count()) == (0, 1)


def test_live_source_fetches_each_ticker_from_its_own_url(spark, warehouse, tmp_path):
    (tmp_path / "A B&C.QS_2024-01-01_2024-02-01").write_text(PAYLOAD)
    source = LivePriceSource(
        tmp_path.as_uri() + "/{ticker}_{start}_{end}",
        1000,
        client=RetryingHttpClient(first_backoff=0),
    )
    report = refresh_market(
        watchlist(spark, "A B&C.QS", "GONE"), AS_OF, source, warehouse
    )
    assert rows(report.table.select("Ticker", "Close")) == [("A B&C.QS", 1.5)]
    assert rows(report.skipped_tickers) == [("GONE",)]


def test_live_source_records_every_attempt_and_does_not_refetch(spark, tmp_path):
    responses = [
        HttpResponse(429, ""),
        HttpResponse(None),
        HttpResponse(200, PAYLOAD[:-5]),
        HttpResponse(200, PAYLOAD),
    ]

    def fake_send(url, timeout):
        call_count = len(list(tmp_path.iterdir()))
        (tmp_path / str(call_count)).touch()
        return responses[call_count]

    source = LivePriceSource(
        "made-up:{ticker}",
        1000,
        client=RetryingHttpClient(first_backoff=0, send=fake_send),
    )
    assert source.fetch(
        watchlist(spark, "A"), DateRange.year_to_date(date(2024, 1, 1))
    ).isEmpty()
    responses_df = source.fetch(watchlist(spark, "A"), DateRange.year_to_date(AS_OF))
    assert [
        row.http_status for row in responses_df.orderBy("fetched_at").collect()
    ] == [429, None, 200, 200]
    assert (
        responses_df.select("response_id").distinct().count()
        == len(list(tmp_path.iterdir()))
        == 4
    )


def test_failed_ticker_keeps_existing_bars(spark, warehouse):
    def refresh_and_get_closes(responses, as_of=AS_OF):
        client = RetryingHttpClient(
            first_backoff=0, attempts=2, send=lambda url, timeout: responses[url]
        )
        source = LivePriceSource("{ticker}", 1000, client=client)
        return rows(
            refresh_live(
                watchlist(spark, *responses), source, warehouse, as_of
            ).table.select("Ticker", "Close")
        )

    success = HttpResponse(200, PAYLOAD)
    assert refresh_and_get_closes({"A": success, "B": success, "C": success}) == [
        ("A", 1.5),
        ("B", 1.5),
        ("C", 1.5),
    ]
    revised = HttpResponse(200, PAYLOAD.replace("1.5", "2.5"))
    assert refresh_and_get_closes({"A": revised, "B": HttpResponse(503)}) == [
        ("A", 2.5),
        ("B", 1.5),
    ]
    outcomes_df = warehouse.read(FETCH_OUTCOMES_TABLE).select(
        "ticker", "calls", "outcome"
    )
    assert rows(outcomes_df) == [("A", 1, "delivered"), ("B", 2, "failed")]
    next_year = HttpResponse(200, PAYLOAD.replace("2024", "2025"))
    assert refresh_and_get_closes(
        {"A": next_year, "B": HttpResponse(503)}, date(2025, 2, 1)
    ) == [("A", 1.5)]


@pytest.mark.parametrize("status", [503, 401])
def test_outage_skips_write_and_is_logged(spark, warehouse, caplog, status):
    def run_refresh(responses):
        client = RetryingHttpClient(
            first_backoff=0, attempts=2, send=lambda url, timeout: responses[url]
        )
        report = refresh_live(
            watchlist(spark, *responses),
            LivePriceSource("{ticker}", 1000, client=client),
            warehouse,
            AS_OF,
        )
        return (
            report.rows_written,
            report.fresh_tickers,
            rows(report.carried_tickers),
            rows(report.skipped_tickers),
        )

    success = HttpResponse(200, PAYLOAD)
    failure = HttpResponse(status)
    assert run_refresh({"A": success, "B": success}) == (2, 2, [], [])
    assert run_refresh({"A": success, "B": failure, "C": failure}) == (
        2,
        1,
        [("B",)],
        [("C",)],
    )
    assert "failed and keep their old bars" in caplog.text
    files_before = warehouse.read(MARKET_TABLE).inputFiles()
    assert run_refresh({"A": failure, "B": failure}) == (0, 0, [], [("A",), ("B",)])
    assert (
        warehouse.read(MARKET_TABLE).inputFiles() == files_before
        and "is left as it was" in caplog.text
    )


def test_replay_source_respects_client_retry_limit(spark, warehouse):
    statuses_by_ticker = {
        "PATIENT": [429, None, 200],
        "LATE": [503, 503, 503, 200],
        "GONE": [404],
        "TWICE": [200, 500, 200],
    }
    calls = [
        {
            "ticker": ticker,
            "fetched_at": datetime(2024, 1, 3, attempt),
            "http_status": status,
            "payload": PAYLOAD,
        }
        for ticker, statuses in statuses_by_ticker.items()
        for attempt, status in enumerate(statuses)
    ]
    responses_df = make_dataset_df(
        spark,
        "market_responses",
        [call | {"response_id": -i} for i, call in enumerate(calls)],
    )
    source = ReplayPriceSource(
        responses_df, RetryingHttpClient(first_backoff=0, attempts=3)
    )
    report = refresh_live(
        watchlist(spark, *statuses_by_ticker, "NEW"), source, warehouse, AS_OF
    )
    assert rows(report.skipped_tickers) == [("GONE",), ("LATE",), ("NEW",)]
    assert rows(
        warehouse.read(FETCH_OUTCOMES_TABLE).select("ticker", "calls", "outcome")
    ) == [
        ("GONE", 1, "failed"),
        ("LATE", 3, "failed"),
        ("NEW", 0, "never_called"),
        ("PATIENT", 3, "delivered"),
        ("TWICE", 3, "delivered"),
    ]


def test_live_refresh_matches_recorded_refresh_on_sample_data(spark, data_dirs):
    [as_of] = run_sql(
        data_dirs["sf0.01"], "SELECT max(fetched_at)::DATE FROM market_responses"
    )[0].to_pylist()
    live_df = refresh.market_live_refresh(spark, data_dirs["sf0.01"])
    assert rows(live_df) == rows(
        refresh.market_ytd_refresh(spark, data_dirs["sf0.01"], as_of)
    )
    assert refresh.market_live_refresh(spark, data_dirs["empty"]).collect() == []


def test_client_price_source_supports_flat_and_multiindex_columns(spark, warehouse):
    def download(ticker, start, end):
        if ticker == "DOWN":
            raise TimeoutError
        days = pd.date_range(start, periods=3, tz="Asia/Tokyo")
        bars_pdf = pd.DataFrame(
            {"Close": [1 / 3, None, 2], "Volume": [2**40, None, None], "Note": "x"},
            index=days,
        )
        multiindex_pdf = pd.concat({ticker: bars_pdf}, axis=1)
        return {
            "A/B C": bars_pdf,
            "D": multiindex_pdf,
            "E": multiindex_pdf.swaplevel(axis=1),
        }.get(ticker, pd.DataFrame())

    source = create_client_price_source(
        download, calls_per_second=1000, client=RetryingHttpClient(first_backoff=0)
    )
    report = refresh_live(
        watchlist(spark, "A/B C", "D", "E", "DOWN", "UNKNOWN"), source, warehouse, AS_OF
    )
    expected_bars = [("2024-01-01", 1 / 3, 2**40), ("2024-01-03", 2.0, None)]
    stored_df = report.table.select("Ticker", "Date", "Close", "Volume")
    assert rows(stored_df) == [
        (ticker, *bar) for ticker in ("A/B C", "D", "E") for bar in expected_bars
    ]
    assert rows(report.skipped_tickers) == [("DOWN",), ("UNKNOWN",)]


def test_unexpected_client_exception_fails_job(spark, warehouse):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        refresh_live(
            watchlist(spark, "A"),
            create_client_price_source(lambda *args: 1 / 0),
            warehouse,
            AS_OF,
        )


class FakeClock:
    def __init__(self):
        self.now = 100.0

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds


def measure_call_intervals(monkeypatch, responses, addresses=1, **client_kwargs):
    clock = FakeClock()
    call_times = []
    response_iter = iter(responses)
    monkeypatch.setattr(http_client, "time", clock)

    def fake_send(url, timeout):
        call_times.append(clock.now)
        return next(response_iter)

    client = RetryingHttpClient(send=fake_send, **client_kwargs)
    for _ in range(addresses):
        list(client.get("made-up:"))
    return [later - earlier for earlier, later in zip(call_times, call_times[1:])]


def test_requests_are_rate_limited_and_permanent_errors_are_not_retried(monkeypatch):
    assert measure_call_intervals(
        monkeypatch,
        [HttpResponse(200, "[]"), HttpResponse(404), HttpResponse(403)],
        addresses=3,
        pause=2,
    ) == [2, 2]


def test_backoff_is_exponential_until_max_attempts(monkeypatch):
    intervals = measure_call_intervals(monkeypatch, [HttpResponse(503)] * 9, attempts=4)
    assert len(intervals) == 3
    assert all(
        2**attempt <= interval <= 1.5 * 2**attempt
        for attempt, interval in enumerate(intervals)
    )


def test_retry_after_is_honoured_up_to_max_wait(monkeypatch):
    responses = [
        HttpResponse(429, retry_after=30),
        HttpResponse(429, retry_after=9999),
        HttpResponse(200, "[]"),
    ]
    assert measure_call_intervals(monkeypatch, responses, longest_wait=60) == [30, 60]


def test_circuit_breaker_trips_only_on_consecutive_failures(monkeypatch):
    unavailable = HttpResponse(503)
    not_found = HttpResponse(404)
    measure_call_intervals(
        monkeypatch,
        [unavailable, not_found, unavailable],
        addresses=3,
        attempts=1,
        give_up_after=2,
    )
    with pytest.raises(ApiUnavailableError):
        measure_call_intervals(
            monkeypatch,
            [not_found, unavailable, unavailable],
            addresses=3,
            attempts=1,
            give_up_after=2,
        )


@pytest.mark.parametrize(
    ("header", "seconds"), [("7", 7), ("Mon, 01 Jan 2001 00:00:00 GMT", 0), ("soon", 0)]
)
def test_http_get_converts_http_errors_and_timeouts_to_responses(
    monkeypatch, header, seconds
):
    headers = email.message.Message()
    headers["Retry-After"] = header
    errors = iter(
        [
            urllib.error.HTTPError(
                "made-up:", 429, "slow down", headers, io.BytesIO(b"wait")
            ),
            TimeoutError(),
        ]
    )

    def failing_urlopen(request, timeout):
        raise next(errors)

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert [http_get("https://prices.invalid/", 1) for _ in range(2)] == [
        HttpResponse(429, "wait", seconds),
        HttpResponse(None),
    ]
