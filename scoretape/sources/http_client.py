"""HTTP client for a JSON API, with rate limiting, timeouts and retries with exponential backoff."""

from __future__ import annotations

import http.client
import json
import random
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime

from pyspark import cloudpickle

# Pickle the client by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_OK = 200
HTTP_REQUEST_TIMEOUT = 408
HTTP_TOO_MANY_REQUESTS = 429
HTTP_SERVER_ERROR_MIN = 500


class ApiUnavailableError(RuntimeError):
    """Raised when too many consecutive requests exhaust their retries."""


@dataclass(frozen=True)
class HttpResponse:
    """``status`` is None if no response was received. ``retry_after`` is the server-requested delay in seconds."""

    status: int | None
    body: str | None = None
    retry_after: float = 0.0

    def is_worth_retrying(self) -> bool:
        """Return True for transient failures: no response, timeouts, throttling, server errors and invalid JSON."""
        if self.status == HTTP_OK:
            return not _is_json(self.body)
        return (
            self.status in (None, HTTP_REQUEST_TIMEOUT, HTTP_TOO_MANY_REQUESTS)
            or self.status >= HTTP_SERVER_ERROR_MIN
        )


def http_get(url: str, timeout: float) -> HttpResponse:
    """Send one GET request. Network and HTTP errors are returned as responses rather than raised."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        try:
            response = urllib.request.urlopen(request, timeout=timeout)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            body = response.read().decode("utf-8", errors="replace")
            return HttpResponse(
                response.status or HTTP_OK,
                body,
                _parse_retry_after(response.headers.get("Retry-After", "")),
            )
    except (OSError, http.client.HTTPException):
        return HttpResponse(None)


@dataclass
class RetryingHttpClient:
    """HTTP client that spaces calls at least ``pause`` seconds apart and tries each URL up to ``attempts`` times.

    Backoff doubles from ``first_backoff``, with jitter so that tasks do not retry in sync. A longer Retry-After
    delay is honoured up to ``longest_wait``. Once ``give_up_after`` consecutive URLs have exhausted their attempts,
    ``ApiUnavailableError`` is raised. ``send`` makes a single call; override it to sign requests or to adapt
    another provider's responses.
    """

    pause: float = 0.0
    timeout: float = 10.0
    attempts: int = 5
    first_backoff: float = 1.0
    longest_wait: float = 120.0
    give_up_after: int = 20
    send: Callable[[str, float], HttpResponse] = http_get
    _next_call_at: float = field(default=0.0, init=False, repr=False)
    _failed_in_a_row: int = field(default=0, init=False, repr=False)

    def get(self, url: str) -> Iterator[HttpResponse]:
        """Yield the response to each attempt, stopping after the first non-retryable one."""
        for attempt in range(self.attempts):
            time.sleep(max(0.0, self._next_call_at - time.monotonic()))
            self._next_call_at = time.monotonic() + self.pause
            response = self.send(url, self.timeout)
            if not response.is_worth_retrying():
                self._failed_in_a_row = 0
                yield response
                return
            yield response
            backoff = self.first_backoff * 2**attempt * random.uniform(1.0, 1.5)
            delay = min(max(backoff, response.retry_after), self.longest_wait)
            self._next_call_at = max(self._next_call_at, time.monotonic() + delay)
        self._failed_in_a_row += 1
        if self._failed_in_a_row >= self.give_up_after:
            raise ApiUnavailableError(
                f"{self._failed_in_a_row} requests in a row failed on every attempt"
            )


def _is_json(body: str | None) -> bool:
    try:
        json.loads(body or "")
    except ValueError:
        return False
    return True


def _parse_retry_after(retry_after: str) -> float:
    """Parse a Retry-After header, either a number of seconds or an HTTP date, into a delay in seconds."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        return max(
            0.0,
            (parsedate_to_datetime(retry_after) - datetime.now(UTC)).total_seconds(),
        )
    except (TypeError, ValueError):
        return 0.0
