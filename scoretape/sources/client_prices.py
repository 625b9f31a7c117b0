"""Adapt a provider's Python client as a price source, called from the executors one ticker at a time."""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from urllib.parse import unquote

import pandas as pd
from pyspark import cloudpickle

from scoretape.sources.http_client import HTTP_OK, HttpResponse
from scoretape.sources.live_prices import LivePriceSource

# Pickle the adapter by value, so executors need the provider's client installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DownloadFn = Callable[[str, date, date], pd.DataFrame]

_FIELD_TYPES = {
    "Open": float,
    "High": float,
    "Low": float,
    "Close": float,
    "Adj Close": float,
    "Volume": int,
}


def create_client_price_source(
    download: DownloadFn,
    retry_on: tuple[type[Exception], ...] = (OSError,),
    **source_options,
) -> LivePriceSource:
    """Create a live source that calls ``download(ticker, start, end)`` instead of sending HTTP requests.

    ``download`` must return the ticker's bars indexed by date and enforce its own timeout. Exceptions in
    ``retry_on`` are retried as calls with no response; any other fails the job. ``source_options`` are passed to
    ``LivePriceSource``.
    """

    def send(url: str, timeout: float) -> HttpResponse:
        ticker, start, end = url.split("/")
        try:
            bars = download(
                unquote(ticker), date.fromisoformat(start), date.fromisoformat(end)
            )
        except retry_on as error:
            return HttpResponse(None, repr(error))
        return HttpResponse(HTTP_OK, _to_json_payload(bars))

    source = LivePriceSource("{ticker}/{start}/{end}", **source_options)
    return replace(source, client=replace(source.client, send=send))


def _to_json_payload(bars: pd.DataFrame) -> str:
    """Serialise bars in the API's JSON format, keeping each bar's exchange-local date."""
    trade_dates = pd.DatetimeIndex(bars.index).date
    return json.dumps(
        [
            {"Date": str(trade_date), **_extract_non_null_fields(bar)}
            for trade_date, bar in zip(trade_dates, bars.to_dict("records"))
        ]
    )


def _extract_non_null_fields(bar: dict) -> dict[str, float]:
    """Return a bar's finite price and volume fields. Labels are a field name, or field and ticker in either order."""
    return {
        name: _FIELD_TYPES[name](value)
        for label, value in bar.items()
        for name in (label if isinstance(label, tuple) else (label,))
        if name in _FIELD_TYPES and value is not None and math.isfinite(value)
    }
