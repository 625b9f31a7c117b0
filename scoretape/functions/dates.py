"""Date and time helpers that are independent of the session time zone and the system clock."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, substring, timestamp_add, when


@dataclass(frozen=True)
class DateRange:
    """Date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @classmethod
    def year_to_date(cls, as_of: date) -> DateRange:
        """Return the year-to-date range, excluding ``as_of``. The range is empty on 1 January."""
        return cls(date(as_of.year, 1, 1), as_of)

    def contains(self, day: Column) -> Column:
        return (day >= lit(self.start)) & (day < lit(self.end))


def start_of_day(day: date) -> Column:
    """Return midnight on ``day`` as a timestamp without time zone."""
    return lit(day).cast("timestamp_ntz")


def start_of_hour(timestamp: Column) -> Column:
    """Truncate to the hour. Unlike ``date_trunc``, this avoids the session time zone and its DST gaps."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def format_date(timestamp: Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM-dd``."""
    return timestamp.cast("date").cast("string")


def parse_iso_date(iso_timestamp: Column) -> Column:
    """Parse the date prefix of an ISO timestamp without time zone conversion. Return null if it is invalid."""
    return when(
        iso_timestamp.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        substring(iso_timestamp, 1, 10).try_cast("date"),
    )
