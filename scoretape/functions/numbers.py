"""Numeric expressions that behave the same with ANSI mode on or off."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import isnan, try_divide, when


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def is_finite_positive(value: Column) -> Column:
    """Check that a value is positive and finite. Spark orders NaN above infinity, so the bound excludes both."""
    return (value > 0) & (value < float("inf"))


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the expressions."""
    return reduce(add, terms)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row, treating null as false."""
    return total(when(condition, 1).otherwise(0) for condition in conditions)


def rounded_mean(value_sum: Column, value_count: Column, decimals: int) -> Column:
    """Compute a mean from a sum and count, rounding half away from zero. Return null if the count is zero."""
    return F.round(try_divide(value_sum, value_count), decimals).cast("double")


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change as a fraction of ``previous``, or null if ``previous`` is zero."""
    return try_divide(current, previous) - 1
