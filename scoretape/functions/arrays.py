"""Helpers for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_position, transform


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``expr``, evaluating ``expr`` once however often ``func`` references it.

    Aliasing it as a column is not enough: predicate pushdown inlines the expression into filters.
    """
    return transform(F.array(expr), func)[0]


def array_duplicates(values: Column) -> Column:
    """Return the distinct values that occur more than once in an array."""
    return array_distinct(
        evaluate_once(
            values,
            lambda array: F.filter(
                array, lambda value, index: array_position(array, value) <= index
            ),
        )
    )
