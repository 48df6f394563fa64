"""Numeric column expressions that handle null, NaN, infinity and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinity, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice and both push down to Parquet.
    """
    return (_to_column(value) > float("-inf")) & (_to_column(value) < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return F.when(is_finite(value), _to_column(value))


def in_range_or_null(value: Column | str, low: float, high: float) -> Column:
    """Return ``value`` if it is between ``low`` and ``high`` inclusive, otherwise null."""
    return F.when(_to_column(value).between(low, high), _to_column(value))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``. Return ``low`` for null."""
    return F.least(F.greatest(_to_column(value), F.lit(low)), F.lit(high))


def safe_ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the quotient as a 32-bit float, or null if the divisor is zero."""
    return F.try_divide(dividend, divisor).cast("float")


def is_true(condition: Column) -> Column:
    """Return ``condition`` with null treated as false."""
    return F.coalesce(condition, F.lit(False))
