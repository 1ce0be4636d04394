"""Numeric expressions that return null instead of raising an error on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nanvl, rint, try_divide, when

_LONG_LIMIT = 2.0**63


def nan_as_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark orders NaN above every number, so it would pass any ``>`` comparison."""
    return nanvl(value, lit(None))


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def round_to_long(value: Column) -> Column:
    """Round half to even to a 64-bit integer, returning null on overflow. A plain cast would truncate."""
    return when(
        (value >= -_LONG_LIMIT) & (value < _LONG_LIMIT), rint(value).cast("bigint")
    )


def percent_of(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(100 * numerator, denominator)


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percent change relative to ``abs(previous)``, so that a shrinking loss counts as growth."""
    return percent_of(current - previous, F.abs(previous))
