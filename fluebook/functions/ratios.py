"""Ratios and percent changes that never raise on a zero denominator."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import lit, nanvl, signum, try_divide, when


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero or null."""
    return try_divide(numerator.cast("double"), denominator)


def percent_of(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero or null."""
    return safe_divide(part * 100.0, total)


def growth_pct(current: Column, previous: Column) -> Column:
    """Compute percent growth, including growth from a zero baseline.

    If ``previous`` is zero, return infinity with the sign of ``current``, or null if both are zero.
    """
    growth_from_zero = when(current != 0, signum(current) * math.inf)
    growth = when(previous == 0, growth_from_zero).otherwise(
        (current / previous - 1) * 100
    )
    return nan_to_null(growth)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since Spark sorts NaN above every number."""
    return nanvl(value, lit(None))
