"""Ratio and percentage expressions for counts."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, nullifzero, try_divide, when

from stocktide.functions.columns import as_column

WIDE_INTEGER = "decimal(38,0)"


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero to two decimal places.

    Rounding uses integer arithmetic because a floating-point value such as 1.005 can fall just
    below or above the midpoint, depending on summation order.
    """
    dividend = as_column(numerator).cast(WIDE_INTEGER)
    divisor = nullifzero(as_column(denominator).cast(WIDE_INTEGER))
    rounding_offset = when(dividend < 0, -divisor).otherwise(divisor)
    return integer_divide(dividend * 200 + rounding_offset, divisor * 2) / 100


def rounded_percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded to two decimal places using exact arithmetic."""
    return rounded_ratio(as_column(part).cast(WIDE_INTEGER) * 100, total)
