"""Strict number parsing, missing-value handling and exact integer arithmetic."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, greatest, least, lit, when

# Spark's casts also accept padding, "NaN", "Infinity", hexadecimal floats and suffixes such as
# "1d", so text has to match one of these patterns first.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer in ASCII digits, or return null if it is invalid."""
    return when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` to the nearest double (infinite on overflow), or return null if it is invalid."""
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z"), text.try_cast("double"))


def is_finite(value: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def is_within_limit(value: Column, limit: float) -> Column:
    """Return whether ``value`` is in [-limit, limit]. False for NaN."""
    return value.between(-limit, limit)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null ``value`` to [low, high]."""
    return least(greatest(value, lit(low)), lit(high))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def rounded_ratio(
    numerator: Column, denominator: Column | int, places: int, factor: int = 1
) -> Column:
    """Return ``factor * numerator / denominator`` rounded half up to ``places`` decimals.

    Both operands must be integers, with a non-negative numerator and a positive denominator.
    Rounding uses integer arithmetic because doubles cannot represent ties such as 0.145 exactly.
    The integer part is computed separately so that a large numerator cannot overflow.
    """
    scale = factor * 10**places
    scaled_quotient = integer_divide(numerator, denominator) * scale
    scaled_fraction = integer_divide(
        (numerator % denominator) * (2 * scale) + denominator, 2 * denominator
    )
    return (scaled_quotient + scaled_fraction) / float(10**places)
