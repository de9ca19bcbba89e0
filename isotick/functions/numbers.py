"""Strict numeric parsing that returns null for malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_decimal(text: Column) -> Column:
    """Parse a double with optional sign, fraction and space padding; no exponent, NaN or infinity."""
    return F.when(
        text.rlike(r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"), text.try_cast("double")
    )


def parse_digits(text: Column, width: int) -> Column:
    """Parse exactly ``width`` ASCII digits as an integer. ``width`` must be at most nine.

    The text is prefixed with 1, so a sign fails the cast and a space or missing digit puts the
    value below the valid range. This is several times cheaper than matching a regular expression.
    """
    number = F.concat(F.lit("1"), text).try_cast("int") - 10**width
    return F.when(number.between(0, 10**width - 1), number)


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < math.inf


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp ``number`` to the range ``[low, high]``, preserving nulls."""
    return F.when(number < low, low).when(number > high, high).otherwise(number)
