"""Numeric functions with no exact built-in equivalent in Spark."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stirling's series is accurate to about 1e-10 for arguments at or above this value.
_STIRLING_SHIFT = 8


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Divide integers without converting to floating point. Return null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullif(divisor, F.lit(0)))


def rounded_ratio(dividend: Column, divisor: Column, decimals: int) -> Column:
    """Return the ratio of two non-negative integers rounded half up, or null if the divisor is 0.

    Integer arithmetic avoids floating-point rounding errors on ties such as 1.005.
    """
    scale = 10**decimals
    return integer_divide(dividend * (2 * scale) + divisor, divisor * 2) / float(scale)


def log_gamma(x: Column) -> Column:
    """Return the natural logarithm of the gamma function for x > 0."""
    shifted = x + _STIRLING_SHIFT
    squared = shifted * shifted
    series = (1 / 12 - (1 / 360 - 1 / 1260 / squared) / squared) / shifted
    stirling = (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + 0.5 * math.log(2 * math.pi)
        + series
    )
    return stirling - F.log(
        math.prod((x + step for step in range(1, _STIRLING_SHIFT)), start=x)
    )
