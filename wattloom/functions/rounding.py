"""Rounding that is independent of floating-point summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_float_noise(value: Column) -> Column:
    """Round to nine decimal places so that floating-point error does not affect threshold comparisons."""
    return F.rint(value * 1e9) / 1e9


def round_half_up(value: Column, decimals: int = 2) -> Column:
    """Round half up, ignoring float error: 8.2 / 32 x 100 gives 25.63 although it evaluates to just under 25.625."""
    return F.round(round_float_noise(value), decimals)
