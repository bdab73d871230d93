"""Date and time arithmetic on interval timestamps."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

INTERVAL_SECONDS = 5 * 60
DAY_SECONDS = 24 * 60 * 60


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Floor the timestamp to a multiple of ``period_seconds``."""
    return F.timestamp_seconds(period_index(timestamp, period_seconds) * period_seconds)


def second_of_day(timestamp: Column | str) -> Column:
    """Return the number of seconds since midnight UTC."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY_SECONDS))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def in_date_range(
    date_col: Column, date_from: date | None, date_to: date | None
) -> Column:
    """Return whether the date is within an inclusive range; ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if date_from is not None:
        condition &= date_col >= date_from
    if date_to is not None:
        condition &= date_col <= date_to
    return condition


def in_date_list(date_col: Column, dates: Iterable[date | None]) -> Column:
    """Return whether the date is in ``dates``, where ``None`` matches a null date."""
    dates = list(dates)
    condition = date_col.isin([value for value in dates if value is not None])
    return condition | date_col.isNull() if None in dates else condition


def date_array(dates: Iterable[date]) -> Column:
    """Build a constant date array, passed to Spark as a single string literal regardless of its length."""
    return F.array_remove(F.split(F.lit(",".join(map(str, dates))), ","), "").cast(
        "array<date>"
    )


def daily_fourier_terms(timestamp: Column | str, harmonics: int) -> dict[str, Column]:
    """Return named sine and cosine time-of-day features that let a linear model fit daily seasonality."""
    angle = second_of_day(timestamp) * (math.tau / DAY_SECONDS)
    return {
        f"{trig_fn.__name__}_{harmonic}": trig_fn(angle * harmonic)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (F.sin, F.cos)
    }
