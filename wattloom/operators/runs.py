"""Find consecutive runs of a state (gaps and islands) in the time series of a unit or region."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.functions.times import (
    DAY_SECONDS,
    INTERVAL_SECONDS,
    period_index,
    seconds_between,
)

# An aggregate function that can merge its own partial results (sum, min or max), and its input column.
Measure = tuple[Callable[[Column | str], Column], Column | str]


def find_runs(
    rows: DataFrame,
    key: str,
    state: Column,
    max_gap_seconds: int = INTERVAL_SECONDS,
    **measures: Measure,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with the same non-null ``state``.

    ``rows`` must be unique by key and ``interval_datetime``. A run ends when the state changes,
    including to null, or at a gap longer than ``max_gap_seconds``. The result has the key, ``state``,
    ``first_interval``, ``last_interval``, ``interval_count`` and the measures.

    Runs are found within each day first. Only a day's first and last run can cross midnight,
    so at most two rows per day enter the window over a key's whole history.
    """
    return merge_daily_runs(
        find_daily_runs(rows, key, state, max_gap_seconds, **measures),
        key,
        max_gap_seconds,
        **measures,
    )


def find_daily_runs(
    rows: DataFrame, key: str, state: Column, max_gap_seconds: int, **measures: Measure
) -> DataFrame:
    """Find the runs within each day and flag those that contain the key's first or last row of that day."""
    interval_time = F.col("interval_datetime")
    day_window = Window.partitionBy(key, "day_number").orderBy(interval_time)
    previous_time = F.lag(interval_time).over(day_window)
    continues_run = (F.lag("state").over(day_window) == F.col("state")) & (
        seconds_between(previous_time, interval_time) <= max_gap_seconds
    )
    return (
        rows.withColumns(
            {"state": state, "day_number": period_index(interval_time, DAY_SECONDS)}
        )
        .withColumns(
            {
                "continues": continues_run,
                "opens_day": previous_time.isNull(),
                "closes_day": F.lead(interval_time).over(day_window).isNull(),
            }
        )
        .filter(F.col("state").isNotNull())
        .withColumn("first_interval", _start_of_run(interval_time, day_window))
        .groupBy(key, "day_number", "state", "first_interval")
        .agg(
            F.bool_or("opens_day").alias("opens_day"),
            F.bool_or("closes_day").alias("closes_day"),
            F.max(interval_time).alias("last_interval"),
            F.count("*").alias("interval_count"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            ),
        )
    )


def merge_daily_runs(
    daily_runs: DataFrame, key: str, max_gap_seconds: int, **measures: Measure
) -> DataFrame:
    """Merge the output of ``find_daily_runs`` across day boundaries into complete runs."""
    if max_gap_seconds >= DAY_SECONDS:
        raise ValueError("the gap within a run must be shorter than a day")
    # Interior runs are partitioned by day; runs at a day boundary share the null partition.
    merge_partition = F.when(
        ~(F.col("opens_day") | F.col("closes_day")), F.col("day_number")
    )
    merge_window = Window.partitionBy(key, "lane").orderBy("first_interval")
    continues_run = (
        F.col("opens_day")
        & F.lag("closes_day").over(merge_window)
        & (F.lag("state").over(merge_window) == F.col("state"))
        & (
            seconds_between(F.lag("last_interval").over(merge_window), "first_interval")
            <= max_gap_seconds
        )
    )
    return (
        daily_runs.withColumn("lane", merge_partition)
        .withColumn("continues", continues_run)
        .withColumn(
            "first_interval", _start_of_run(F.col("first_interval"), merge_window)
        )
        .groupBy(key, "lane", "state", "first_interval")
        .agg(
            F.max("last_interval").alias("last_interval"),
            F.sum("interval_count").alias("interval_count"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
        .drop("lane")
    )


def _start_of_run(interval_time: Column, window: WindowSpec) -> Column:
    is_run_start = ~F.col("continues").eqNullSafe(True)
    return F.max(F.when(is_run_start, interval_time)).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
