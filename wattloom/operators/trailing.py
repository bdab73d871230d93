"""Trailing window aggregates, partitioned by key and day to bound the window partition size."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattloom.functions.times import DAY_SECONDS, period_index, second_of_day

# Null-safe functions for combining two partial results of each aggregate.
_COMBINE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}


def with_lookback(
    df: DataFrame,
    key: str,
    lookback_seconds: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns with a short lookback of at most ``lookback_seconds``.

    ``build_columns`` receives a window ordered by epoch seconds and sets its frame with ``rangeBetween``.
    Rows near midnight are replicated into the next day's partition, so the result matches partitioning
    by key alone.
    """
    epoch_seconds = F.unix_seconds("interval_datetime")
    row_day = period_index("interval_datetime", DAY_SECONDS)
    exploded_df = df.withColumn(
        "_day",
        F.explode(
            F.sequence(
                row_day, F.floor((epoch_seconds + lookback_seconds) / DAY_SECONDS)
            )
        ),
    )
    window = Window.partitionBy(key, "_day").orderBy("_second")
    windowed_df = exploded_df.withColumn("_second", epoch_seconds).withColumns(
        dict(build_columns(window))
    )
    return windowed_df.filter(F.col("_day") == row_day).drop("_day", "_second")


def aggregate_trailing_days(
    df: DataFrame, key: str, days: int, **measures: tuple[Callable, Column]
) -> DataFrame:
    """Compute a rolling sum, min or max over the ``days`` x 24 hours ending at each row.

    ``df`` must have one row per key and whole-second ``interval_datetime``. A sliding frame would
    re-aggregate the entire window for every row. Instead, running aggregates combine the current day
    up to the row, the totals of the full days in between, and the remainder of the window's first day.
    Nothing is subtracted, which keeps sums accurate and supports min and max.
    """
    values_df = df.select(
        key,
        "interval_datetime",
        period_index("interval_datetime", DAY_SECONDS).alias("day"),
        second_of_day("interval_datetime").alias("second"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    )
    day = F.col("day")
    day_offset = F.col("days_later")
    intervals_df = values_df.withColumn(
        "days_later", F.explode(F.array(F.lit(0), F.lit(days)))
    )
    daily_totals_df = (
        values_df.groupBy(key, "day")
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()))
        .withColumn(
            "days_later", F.explode(F.lit(list(range(1, days))).cast("array<int>"))
        )
        .withColumn("second", F.lit(-1))
    )
    combined_df = intervals_df.unionByName(
        daily_totals_df, allowMissingColumns=True
    ).withColumn("day", day + day_offset)

    running_window = Window.partitionBy(key, "day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    asc_window = running_window.orderBy("second")
    desc_window = running_window.orderBy(F.desc("second"), day_offset)
    agg_columns = [
        _COMBINE_FUNCTIONS[agg_func](
            agg_func(F.when(day_offset < days, F.col(name))).over(asc_window),
            agg_func(F.when(day_offset == days, F.col(name))).over(desc_window),
        ).alias(name)
        for name, (agg_func, _) in measures.items()
    ]
    return (
        combined_df.select(key, "interval_datetime", day_offset, *agg_columns)
        .filter(day_offset == 0)
        .drop("days_later")
    )
