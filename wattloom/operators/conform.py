"""Parse, validate and deduplicate bronze rows to one typed row per key and interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.parsing import parse_time
from wattloom.operators.dedupe import keep_greatest
from wattloom.schemas import IntervalFeed


def with_parsed_time(bronze: DataFrame) -> DataFrame:
    """Parse ``interval_datetime`` as a timestamp. Invalid values become null."""
    # The one-element explode stops Catalyst from inlining the parse expression into every downstream filter.
    return bronze.withColumn(
        "interval_datetime", F.explode(F.array(parse_time(F.col("interval_datetime"))))
    )


def may_be_in_date_range(start_date: date, end_date: date) -> Column:
    """Build a coarse date filter for bronze rows. Valid timestamps sort as strings, so it can be pushed down."""
    return F.col("interval_datetime").between(str(start_date), f"{end_date}T23:59:59")


def with_dispatch_date(df: DataFrame) -> DataFrame:
    """Add the calendar date of the interval; midnight belongs to the day it starts."""
    return df.withColumn("dispatch_date", F.col("interval_datetime").cast("date"))


def parse_intervals(bronze: DataFrame) -> DataFrame:
    """Parse the timestamp and add ``dispatch_date`` without dropping any rows."""
    other_cols = [name for name in bronze.columns if name != "interval_datetime"]
    return with_dispatch_date(with_parsed_time(bronze)).select(
        "interval_datetime", "dispatch_date", *other_cols
    )


def has_key_and_time(feed: IntervalFeed) -> Column:
    """Check that a parsed row has a non-null timestamp and key."""
    return F.col("interval_datetime").isNotNull() & F.col(feed.key).isNotNull()


def get_valid_intervals(bronze: DataFrame, feed: IntervalFeed) -> DataFrame:
    """Return the parsed rows that have a valid timestamp and a key, including duplicates."""
    return parse_intervals(bronze).filter(has_key_and_time(feed))


def rejection_reason(feed: IntervalFeed) -> Column:
    """Return the reason ``get_valid_intervals`` rejects a bronze row, or null if the row is valid."""
    raw_time = F.col("interval_datetime")
    return (
        F.when(raw_time.isNull() | (raw_time == ""), "missing_time")
        .when(parse_time(raw_time).isNull(), "bad_time")
        .when(F.col(feed.key).isNull(), "missing_key")
    )


def deduplicate_intervals(
    valid_df: DataFrame, feed: IntervalFeed, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest correction for each key and timestamp, taking all values from the same row.

    Passing ``value_cols`` prunes lower-precedence columns from the scan and the shuffle,
    since they only break ties between rows that agree on every requested column.
    """
    value_cols = list(value_cols) or [*feed.values, "ingested_at"]
    precedence = feed.precedence[: max(map(feed.precedence.index, value_cols)) + 1]
    deduplicated = with_dispatch_date(keep_greatest(valid_df, feed.grain, precedence))
    return deduplicated.select(
        "interval_datetime", "dispatch_date", feed.key, *value_cols
    )


def clean_intervals(
    bronze: DataFrame, feed: IntervalFeed, value_cols: Sequence[str] = ()
) -> DataFrame:
    """Validate and deduplicate bronze rows to produce silver rows."""
    return deduplicate_intervals(get_valid_intervals(bronze, feed), feed, value_cols)


def build_measure_history(bronze: DataFrame, feed: IntervalFeed) -> DataFrame:
    """Return the silver value of the feed's main measure as of each ingestion date of a key and timestamp.

    Each value is valid from ``known_from`` until the next such date, ``known_until``. ``before`` is a
    struct holding the previous value, or null for the first ingestion of the key and timestamp.
    """
    precedence = ["ingested_at", feed.measure]
    daily_latest = keep_greatest(
        get_valid_intervals(bronze, feed), [*feed.grain, "ingestion_date"], precedence
    )
    ingestion_window = Window.partitionBy(*feed.grain).orderBy("ingestion_date")
    latest_record = F.max(F.struct(*precedence))
    return daily_latest.select(
        *feed.grain,
        latest_record.over(ingestion_window)[feed.measure].alias(feed.measure),
        latest_record.over(
            ingestion_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("before"),
        F.col("ingestion_date").alias("known_from"),
        F.lead("ingestion_date").over(ingestion_window).alias("known_until"),
    )
