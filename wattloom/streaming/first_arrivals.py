"""Streaming deduplication that emits the first row per key and interval, for consumers that cannot handle updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.conform import get_valid_intervals, with_dispatch_date
from wattloom.operators.dedupe import keep_least
from wattloom.operators.touched import by_periods
from wattloom.plans.silver import get_interval_dates
from wattloom.schemas import IntervalFeed
from wattloom.sources.tables import MicroBatchTable
from wattloom.streaming.job import StreamJob


class FirstArrivals(StreamJob):
    """Deduplicates a stream against its own output, so duplicates are dropped no matter how late they arrive.

    Within a micro-batch, the row with the earliest ``ingested_at`` is kept.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: IntervalFeed):
        super().__init__(spark, folder, feed)
        self.feed = feed
        self.passed = MicroBatchTable(
            spark, f"{folder}/first_arrivals", feed.silver_schema, "dispatch_date"
        )

    def prepare(self, bronze_df: DataFrame) -> DataFrame:
        return bronze_df.select(*self.feed.fields, "ingested_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = get_valid_intervals(batch_df, self.feed)
        dates = get_interval_dates(batch_df, self.feed)
        deduped_df = with_dispatch_date(
            keep_least(valid_df, self.feed.grain, self.feed.precedence)
        )
        existing_df = by_periods(valid_df, len(dates))(
            self.passed.earlier_rows(dates, batch_id)
        ).touched
        self.passed.append(
            deduped_df.join(existing_df, self.feed.grain, "left_anti"), dates, batch_id
        )

    def read(self) -> DataFrame:
        return self.passed.read_all().drop("ingested_at")
