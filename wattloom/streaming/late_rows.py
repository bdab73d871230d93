"""Routing that separates on-time rows for real-time metrics from late rows that need a backfill."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wattloom.functions.parsing import parse_time
from wattloom.functions.times import date_array
from wattloom.operators.touched import split_by_condition
from wattloom.schemas import TIMESTAMP, IntervalFeed
from wattloom.sources.files import ProgressStore
from wattloom.sources.tables import DatePartitionedTable, Day
from wattloom.streaming.job import StreamJob


class LateRowRouter(StreamJob):
    """Routes on-time rows to ``on_time`` and quarantines late or invalid rows in ``set_aside``.

    The cutoff for an ingestion date is the maximum event time (``valid_time``) of all earlier ingestion
    dates minus the allowed lateness. It acts as a watermark, except that late rows are retained in full
    and it advances per ingestion date rather than per micro-batch. If rows for an earlier ingestion date
    arrive later and advance a cutoff, rows that are now late are moved to ``set_aside``, so routing is
    independent of arrival order and batching. Rows with a null ``valid_time`` are invalid.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feed: IntervalFeed,
        allowed_lateness_hours: int = 24,
    ):
        super().__init__(spark, folder, feed)
        self.feed = feed
        self._allowed_seconds = allowed_lateness_hours * 3600
        output_schema = StructType(
            [*feed.bronze_schema, StructField("valid_time", TIMESTAMP)]
        )
        self.on_time = DatePartitionedTable(
            spark, f"{folder}/on_time", output_schema, "ingestion_date"
        )
        self.set_aside = DatePartitionedTable(
            spark, f"{folder}/set_aside", output_schema, "ingestion_date"
        )
        # Maximum event time per ingestion date in epoch seconds, or None if the date has no valid rows.
        self._latest_times = ProgressStore(spark, f"{folder}/latest_times")

    def prepare(self, bronze_df: DataFrame) -> DataFrame:
        has_key = F.col(self.feed.key).isNotNull()
        return bronze_df.withColumn(
            "valid_time", F.when(has_key, parse_time(F.col("interval_datetime")))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.set_aside.recover()
        self.on_time.recover()
        batch_dates = self._note_deliveries(batch_df)
        cutoffs = self._cutoffs()
        previous_cutoffs = self.on_time.progress.load().get("cutoffs", {})
        stale_dates = [
            date.fromisoformat(day)
            for day, cutoff in previous_cutoffs.items()
            if cutoffs[day] != cutoff
        ]
        split = split_by_condition(
            F.col("valid_time").isNull()
            | (F.col("valid_time") < _lookup_delivery_time(cutoffs))
        )
        dates = {*batch_dates, *stale_dates}
        batch_parts = split(batch_df)
        # Each table commits the batch ID with its rows. Write to set_aside before removing rows from on_time.
        if self.set_aside.progress.load().get("batch") != batch_id:
            newly_late_df = split(self.on_time.read(stale_dates)).touched
            self.set_aside.patch(
                dates,
                None,
                lambda _: batch_parts.touched.unionByName(newly_late_df),
                batch=batch_id,
            )
        if self.on_time.progress.load().get("batch") != batch_id:
            removal_split = split if stale_dates else None
            self.on_time.patch(
                dates,
                removal_split,
                lambda _: batch_parts.untouched,
                batch=batch_id,
                cutoffs=cutoffs,
            )

    def _note_deliveries(self, batch_df: DataFrame) -> list[Day]:
        """Update the stored maximum event times from the batch and return its ingestion dates."""
        batch_max_times = dict(
            batch_df.groupBy("ingestion_date")
            .agg(F.unix_seconds(F.max("valid_time")))
            .collect()
        )
        stored_times = self._latest_times.load()
        new_times = {
            str(day): ts for day, ts in batch_max_times.items() if day is not None
        }
        self._latest_times.update(
            **{
                day: _max_time(ts, stored_times.get(day))
                for day, ts in new_times.items()
            }
        )
        return list(batch_max_times)

    def _cutoffs(self) -> dict[str, int | None]:
        """Return the cutoff for each ingestion date, or ``None`` where no earlier date has a valid row."""
        cutoffs, running_max = {}, None
        for day, max_event_time in sorted(self._latest_times.load().items()):
            cutoffs[day] = (
                None if running_max is None else running_max - self._allowed_seconds
            )
            running_max = _max_time(running_max, max_event_time)
        return cutoffs

    def read(self) -> DataFrame:
        """Return the cutoff and the on-time, late and invalid row counts for each ingestion date."""
        reason = F.when(F.col("valid_time").isNull(), "invalid").otherwise("late")
        routed_df = self.on_time.read().withColumn("route", F.lit("on_time"))
        routed_df = routed_df.unionByName(
            self.set_aside.read().withColumn("route", reason)
        )
        counts = [
            F.count_if(F.col("route") == name).alias(f"{name}_rows")
            for name in ("on_time", "late", "invalid")
        ]
        return routed_df.groupBy("ingestion_date").agg(
            _lookup_delivery_time(self._cutoffs()).alias("cutoff"), *counts
        )


def _max_time(*times: int | None) -> int | None:
    return max((time for time in times if time is not None), default=None)


def _lookup_delivery_time(times: dict[str, int | None]) -> Column:
    """Look up each row's ingestion date in ``times`` and convert the epoch seconds to a timestamp."""
    seconds_by_date = F.map_from_arrays(
        date_array(times), F.lit(list(times.values())).cast("array<bigint>")
    )
    return F.timestamp_seconds(F.try_element_at(seconds_by_date, "ingestion_date"))
