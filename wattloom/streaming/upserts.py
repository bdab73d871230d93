"""Tables maintained incrementally from a bronze stream, with later corrections replacing earlier rows.

Each job upserts the micro-batch into its own silver table and recomputes the affected part of its
output from that table. The result matches the batch job regardless of row order or batch boundaries.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics.generation import hourly_generation
from wattloom.operators.touched import by_periods
from wattloom.plans.enriched import enriched_table, make_enricher
from wattloom.plans.gold import PRICE_SUMMARY
from wattloom.plans.refresh import (
    derived_table,
    read_patched_rows,
    refresh_dates,
    refresh_rows,
    get_pending_patch,
)
from wattloom.plans.silver import silver_table, upsert_intervals
from wattloom.plans.stored_report import MaterializedReport
from wattloom.schemas import DEMAND, DISPATCH, ENRICHED_NAME, IntervalFeed
from wattloom.streaming.job import StreamJob


class LiveSilver(StreamJob):
    """Upsert an interval feed's bronze stream into its silver table."""

    def __init__(self, spark: SparkSession, folder: str, feed: IntervalFeed):
        super().__init__(spark, folder, feed)
        self.feed = feed
        self.silver = silver_table(spark, f"{folder}/{feed.silver_name}", feed)

    def prepare(self, bronze: DataFrame) -> DataFrame:
        return bronze.select(*self.feed.fields, "ingested_at")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        upsert_intervals(self.silver, self.feed, batch)

    def read(self) -> DataFrame:
        return self.silver.read()


class LiveEnriched(LiveSilver):
    """Enrich a dispatch stream with a static generator history."""

    def __init__(self, spark: SparkSession, folder: str, history: DataFrame):
        super().__init__(spark, folder, DISPATCH)
        self._enrich = make_enricher(history)
        self.enriched = enriched_table(spark, f"{folder}/{ENRICHED_NAME}")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        refresh_rows(self.enriched, self.silver, self._enrich)

    def read(self) -> DataFrame:
        return self.enriched.read()


class LiveHourlyGeneration(LiveSilver):
    """Aggregate energy by hour, region and fuel category. A corrected region or fuel moves the row to its new group."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, DISPATCH)
        self.hourly = derived_table(
            self.silver, f"{folder}/hourly_generation", self._per_hour
        )

    @staticmethod
    def _per_hour(dispatch: DataFrame) -> DataFrame:
        return hourly_generation(dispatch, "dispatch_date")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        patch = get_pending_patch(self.hourly, self.silver)
        if patch is None or patch.split is None:
            refresh_dates(self.hourly, self.silver, self._per_hour)
            return
        split_by_hours = partial(
            by_periods, read_patched_rows(self.silver, patch), len(patch.dates), 3600
        )
        totals = self._per_hour(split_by_hours()(self.silver.read(patch.dates)).touched)
        self.hourly.patch(
            patch.dates,
            split_by_hours("hour_start"),
            lambda _: totals,
            source_revision=patch.revision,
        )

    def read(self) -> DataFrame:
        return self.hourly.read().drop("dispatch_date")


class LivePriceSummary(LiveSilver):
    """Maintain the regional price summary. All aggregates, including min and max, exclude superseded prices."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, DEMAND)
        self.summary = MaterializedReport(PRICE_SUMMARY, self.silver, self.folder)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        self.summary.refresh()

    def read(self) -> DataFrame:
        return self.summary.read()
