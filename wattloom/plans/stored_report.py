"""A materialized gold report, refreshed incrementally from changed date partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import in_date_range
from wattloom.plans.gold import Report
from wattloom.plans.refresh import derived_table, refresh_dates
from wattloom.sources.tables import DatePartitionedTable, VersionedTable

# Preserves a report's sort order. Its output columns are not enough, as they may omit a tiebreaker.
POSITION_COLUMN = "report_position"


class MaterializedReport:
    """A report's persisted daily totals and its final result across all dates."""

    def __init__(self, report: Report, source: DatePartitionedTable, folder: str):
        self.report = report
        self.source = source
        self.daily = derived_table(
            source, f"{folder}/{report.name}_daily", report.daily_totals
        )
        schema = self._numbered(self.daily.read([])).schema
        self.finished = VersionedTable(
            source.spark, f"{folder}/{report.name}", schema, keep_all=False
        )

    def refresh(self) -> None:
        """Recompute daily totals for changed source partitions, then rebuild the report from all totals."""
        refresh_dates(self.daily, self.source, self.report.daily_totals)
        revision = self.daily.revision()
        if self.finished.progress.load().get("source_revision") != revision:
            self.finished.replace(
                self._numbered(self.daily.read()), source_revision=revision
            )

    def _numbered(self, totals: DataFrame) -> DataFrame:
        return self.report.finish(totals).withColumn(
            POSITION_COLUMN, F.monotonically_increasing_id()
        )

    def read(self) -> DataFrame:
        """Return the final rows in the report's sort order."""
        return self.finished.read().orderBy(POSITION_COLUMN).drop(POSITION_COLUMN)

    def between(
        self, date_from: date | None = None, date_to: date | None = None
    ) -> DataFrame:
        """Compute the report for a date range using only the daily totals."""
        return self.report.finish(
            self.daily.read().filter(
                in_date_range(F.col("dispatch_date"), date_from, date_to)
            )
        )
