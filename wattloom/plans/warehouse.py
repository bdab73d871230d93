"""Bronze, silver and gold tables under one root directory, and their SQL catalog entries."""

from __future__ import annotations

from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.operators.stack import union_with_label
from wattloom.plans.enriched import enriched_table
from wattloom.plans.gold import PRICE_SUMMARY, REPORTS, Report
from wattloom.plans.silver import silver_table
from wattloom.plans.stored_report import POSITION_COLUMN, MaterializedReport
from wattloom.schemas import (
    DISPATCH,
    ENRICHED_NAME,
    GENERATORS,
    HISTORY_NAME,
    HISTORY_SCHEMA,
    INTERVAL_FEEDS,
    IntervalFeed,
)
from wattloom.sources import catalog
from wattloom.sources.scratch import scratch_folder
from wattloom.sources.tables import DatePartitionedTable, VersionedTable

LAYERS = ("bronze", "silver", "gold")


class Warehouse:
    """Tables stored at ``root/<layer>/<name>`` and published as ``<prefix><layer>.<name>``.

    A prefix lets several warehouses share one catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.prefix = prefix

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse with a unique scratch directory and catalog prefix."""
        return cls(
            spark,
            scratch_folder(spark, "warehouse"),
            prefix=f"scratch_{uuid4().hex[:12]}_",
        )

    @cached_property
    def bronze(self) -> dict[IntervalFeed, DatePartitionedTable]:
        """Raw records for each interval feed, partitioned by ingestion date."""
        return {
            feed: DatePartitionedTable(
                self.spark,
                f"{self.root}/bronze/{feed.bronze_name}",
                feed.bronze_schema,
                "ingestion_date",
            )
            for feed in INTERVAL_FEEDS
        }

    @cached_property
    def snapshot(self) -> VersionedTable:
        """The latest raw snapshot of the generator register."""
        return VersionedTable(
            self.spark,
            f"{self.root}/bronze/{GENERATORS.bronze_name}",
            GENERATORS.bronze_schema,
        )

    @cached_property
    def silver(self) -> dict[IntervalFeed, DatePartitionedTable]:
        """Each interval feed deduplicated by key and timestamp, partitioned by dispatch date."""
        return {
            feed: silver_table(
                self.spark, f"{self.root}/silver/{feed.silver_name}", feed
            )
            for feed in INTERVAL_FEEDS
        }

    @cached_property
    def history(self) -> VersionedTable:
        """The SCD Type 2 history of the generator register."""
        return VersionedTable(
            self.spark, f"{self.root}/silver/{HISTORY_NAME}", HISTORY_SCHEMA
        )

    @cached_property
    def enriched(self) -> DatePartitionedTable:
        """Silver dispatch joined to the generator history."""
        return enriched_table(self.spark, f"{self.root}/silver/{ENRICHED_NAME}")

    @cached_property
    def gold(self) -> dict[Report, MaterializedReport]:
        """The three materialized reports, each with its daily totals."""
        tables = self.tables()
        folder = f"{self.root}/gold"
        return {
            report: MaterializedReport(
                report, tables[f"silver.{report.source}"], folder
            )
            for report in REPORTS
        }

    def tables(self) -> dict[str, DatePartitionedTable | VersionedTable]:
        """Return the bronze and silver tables, keyed by ``<layer>.<name>``."""
        return {
            **{
                f"bronze.{feed.bronze_name}": table
                for feed, table in self.bronze.items()
            },
            f"bronze.{GENERATORS.bronze_name}": self.snapshot,
            **{
                f"silver.{feed.silver_name}": table
                for feed, table in self.silver.items()
            },
            f"silver.{HISTORY_NAME}": self.history,
            f"silver.{ENRICHED_NAME}": self.enriched,
        }

    def publish(self) -> None:
        """Create any missing catalog entries and point all entries at the current data."""
        for layer in LAYERS:
            catalog.create_database(
                self.spark, self.prefix + layer, f"{self.root}/{layer}"
            )
        for name, table in self.tables().items():
            catalog.publish_table(self.prefix + name, table)
        for report, materialized in self.gold.items():
            table_name, view_name = (
                f"{self.prefix}gold.{name}" for name in (report.name, report.view_name)
            )
            catalog.publish_table(table_name, materialized.finished)
            catalog.publish_ordered_view(
                self.spark, view_name, table_name, POSITION_COLUMN
            )

    def row_counts(self) -> DataFrame:
        """Return the row count of each published table and report view, read through the catalog."""
        names = [*self.tables(), *(f"gold.{report.view_name}" for report in REPORTS)]
        counts = {
            name: self.spark.table(self.prefix + name).agg(
                F.count("*").alias("row_count")
            )
            for name in names
        }
        return union_with_label(counts, "object_name")

    def control_totals(self) -> DataFrame:
        """Return the daily row count and primary measure sum for each date-partitioned silver table."""
        measures = {feed.silver_name: feed.measure for feed in INTERVAL_FEEDS} | {
            ENRICHED_NAME: DISPATCH.measure
        }
        totals = {}
        for name, measure in measures.items():
            by_date = self.tables()[f"silver.{name}"].read().groupBy("dispatch_date")
            totals[f"silver.{name}"] = by_date.agg(
                F.count("*").alias("row_count"), F.sum(measure).alias("measure_sum")
            )
        return union_with_label(totals, "object_name")

    def regional_overview(self) -> DataFrame:
        """Return the enriched row count, total dispatch and price metrics for each region in either feed."""
        dispatch = self.spark.table(f"{self.prefix}silver.{ENRICHED_NAME}").groupBy(
            "region_id"
        )
        dispatch = dispatch.agg(
            F.count("*").alias("enriched_rows"),
            F.sum("dispatch_mw").alias("sum_dispatch_mw"),
        )
        prices = self.spark.table(f"{self.prefix}gold.{PRICE_SUMMARY.view_name}")
        joined = dispatch.join(
            prices.select("region_id", "avg_rrp", "count_intervals_at_price_cap"),
            "region_id",
            "full",
        )
        return joined.fillna({"enriched_rows": 0, "count_intervals_at_price_cap": 0})
