"""Named queries that run the data quality checks on an extract or a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.market_data import open_market_data
from wattloom.operators.conform import with_parsed_time
from wattloom.operators.stack import union_with_label
from wattloom.plans.bronze import get_latest_delivery
from wattloom.plans.daily_load import bootstrap_warehouse, refresh_layers
from wattloom.plans.warehouse import Warehouse
from wattloom.quality import deliveries, history, landed_files
from wattloom.quality.warehouse_grain import summarize_grain
from wattloom.schemas import (
    DEMAND,
    DISPATCH,
    FEEDS,
    GENERATORS,
    HISTORY_NAME,
    INTERVAL_FEEDS,
    IntervalFeed,
)
from wattloom.session import run_concurrently
from wattloom.sources.scratch import scratch_folder


def landed_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every landed file for header mismatches, wrong field counts and unparsable numbers."""
    data = open_market_data(spark, data_dir)
    return union_with_label(
        {
            feed.lines_name: landed_files.audit_files(data.lines(feed), feed)
            for feed in FEEDS
        }
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every landed interval file, with the supporting value counts."""
    data = open_market_data(spark, data_dir)
    return union_with_label(
        {
            feed.lines_name: landed_files.infer_column_types(data.lines(feed), feed)
            for feed in INTERVAL_FEEDS
        }
    )


def null_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows without a valid timestamp or key, and return them with reason and lineage."""
    data = open_market_data(spark, data_dir)
    folder = scratch_folder(spark, "quarantine")

    def quarantine_feed_rejects(feed: IntervalFeed) -> DataFrame:
        table = deliveries.quarantine_table(spark, f"{folder}/{feed.bronze_name}", feed)
        deliveries.quarantine_rejects(table, data.bronze(feed), feed)
        entity_id = F.col(feed.key).alias("entity_id")
        return table.read().select(
            "interval_datetime", entity_id, "reason", "source_file_name", "ingested_at"
        )

    rejects = run_concurrently(
        spark, *(partial(quarantine_feed_rejects, feed) for feed in INTERVAL_FEEDS)
    )
    return union_with_label(
        {feed.bronze_name: df for feed, df in zip(INTERVAL_FEEDS, rejects)}
    )


def grain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the bronze tables and the generator history."""
    data = open_market_data(spark, data_dir)
    find_duplicates = deliveries.repeated_entity_times
    interval_time = F.col("interval_datetime")
    snapshot_time = F.col("ingestion_date").cast("timestamp")
    violations = {
        feed.bronze_name: find_duplicates(
            with_parsed_time(data.bronze(feed)), feed.key, interval_time, feed.values
        )
        for feed in INTERVAL_FEEDS
    }
    violations[GENERATORS.bronze_name] = find_duplicates(
        data.bronze(GENERATORS), "duid", snapshot_time, GENERATORS.values
    )
    version_cols = [*GENERATORS.values, "effective_to"]
    violations[HISTORY_NAME] = find_duplicates(
        data.history(), "duid", F.col("effective_from"), version_cols
    )
    return union_with_label(violations)


def warehouse_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers with the stored history, and count duplicate keys in each table and report."""
    data = open_market_data(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    snapshot = get_latest_delivery(data.bronze(GENERATORS))
    bootstrap_warehouse(
        warehouse, data.bronze(DISPATCH), data.bronze(DEMAND), snapshot, data.history()
    )
    refresh_layers(warehouse)
    return summarize_grain(warehouse)


def missing_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each region's five-minute time series."""
    return deliveries.missing_intervals(
        open_market_data(spark, data_dir).bronze(DEMAND), DEMAND
    )


def delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each day's deliveries by volume, ingestion lag, null measures and resent keys."""
    data = open_market_data(spark, data_dir)
    return union_with_label(
        {
            feed.bronze_name: deliveries.delivery_profile(data.bronze(feed), feed)
            for feed in INTERVAL_FEEDS
        }
    )


def dispatch_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how much each delivery changed the energy already reported for earlier dates."""
    return deliveries.summarize_dispatch_corrections(
        open_market_data(spark, data_dir).bronze(DISPATCH)
    )


def scd2_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find generator versions with an overlapping or empty validity window, or a null unit ID."""
    return history.find_invalid_versions(open_market_data(spark, data_dir).history())


def scd2_without_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generator history with overlaps resolved, so each unit has at most one version at a time."""
    return history.resolve_overlaps(open_market_data(spark, data_dir).history())


def misspelled_unit_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unknown unit IDs that match a registered ID ignoring case and padding, with the energy affected."""
    data = open_market_data(spark, data_dir)
    return history.find_misspelled_unit_ids(
        data.dispatch("dispatch_mw"), data.history()
    )


def unmatched_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dispatch without a valid generator version, by unit and reason."""
    data = open_market_data(spark, data_dir)
    return history.find_unmatched_dispatch(data.dispatch("dispatch_mw"), data.history())


def fuel_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units whose reported fuel type differs from the registered one."""
    data = open_market_data(spark, data_dir)
    return history.find_fuel_mismatches(
        data.dispatch("dispatch_mw", "fuel_type"), data.history()
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dispatch row counts across bronze, silver and the enriched view."""
    data = open_market_data(spark, data_dir)
    return history.layer_reconciliation(data.bronze(DISPATCH), data.history())
