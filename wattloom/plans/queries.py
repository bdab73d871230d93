"""Medallion layer jobs exposed as named queries. Jobs that write tables use a scratch warehouse."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.market_data import open_market_data
from wattloom.operators import scd2
from wattloom.plans import bronze, gold
from wattloom.plans.daily_load import bootstrap_warehouse, refresh_layers, withdraw
from wattloom.plans.enriched import (
    build_enriched,
    enrich_preaggregated,
    refresh_enriched,
)
from wattloom.plans.register import apply_snapshots, initialize_history
from wattloom.plans.silver import change_table, update_silver, upsert_intervals
from wattloom.plans.warehouse import Warehouse
from wattloom.schemas import DEMAND, DISPATCH, GENERATORS, INTERVAL_FEEDS, IntervalFeed
from wattloom.session import run_concurrently
from wattloom.sources.scratch import materialize


def build_medallion_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish all three layers, and list every table and report view with its row count."""
    data = open_market_data(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    snapshot_df = bronze.get_latest_delivery(data.bronze(GENERATORS))
    bootstrap_warehouse(
        warehouse, data.bronze(DISPATCH), data.bronze(DEMAND), snapshot_df
    )
    refresh_layers(warehouse)
    return warehouse.row_counts()


def reingest_idempotent(
    spark: SparkSession, data_dir: str, ingestion_date: date = date(2025, 1, 2)
) -> DataFrame:
    """Reprocess one ingestion date twice and return control totals per dispatch file."""
    table = Warehouse.in_scratch(spark).bronze[DISPATCH]
    bronze.adopt_rows(table, open_market_data(spark, data_dir).bronze(DISPATCH))
    bronze.reprocess_date(table, ingestion_date)
    bronze.reprocess_date(table, ingestion_date)
    return bronze.compute_file_control_totals(table.read(), DISPATCH.measure)


def withdraw_deliveries(
    spark: SparkSession,
    data_dir: str,
    ingestion_dates: Collection[date] = (date(2024, 12, 30), date(2025, 1, 5)),
) -> DataFrame:
    """Compare row counts and sums per silver table and date before and after rolling back ``ingestion_dates``."""
    data = open_market_data(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    bootstrap_warehouse(
        warehouse, data.bronze(DISPATCH), data.bronze(DEMAND), history=data.history()
    )
    refresh_layers(warehouse)
    join_keys = ["object_name", "dispatch_date"]
    before_df = materialize(warehouse.control_totals(), "totals").toDF(
        *join_keys, "rows_before", "sum_before"
    )
    withdraw(warehouse, ingestion_dates)
    joined_df = before_df.join(
        warehouse.control_totals().toDF(*join_keys, "rows_after", "sum_after"),
        join_keys,
        "left",
    )
    return joined_df.fillna({"rows_after": 0}).select(
        *join_keys, "rows_before", "rows_after", "sum_before", "sum_after"
    )


def archive_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze partitions from previous years that are eligible for cold storage."""
    data = open_market_data(spark, data_dir)
    return bronze.find_archive_candidates(
        {feed.bronze_name: data.bronze(feed) for feed in INTERVAL_FEEDS}
    )


def _build_stored_silver(
    spark: SparkSession, data_dir: str, feed: IntervalFeed
) -> DataFrame:
    table = Warehouse.in_scratch(spark).silver[feed]
    upsert_intervals(table, feed, open_market_data(spark, data_dir).bronze(feed))
    return table.read().drop("ingested_at")


def silver_region_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table of regional prices and demand."""
    return _build_stored_silver(spark, data_dir, DEMAND)


def silver_unit_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the silver table of unit dispatch."""
    return _build_stored_silver(spark, data_dir, DISPATCH)


def incremental_bronze_to_silver(
    spark: SparkSession, data_dir: str, high_water_mark: date = date(2025, 1, 1)
) -> DataFrame:
    """Load silver dispatch through ``high_water_mark``, then return the changes from upserting later rows."""
    bronze_df = open_market_data(spark, data_dir).bronze(DISPATCH)
    warehouse = Warehouse.in_scratch(spark)
    table = warehouse.silver[DISPATCH]
    changes = change_table(spark, f"{table.path}_changes", DISPATCH)
    update_silver(table, DISPATCH, bronze_df, through=high_water_mark)
    update_silver(table, DISPATCH, bronze_df, changes=changes)
    return changes.read().drop("ingested_at")


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the generator history table from the first snapshot and return it."""
    table = Warehouse.in_scratch(spark).history
    initialize_history(
        table,
        scd2.build_initial_versions(
            bronze.get_first_delivery(
                open_market_data(spark, data_dir).bronze(GENERATORS)
            )
        ),
    )
    return table.read()


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generator history table after merging the earliest pending snapshot."""
    data = open_market_data(spark, data_dir)
    table = Warehouse.in_scratch(spark).history
    initialize_history(table, data.history())
    apply_snapshots(table, bronze.get_first_delivery(data.bronze(GENERATORS)))
    return table.read()


def scd2_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generator history table after merging all pending snapshots."""
    data = open_market_data(spark, data_dir)
    table = Warehouse.in_scratch(spark).history
    initialize_history(table, data.history())
    apply_snapshots(table, data.bronze(GENERATORS))
    return table.read()


def scd2_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild generator versions using only the dated snapshots."""
    return scd2.build_versions_from_snapshots(
        open_market_data(spark, data_dir).bronze(GENERATORS)
    )


def scd2_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current generator versions."""
    return scd2.get_current_versions(open_market_data(spark, data_dir).history())


def generator_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units added, changed or deleted between consecutive register snapshots."""
    return scd2.diff_snapshots(open_market_data(spark, data_dir).bronze(GENERATORS))


def dispatch_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and return the enriched view of dispatch rows with point-in-time generator attributes."""
    data = open_market_data(spark, data_dir)
    view = Warehouse.in_scratch(spark).enriched
    build_enriched(
        view,
        data.dispatch("region_id", "dispatch_mw", "availability_mw"),
        data.history(),
    )
    return view.read()


def refresh_enriched_by_day(
    spark: SparkSession, data_dir: str, built_through: date = date(2025, 1, 4)
) -> DataFrame:
    """Refresh the enriched view after loading new rows and a snapshot, and return totals per date and owner."""
    data = open_market_data(spark, data_dir)
    warehouse = Warehouse.in_scratch(spark)
    silver = warehouse.silver[DISPATCH]
    history = warehouse.history
    view = warehouse.enriched
    run_concurrently(
        spark,
        lambda: update_silver(
            silver, DISPATCH, data.bronze(DISPATCH), through=built_through
        ),
        lambda: initialize_history(history, data.history()),
    )
    refresh_enriched(view, silver, history)

    run_concurrently(
        spark,
        lambda: update_silver(silver, DISPATCH, data.bronze(DISPATCH)),
        lambda: apply_snapshots(
            history, bronze.get_first_delivery(data.bronze(GENERATORS))
        ),
    )
    refresh_enriched(view, silver, history)
    sum_columns = [
        F.sum(name).alias(f"sum_{name}")
        for name in ("dispatch_mw", "registered_capacity_mw")
    ]
    return (
        view.read()
        .groupBy("dispatch_date", "owner")
        .agg(F.count("*").alias("row_count"), *sum_columns)
    )


def region_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price statistics per region, published as the view ``region_price_summary_v``."""
    return gold.PRICE_SUMMARY.publish(
        gold.price_totals(open_market_data(spark, data_dir).demand("rrp"))
    )


def generation_mix_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional shares by reported fuel, published as the view ``generation_mix_by_fuel_type_v``."""
    return gold.GENERATION_MIX.publish(
        gold.fuel_totals(open_market_data(spark, data_dir).dispatch())
    )


def top_10_generators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten units with most energy, published as the view ``top_10_generators_by_dispatch_volume_v``."""
    data = open_market_data(spark, data_dir)
    return gold.TOP_GENERATORS.publish(
        enrich_preaggregated(data.dispatch("region_id", "dispatch_mw"), data.history())
    )


def capacity_factor_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dispatched energy, maximum possible energy and capacity factor per unit and attribute set."""
    data = open_market_data(spark, data_dir)
    return gold.capacity_factors(
        enrich_preaggregated(data.dispatch("region_id", "dispatch_mw"), data.history())
    )


def generation_mix_for_window(
    spark: SparkSession,
    data_dir: str,
    date_from: date = date(2024, 12, 28),
    date_to: date = date(2025, 1, 3),
) -> DataFrame:
    """Compute regional totals and shares by registered fuel type for an inclusive date range."""
    data = open_market_data(spark, data_dir)
    dispatch_df = data.silver(
        DISPATCH, ["region_id", "dispatch_mw"], (date_from, date_to)
    )
    return gold.registered_fuel_shares(
        enrich_preaggregated(dispatch_df, data.history(), "fuel_type")
    )
