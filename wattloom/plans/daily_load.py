"""Warehouse orchestration: the initial load, the daily batch and rollback of bad loads.

Every step is idempotent and checkpoints its own progress after writing. There is no run-level
state, so an interrupted job is recovered by rerunning it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.operators.scd2 import deduplicate_snapshots, build_initial_versions
from wattloom.plans.bronze import (
    adopt_rows,
    load_new_files,
    load_new_snapshot,
    reprocess_date,
    delete_ingestion_dates,
)
from wattloom.plans.enriched import refresh_enriched
from wattloom.plans.gold import GENERATION_MIX, PRICE_SUMMARY, TOP_GENERATORS
from wattloom.plans.register import (
    StaleSnapshotError,
    apply_snapshots,
    initialize_history,
)
from wattloom.plans.silver import sync_from_bronze, invalidate_keys, forget_rows
from wattloom.plans.warehouse import Warehouse
from wattloom.schemas import (
    DEMAND,
    DISPATCH,
    FEEDS,
    GENERATORS,
    INTERVAL_FEEDS,
    Feed,
    IntervalFeed,
)
from wattloom.session import bounded_tasks, run_concurrently
from wattloom.sources.inbox import Inbox


def bootstrap_warehouse(
    warehouse: Warehouse,
    dispatch: DataFrame,
    demand: DataFrame,
    snapshot: DataFrame | None = None,
    history: DataFrame | None = None,
) -> None:
    """Initialize a warehouse from existing bronze rows, preserving any data it already contains.

    The generator history is seeded from ``history`` if provided, otherwise from ``snapshot``.
    """

    def bootstrap_register() -> None:
        if snapshot is not None and warehouse.snapshot.version() is None:
            warehouse.snapshot.replace(snapshot)
        if history is not None:
            initialize_history(warehouse.history, history)
        elif snapshot is not None:
            initialize_history(
                warehouse.history, build_initial_versions(warehouse.snapshot.read())
            )

    run_concurrently(
        warehouse.spark,
        partial(adopt_rows, warehouse.bronze[DISPATCH], dispatch),
        partial(adopt_rows, warehouse.bronze[DEMAND], demand),
        bootstrap_register,
    )


def refresh_layers(warehouse: Warehouse) -> None:
    """Propagate bronze and generator history changes through silver to gold, then publish all layers."""

    def refresh_demand_branch() -> None:
        sync_from_bronze(warehouse.silver[DEMAND], DEMAND, warehouse.bronze[DEMAND])
        warehouse.gold[PRICE_SUMMARY].refresh()

    def refresh_enriched_branch() -> None:
        refresh_enriched(
            warehouse.enriched, warehouse.silver[DISPATCH], warehouse.history
        )
        warehouse.gold[TOP_GENERATORS].refresh()

    def refresh_dispatch_branch() -> None:
        sync_from_bronze(
            warehouse.silver[DISPATCH], DISPATCH, warehouse.bronze[DISPATCH]
        )
        run_concurrently(
            warehouse.spark,
            refresh_enriched_branch,
            warehouse.gold[GENERATION_MIX].refresh,
        )

    with bounded_tasks(warehouse.spark):
        run_concurrently(
            warehouse.spark, refresh_dispatch_branch, refresh_demand_branch
        )
    warehouse.publish()


def load_inboxes(warehouse: Warehouse, inboxes: Mapping[Feed, Inbox]) -> None:
    """Load new files for all three feeds and refresh every layer."""

    def load_register() -> None:
        # Merge any snapshot left by an interrupted run before a newer one overwrites it.
        # A stale snapshot already failed the run that loaded it and must not block later runs.
        if warehouse.snapshot.version() is not None:
            with suppress(StaleSnapshotError):
                _merge_snapshot(warehouse)
        if load_new_snapshot(warehouse.snapshot, inboxes[GENERATORS]):
            _merge_snapshot(warehouse)

    def load_interval_feed(feed: IntervalFeed) -> None:
        invalidate_silver = partial(forget_rows, warehouse.silver[feed], feed)
        load_new_files(
            warehouse.bronze[feed],
            inboxes[feed],
            stamp_arrival=True,
            before_removing=invalidate_silver,
        )

    run_concurrently(
        warehouse.spark,
        *(partial(load_interval_feed, feed) for feed in INTERVAL_FEEDS),
        load_register,
    )
    refresh_layers(warehouse)


def _merge_snapshot(warehouse: Warehouse) -> None:
    """Merge the bronze snapshot into the history. The first is backdated so earlier dispatch rows still join."""
    snapshot_df = warehouse.snapshot.read()
    if warehouse.history.version() is None:
        units_df = deduplicate_snapshots(snapshot_df)
        if units_df.isEmpty():
            return
        initialize_history(warehouse.history, build_initial_versions(units_df))
    apply_snapshots(warehouse.history, snapshot_df)


def reprocess(warehouse: Warehouse, ingestion_date: date) -> None:
    """Drop failed and duplicate loads for one ingestion date and propagate the deletes downstream."""
    for feed in INTERVAL_FEEDS:
        _invalidate_deliveries(warehouse, feed, [ingestion_date])
        reprocess_date(warehouse.bronze[feed], ingestion_date)
    refresh_layers(warehouse)


def withdraw(warehouse: Warehouse, ingestion_dates: Collection[date]) -> None:
    """Roll back the given ingestion dates in all layers, restoring the values they had overwritten."""

    def roll_back_feed(feed: IntervalFeed) -> None:
        _invalidate_deliveries(warehouse, feed, ingestion_dates)
        delete_ingestion_dates(warehouse.bronze[feed], ingestion_dates)

    run_concurrently(
        warehouse.spark, *(partial(roll_back_feed, feed) for feed in INTERVAL_FEEDS)
    )
    refresh_layers(warehouse)


def compact(warehouse: Warehouse, dispatch_dates: Collection[date]) -> None:
    """Compact small files from streaming writes in the given silver partitions and, in turn, the enriched view."""
    for table in warehouse.silver.values():
        table.rewrite(
            set(table.dates()).intersection(dispatch_dates),
            lambda df: df.hint("rebalance"),
        )
    refresh_layers(warehouse)


def _invalidate_deliveries(
    warehouse: Warehouse, feed: IntervalFeed, ingestion_dates: Collection[date]
) -> None:
    bronze_table = warehouse.bronze[feed]
    bronze_table.recover()
    invalidate_keys(warehouse.silver[feed], feed, bronze_table.read(ingestion_dates))


def run_daily_load(
    spark: SparkSession, landing_root: str, warehouse_root: str, prefix: str = ""
) -> Warehouse:
    """Run the daily batch from a landing zone with the standard layout into a warehouse directory."""
    warehouse = Warehouse(spark, warehouse_root, prefix)
    load_inboxes(
        warehouse,
        {feed: Inbox.in_landing_zone(spark, feed, landing_root) for feed in FEEDS},
    )
    return warehouse
