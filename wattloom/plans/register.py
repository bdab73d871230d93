"""Maintain the SCD Type 2 history table for the generator register."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.scd2 import merge_snapshots
from wattloom.sources.tables import VersionedTable


class StaleSnapshotError(ValueError):
    """Raised when a snapshot is older than one already applied to the history."""


def initialize_history(table: VersionedTable, versions_df: DataFrame) -> None:
    """Write the initial versions unless the table is already initialized."""
    if table.version() is None:
        table.replace(versions_df)


def apply_snapshots(table: VersionedTable, snapshots_df: DataFrame) -> list[date]:
    """Merge pending snapshots into the history and return their dates.

    The new history and the list of applied snapshots are committed atomically, so an interrupted run
    cannot skip a snapshot or apply one twice. The latest snapshot may be redelivered with corrections;
    older snapshots are rejected because they would close versions before their start date.
    """
    valid_df = snapshots_df.filter(F.col("duid").isNotNull())
    latest_loads = (
        valid_df.groupBy("ingestion_date")
        .agg(F.unix_micros(F.max("ingested_at")))
        .collect()
    )
    applied = table.progress.load().get("applied", {})
    pending = {
        day.isoformat(): loaded_at
        for day, loaded_at in latest_loads
        if applied.get(day.isoformat()) != loaded_at
    }
    if not pending:
        return []
    if applied and min(pending) < max(applied):
        raise StaleSnapshotError(
            f"the snapshot of {min(pending)} is older than the applied one of {max(applied)}"
        )
    dates = sorted(map(date.fromisoformat, pending))
    table.replace(
        merge_snapshots(table.read(), snapshots_df, dates), applied=applied | pending
    )
    return dates
