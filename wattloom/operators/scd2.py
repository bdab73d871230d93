"""Maintain an SCD Type 2 history of the generator register from full snapshots.

A version is valid from ``effective_from`` (inclusive) to ``effective_to`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.times import date_array
from wattloom.operators.dedupe import keep_greatest
from wattloom.schemas import GENERATORS, HISTORY_SCHEMA

# Validity bounds: the start of the initial load, and the sentinel end that marks an open version.
INITIAL_EFFECTIVE_FROM = "2024-01-01 00:00:00"
OPEN_EFFECTIVE_TO = "9999-12-31 00:00:00"

TRACKED_COLUMNS = GENERATORS.precedence


def _open_effective_to() -> Column:
    return F.lit(OPEN_EFFECTIVE_TO).cast("timestamp")


def build_initial_versions(
    snapshot: DataFrame, effective_from: str = INITIAL_EFFECTIVE_FROM
) -> DataFrame:
    """Convert every snapshot row to an open version, without filtering or deduplication."""
    validity = {
        "effective_from": F.lit(effective_from).cast("timestamp"),
        "effective_to": _open_effective_to(),
    }
    return snapshot.withColumns(validity).select(*HISTORY_SCHEMA.names)


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current (open) versions."""
    return history.filter(F.col("effective_to") == _open_effective_to())


def get_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the sorted ingestion dates that contain at least one unit.

    Loads without units are skipped: treating one as a snapshot would close every open version.
    """
    ingestion_dates = (
        snapshots.filter(F.col("duid").isNotNull()).select("ingestion_date").distinct()
    )
    return sorted(row.ingestion_date for row in ingestion_dates.collect())


def deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return one row per ingestion date and unit, keeping the greatest by the tracked attributes."""
    return keep_greatest(
        snapshots.filter(F.col("duid").isNotNull()),
        ["duid", "ingestion_date"],
        TRACKED_COLUMNS,
    )


def _with_adjacent_snapshots(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return one row per unit and snapshot containing it, with its state in the adjacent snapshots.

    ``before`` holds the unit's attributes in the previous snapshot, or null if it was absent.
    ``dropped_next`` is true if the next snapshot, dated ``next_date``, lacks the unit or does not
    exist. Snapshots are deduplicated first, so the window sees at most one row per date.
    """
    snapshot_date = F.col("ingestion_date")
    units = deduplicate_snapshots(
        snapshots.filter(snapshot_date.isin(list(dates)))
    ).select(
        "duid",
        "ingestion_date",
        F.struct(*TRACKED_COLUMNS).alias("attributes"),
        _next_date(snapshot_date, dates).alias("next_date"),
    )
    unit_window = Window.partitionBy("duid").orderBy("ingestion_date")
    return units.withColumns(
        {
            "before": F.when(
                F.lag("next_date").over(unit_window) == snapshot_date,
                F.lag("attributes").over(unit_window),
            ),
            "dropped_next": F.coalesce(
                F.lead(snapshot_date).over(unit_window) != F.col("next_date"),
                F.lit(True),
            ),
        }
    )


def _next_date(snapshot_date: Column, dates: Sequence[date]) -> Column:
    """Return the date after ``snapshot_date`` in the sorted ``dates``, or null for the last one."""
    snapshot_dates = date_array(dates)
    return F.get(
        snapshot_dates, F.array_position(snapshot_dates, snapshot_date).cast("int")
    )


def build_versions_from_snapshots(
    snapshots: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Build one version per unit and run of consecutive snapshots that contain it with the same attributes."""
    unit_snapshots = _with_adjacent_snapshots(
        snapshots, get_snapshot_dates(snapshots) if dates is None else dates
    )
    is_new_version = ~F.col("before").eqNullSafe(F.col("attributes"))
    running_window = (
        Window.partitionBy("duid")
        .orderBy("ingestion_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    run_start = F.max(F.when(is_new_version, F.col("ingestion_date"))).over(
        running_window
    )
    valid_until = F.coalesce(F.col("next_date").cast("timestamp"), _open_effective_to())
    return (
        unit_snapshots.select(
            "duid",
            "attributes.*",
            "next_date",
            run_start.cast("timestamp").alias("effective_from"),
        )
        .groupBy("duid", "effective_from", *TRACKED_COLUMNS)
        .agg(F.max(valid_until).alias("effective_to"))
        .select(*HISTORY_SCHEMA.names)
    )


def merge_snapshots(
    history: DataFrame, snapshots: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Merge full snapshots into the history in date order, each effective at 00:00 on its date.

    An open version stays open while the snapshots match it, and is closed at the first that does
    not. New, changed and reappearing units get a new version. Closed versions never change.

    A backlog of any length takes one pass: the snapshots are collapsed into incoming versions,
    and those that continue an open version set its ``effective_to`` instead of being inserted.
    """
    dates = get_snapshot_dates(snapshots) if dates is None else dates
    if not dates:
        return history
    first_snapshot_time = F.lit(dates[0]).cast("timestamp")
    merge_key = F.struct("duid", *TRACKED_COLUMNS)
    current = get_current_versions(history).withColumn("identity", merge_key)
    incoming = build_versions_from_snapshots(snapshots, dates).withColumn(
        "identity", merge_key
    )

    first_snapshot_versions = incoming.filter(
        F.col("effective_from") == first_snapshot_time
    )
    end_times = first_snapshot_versions.select(
        "identity", F.col("effective_to").alias("confirmed_until")
    )
    updated = current.join(end_times, "identity", "left")
    updated = updated.withColumn(
        "effective_to", F.coalesce("confirmed_until", first_snapshot_time)
    )
    current_keys = (
        current.select("identity")
        .distinct()
        .withColumn("effective_from", first_snapshot_time)
    )
    inserted = incoming.join(current_keys, ["identity", "effective_from"], "left_anti")

    closed = history.filter(F.col("effective_to") != _open_effective_to())
    columns = HISTORY_SCHEMA.names
    return (
        closed.select(*columns)
        .unionByName(updated.select(*columns))
        .unionByName(inserted.select(*columns))
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the units inserted, updated or deleted between consecutive snapshots."""
    dates = get_snapshot_dates(snapshots)
    snapshot_date = F.col("ingestion_date")
    before = F.col("before")
    attributes = F.col("attributes")
    changed_cols = F.concat_ws(
        ",",
        *(
            F.when(~before[name].eqNullSafe(attributes[name]), name)
            for name in TRACKED_COLUMNS
        ),
    )

    def build_change_record(
        condition: Column,
        change_date: Column,
        change_type: str,
        columns: Column | None = None,
    ) -> Column:
        fields = (
            change_date.alias("snapshot_date"),
            F.lit(change_type).alias("change_type"),
        )
        return F.when(
            condition,
            F.struct(*fields, F.lit(columns).cast("string").alias("changed_columns")),
        )

    change_records = F.array(
        build_change_record(
            before.isNull() & (snapshot_date > min(dates, default=date.max)),
            snapshot_date,
            "insert",
        ),
        build_change_record(
            before != attributes, snapshot_date, "update", changed_cols
        ),
        build_change_record(F.col("dropped_next"), F.col("next_date"), "delete"),
    )
    changes = (
        _with_adjacent_snapshots(snapshots, dates)
        .select("duid", F.inline(change_records))
        .filter(F.col("snapshot_date").isNotNull())
    )
    return changes.select("snapshot_date", "duid", "change_type", "changed_columns")


def find_changed_date_range(
    old_history: DataFrame, new_history: DataFrame
) -> tuple[date, date] | None:
    """Return the first and last date on which two histories may differ for any unit, or None if they agree.

    Each version contributes +1 at its start and -1 at its end, with the signs reversed for the
    old history. Matching boundaries cancel out, so closing a version that began years ago
    affects only the dates from its closing date onwards.
    """

    def get_signed_boundaries(history: DataFrame, sign: int) -> DataFrame:
        boundaries = F.array(
            F.struct(
                F.col("effective_from").alias("moment"), F.lit(sign).alias("weight")
            ),
            F.struct(
                F.col("effective_to").alias("moment"), F.lit(-sign).alias("weight")
            ),
        )
        is_valid = F.col("duid").isNotNull() & (
            F.col("effective_from") < F.col("effective_to")
        )
        return history.filter(is_valid).select(
            "duid", *TRACKED_COLUMNS, F.inline(boundaries)
        )

    all_boundaries = get_signed_boundaries(new_history, 1).unionByName(
        get_signed_boundaries(old_history, -1)
    )
    net_weights = all_boundaries.groupBy("duid", *TRACKED_COLUMNS, "moment").agg(
        F.sum("weight").alias("net")
    )
    boundary_date = F.col("moment").cast("date")
    start_date, end_date = (
        net_weights.filter(F.col("net") != 0)
        .agg(F.min(boundary_date), F.max(boundary_date))
        .first()
    )
    return None if start_date is None else (start_date, end_date)
