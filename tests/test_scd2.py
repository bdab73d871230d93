"""Tests for the SCD2 generator history: snapshot merges and integrity of the stored table."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    OPEN_END_TIMESTAMP,
    assert_same_rows,
    parse_datetime,
    day,
    create_df,
    collect_rows,
    stopping,
)
from wattloom.market_data import Extract
from wattloom.operators import scd2
from wattloom.plans.register import apply_snapshots, initialize_history
from wattloom.quality.history import find_invalid_versions
from wattloom.schemas import GENERATORS, HISTORY_SCHEMA
from wattloom.sources.files import ProgressStore
from wattloom.sources.tables import VersionedTable

JANUARY = parse_datetime("2024-01-01")
MARCH = parse_datetime("2024-03-01")
JULY = parse_datetime("2024-07-01")
INITIAL_VERSIONS = [
    ("A", 1.0, JANUARY, OPEN_END_TIMESTAMP),
    ("B", 2.0, JANUARY, OPEN_END_TIMESTAMP),
    ("C", 3.0, JANUARY, OPEN_END_TIMESTAMP),
]


def history(spark, versions):
    return create_df(
        spark,
        [(duid, "S", "R", "WIND", None, *rest) for duid, *rest in versions],
        HISTORY_SCHEMA,
    )


def snapshot(spark, ingested_at, *units):
    lineage = parse_datetime(ingested_at).date(), "g.csv", parse_datetime(ingested_at)
    rows = [
        (duid, "S", "WIND", "R", capacity, None, *lineage) for duid, capacity in units
    ]
    return create_df(spark, rows, GENERATORS.bronze_schema)


def select_version_columns(versions_df):
    return versions_df.select(
        "duid", "registered_capacity_mw", "effective_from", "effective_to"
    )


@pytest.fixture
def table(spark, tmp_path):
    history_table = VersionedTable(spark, str(tmp_path), HISTORY_SCHEMA)
    initialize_history(history_table, history(spark, INITIAL_VERSIONS))
    return history_table


def test_merge_handles_unchanged_updated_deleted_new_and_reinstated_units(spark):
    history_df = history(
        spark,
        [
            *INITIAL_VERSIONS,
            ("E", 5.0, JANUARY, MARCH),
            ("F", None, JANUARY, OPEN_END_TIMESTAMP),
        ],
    )
    snapshot_df = snapshot(
        spark,
        "2024-07-01 04:00",
        ("A", 1.0),
        ("B", 9.0),
        ("B", 8.0),
        ("D", 4.0),
        ("E", 5.0),
        ("F", None),
    )
    assert_same_rows(
        select_version_columns(scd2.merge_snapshots(history_df, snapshot_df)),
        [
            ("A", 1.0, JANUARY, OPEN_END_TIMESTAMP),
            ("B", 2.0, JANUARY, JULY),
            ("B", 9.0, JULY, OPEN_END_TIMESTAMP),
            ("C", 3.0, JANUARY, JULY),
            ("D", 4.0, JULY, OPEN_END_TIMESTAMP),
            ("E", 5.0, JANUARY, MARCH),
            ("E", 5.0, JULY, OPEN_END_TIMESTAMP),
            ("F", None, JANUARY, OPEN_END_TIMESTAMP),
        ],
    )


def test_snapshot_without_units_does_not_close_versions(spark, table):
    assert apply_snapshots(table, snapshot(spark, "2024-07-01", (None, 1.0))) == []
    assert_same_rows(
        select_version_columns(
            scd2.merge_snapshots(table.read(), snapshot(spark, "2024-07-01"))
        ),
        INITIAL_VERSIONS,
    )


def test_daily_merges_are_idempotent_and_match_single_pass_backfill(
    spark, awkward_extract
):
    extract = Extract(spark, awkward_extract)
    snapshots_df = extract.bronze(GENERATORS)
    incremental_df = extract.history()
    for snapshot_date in sorted(scd2.get_snapshot_dates(snapshots_df) * 2):
        incremental_df = create_df(
            spark,
            collect_rows(
                scd2.merge_snapshots(incremental_df, snapshots_df, [snapshot_date])
            ),
            HISTORY_SCHEMA,
        )
    assert_same_rows(
        scd2.merge_snapshots(extract.history(), snapshots_df), incremental_df
    )


def test_versions_built_from_snapshots_never_overlap(spark, awkward_extract):
    assert find_invalid_versions(
        scd2.build_versions_from_snapshots(
            Extract(spark, awkward_extract).bronze(GENERATORS)
        )
    ).isEmpty()


@pytest.mark.parametrize("after", [False, True])
def test_apply_snapshots_recovers_from_crash(spark, awkward_extract, tmp_path, after):
    extract = Extract(spark, awkward_extract)
    history_table = VersionedTable(spark, str(tmp_path), HISTORY_SCHEMA)
    snapshots_df = extract.bronze(GENERATORS)
    initialize_history(history_table, extract.history())
    apply_snapshots(
        history_table, snapshots_df.filter(F.col("ingestion_date") <= day("2025-01-02"))
    )
    old_rows = collect_rows(history_table.read())
    new_rows = collect_rows(scd2.merge_snapshots(extract.history(), snapshots_df))

    with stopping(ProgressStore, "update", after=after):
        apply_snapshots(history_table, snapshots_df)
    assert_same_rows(history_table.read(), new_rows if after else old_rows)
    assert apply_snapshots(history_table, snapshots_df) == (
        [] if after else [day("2025-01-04"), day("2025-01-05")]
    )
    assert_same_rows(history_table.read(), new_rows)


def test_accepts_correction_to_latest_snapshot_but_rejects_older_snapshot(spark, table):
    apply_snapshots(table, snapshot(spark, "2024-07-01 04:00", ("A", 7.0)))
    apply_snapshots(table, snapshot(spark, "2024-07-01 09:00", ("A", 8.0)))
    assert collect_rows(
        select_version_columns(scd2.get_current_versions(table.read()))
    ) == [("A", 8.0, JULY, OPEN_END_TIMESTAMP)]
    with pytest.raises(ValueError, match="older"):
        apply_snapshots(table, snapshot(spark, "2024-06-30", ("A", 9.0)))


def test_initialize_history_does_not_overwrite_existing_table(spark, table):
    initialize_history(table, history(spark, []))
    assert_same_rows(select_version_columns(table.read()), INITIAL_VERSIONS)


def test_changed_date_range_starts_at_first_difference(spark):
    old_history_df = history(spark, INITIAL_VERSIONS)

    def get_changed_range(*unit_a_versions):
        return scd2.find_changed_date_range(
            old_history_df, history(spark, [*unit_a_versions, *INITIAL_VERSIONS[1:]])
        )

    assert (
        get_changed_range(
            ("A", 1.0, JANUARY, MARCH),
            ("A", 1.0, MARCH, OPEN_END_TIMESTAMP),
            ("A", 6.0, JULY, MARCH),
        )
        is None
    )
    assert get_changed_range(("A", 1.0, JANUARY, JULY)) == (
        JULY.date(),
        OPEN_END_TIMESTAMP.date(),
    )
    assert get_changed_range(
        ("A", 1.0, JANUARY, OPEN_END_TIMESTAMP), ("A", 1.0, MARCH, JULY)
    ) == (MARCH.date(), JULY.date())
