"""Tests for incremental updates of the silver layer and the enriched view."""

import re
from pathlib import Path

import pytest

from tests.support import (
    OPEN_END_TIMESTAMP,
    assert_same_rows,
    parse_datetime,
    list_data_files,
    day,
    create_df,
    get_query_plan,
    stopping,
)
from wattloom.operators.conform import clean_intervals
from wattloom.plans.enriched import enrich, refresh_enriched
from wattloom.plans.register import apply_snapshots
from wattloom.plans.silver import change_table, high_water_mark, update_silver
from wattloom.plans.warehouse import Warehouse
from wattloom.schemas import DISPATCH, ENRICHED_SCHEMA, GENERATORS, HISTORY_SCHEMA
from wattloom.sources.files import ProgressStore
from wattloom.sources.tables import DatePartitionedTable

INITIAL_ROWS = [
    ("2025-01-01", 1.0, "2025-01-02"),
    ("2025-01-02", 2.0, "2025-01-03"),
    ("2025-01-03", 3.0, "2025-01-04"),
]
LATE_ARRIVING_ROWS = [
    ("2025-01-01", 9.0, "2025-01-05"),
    ("2025-01-04", 4.0, "2025-01-05"),
]


def bronze(spark, rows):
    bronze_rows = [
        (
            f"{dispatch_date} 12:00:00",
            "U1",
            "R1",
            dispatch_mw,
            9.0,
            "WIND",
            day(ingestion_date),
            "a.csv",
            parse_datetime(ingestion_date),
        )
        for dispatch_date, dispatch_mw, ingestion_date in rows
    ]
    return create_df(spark, bronze_rows, DISPATCH.bronze_schema)


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, tmp_path)
    update_silver(
        seeded_warehouse.silver[DISPATCH],
        DISPATCH,
        bronze(spark, INITIAL_ROWS + LATE_ARRIVING_ROWS),
        through=day("2025-01-04"),
    )
    return seeded_warehouse


def get_rewritten_partitions(table, files_before):
    return sorted(
        {
            Path(file_path).parts[-2].partition("=")[2]
            for file_path in list_data_files(table.path) ^ files_before
        }
    )


def test_update_rewrites_only_partitions_with_rows_after_high_water_mark(
    spark, warehouse
):
    silver = warehouse.silver[DISPATCH]
    files_before = list_data_files(silver.path)
    assert high_water_mark(silver) == day("2025-01-04")
    rows_at_high_water_mark = [("2025-01-02", 777.0, "2025-01-04")]
    update_silver(
        silver,
        DISPATCH,
        bronze(spark, INITIAL_ROWS + rows_at_high_water_mark + LATE_ARRIVING_ROWS),
    )
    assert get_rewritten_partitions(silver, files_before) == [
        "2025-01-01",
        "2025-01-04",
    ]
    assert high_water_mark(silver) == day("2025-01-05")
    assert_same_rows(
        silver.read(),
        clean_intervals(bronze(spark, INITIAL_ROWS + LATE_ARRIVING_ROWS), DISPATCH),
    )

    files_after = list_data_files(silver.path)
    update_silver(silver, DISPATCH, bronze(spark, INITIAL_ROWS + LATE_ARRIVING_ROWS))
    assert list_data_files(silver.path) == files_after


@pytest.mark.parametrize("unsaved", ["run", "moving", "revisions", "high_water_mark"])
def test_restart_after_crash_produces_same_table_and_change_log(
    spark, tmp_path, warehouse, unsaved
):
    silver = warehouse.silver[DISPATCH]
    bronze_df = bronze(spark, INITIAL_ROWS + LATE_ARRIVING_ROWS)
    changes = change_table(spark, f"{tmp_path}/changes", DISPATCH)
    with stopping(ProgressStore, "update", when=lambda _, **values: unsaved in values):
        update_silver(silver, DISPATCH, bronze_df, changes=changes)
    assert high_water_mark(silver) == day("2025-01-04")
    update_silver(silver, DISPATCH, bronze_df, changes=changes)
    assert_same_rows(silver.read(), clean_intervals(bronze_df, DISPATCH))
    assert_same_rows(
        changes.read().select("dispatch_mw", "change_type"),
        [(9.0, "update"), (4.0, "insert")],
    )


def test_upsert_shuffles_existing_rows_only_for_matching_keys(
    spark, warehouse, monkeypatch
):
    plans = []
    original_write = DatePartitionedTable._write
    monkeypatch.setattr(
        DatePartitionedTable,
        "_write",
        lambda *args: plans.append(get_query_plan(args[1])) or original_write(*args),
    )
    update_silver(
        warehouse.silver[DISPATCH], DISPATCH, bronze(spark, LATE_ARRIVING_ROWS)
    )
    (write_plan,) = plans
    passthrough_plan, _, merge_plan = write_plan.partition("Exchange hashpartitioning")
    assert re.search(
        "BroadcastHashJoin.*LeftAnti.*\\n.*FileScan parquet", passthrough_plan
    )
    assert (
        re.search("BroadcastHashJoin.*LeftSemi", merge_plan)
        and "hashpartitioning" not in merge_plan
    )


def test_view_refresh_rewrites_only_partitions_with_changed_rows_or_versions(
    spark, warehouse
):
    view = warehouse.enriched
    silver = warehouse.silver[DISPATCH]
    history = warehouse.history
    history.replace(
        create_df(
            spark,
            [
                (
                    "U1",
                    "S",
                    "R1",
                    "WIND",
                    "Old",
                    5.0,
                    parse_datetime("2024-01-01"),
                    OPEN_END_TIMESTAMP,
                )
            ],
            HISTORY_SCHEMA,
        )
    )
    refresh_enriched(view, silver, history)
    files_before = list_data_files(view.path)

    update_silver(silver, DISPATCH, bronze(spark, LATE_ARRIVING_ROWS))
    new_owner_row = (
        "U1",
        "S",
        "WIND",
        "R1",
        5.0,
        "New",
        day("2025-01-03"),
        "g.csv",
        parse_datetime("2025-01-03"),
    )
    apply_snapshots(
        history, create_df(spark, [new_owner_row], GENERATORS.bronze_schema)
    )
    with stopping(DatePartitionedTable, "replace", after=True):
        refresh_enriched(view, silver, history)
    refresh_enriched(view, silver, history)

    assert get_rewritten_partitions(view, files_before) == [
        "2025-01-01",
        "2025-01-03",
        "2025-01-04",
    ]
    assert_same_rows(
        view.read(),
        enrich(silver.read(), history.read()).select(*ENRICHED_SCHEMA.names),
    )
    assert refresh_enriched(view, silver, history) == []


def test_view_refresh_backfills_attributes_from_late_arriving_history(spark, warehouse):
    view = warehouse.enriched
    silver = warehouse.silver[DISPATCH]
    history = warehouse.history
    refresh_enriched(view, silver, history)
    history.replace(
        create_df(
            spark,
            [
                (
                    "U1",
                    "S",
                    "R1",
                    "WIND",
                    "Acme",
                    5.0,
                    parse_datetime("2025-01-02"),
                    OPEN_END_TIMESTAMP,
                )
            ],
            HISTORY_SCHEMA,
        )
    )
    assert refresh_enriched(view, silver, history) == [
        day("2025-01-02"),
        day("2025-01-03"),
    ]
    assert_same_rows(
        view.read().select("dispatch_mw", "owner"),
        [(1.0, None), (2.0, "Acme"), (3.0, "Acme")],
    )
