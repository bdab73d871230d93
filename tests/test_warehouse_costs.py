"""Tests for the memory, shuffle and write costs of building and updating a warehouse."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.costs import generate_dispatch_rows, measured
from tests.support import assert_same_rows, day
from wattloom import session
from wattloom.operators.conform import clean_intervals
from wattloom.plans import bronze, silver
from wattloom.plans.daily_load import refresh_layers
from wattloom.plans.enriched import refresh_enriched
from wattloom.plans.warehouse import Warehouse
from wattloom.quality.warehouse_grain import GRAINS, summarize_grain
from wattloom.schemas import DISPATCH

ROW_COUNT = 4000
LAST_LOAD_DATE = day("2025-01-05")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def make_corrections(df):
    ingestion_date = F.lit(LAST_LOAD_DATE)
    lineage = {
        "ingestion_date": ingestion_date,
        "ingested_at": F.to_timestamp(ingestion_date + 1),
    }
    return df.withColumns({"dispatch_mw": F.lit(0.5), **lineage})


def refresh_downstream_tables(warehouse):
    silver.sync_from_bronze(
        warehouse.silver[DISPATCH], DISPATCH, warehouse.bronze[DISPATCH]
    )
    refresh_enriched(warehouse.enriched, warehouse.silver[DISPATCH], warehouse.history)


def assert_warehouse_matches(warehouse, bronze_dispatch):
    expected = clean_intervals(bronze_dispatch, DISPATCH)
    common_cols = [*DISPATCH.grain, "dispatch_mw"]
    assert_same_rows(warehouse.silver[DISPATCH].read(), expected)
    assert_same_rows(
        warehouse.enriched.read().select(*common_cols), expected.select(*common_cols)
    )


def test_deleting_ingestion_date_does_not_shuffle_partitions_it_only_corrected(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(silver, "FINGERPRINT_CAPACITY", 100)
    dispatch = generate_dispatch_rows(spark, ROW_COUNT).unionByName(
        make_corrections(generate_dispatch_rows(spark, 20))
    )
    bronze.adopt_rows(warehouse.bronze[DISPATCH], dispatch)
    refresh_downstream_tables(warehouse)
    with measured(spark) as costs:
        silver.invalidate_keys(
            warehouse.silver[DISPATCH],
            DISPATCH,
            warehouse.bronze[DISPATCH].read([LAST_LOAD_DATE]),
        )
        bronze.delete_ingestion_dates(warehouse.bronze[DISPATCH], [LAST_LOAD_DATE])
        silver.sync_from_bronze(
            warehouse.silver[DISPATCH], DISPATCH, warehouse.bronze[DISPATCH]
        )
    assert costs.shuffled_rows < ROW_COUNT / 10
    refresh_downstream_tables(warehouse)
    assert_warehouse_matches(
        warehouse, dispatch.filter(F.col("ingestion_date") != LAST_LOAD_DATE)
    )
    assert (
        len(warehouse.silver[DISPATCH].dates()) == len(warehouse.enriched.dates()) == 3
    )


def test_reprocessing_avoids_shuffling_records_and_writes_nothing_on_rerun(
    spark, warehouse
):
    table = warehouse.bronze[DISPATCH]
    dispatch = generate_dispatch_rows(spark, ROW_COUNT)
    last_load = dispatch.filter(F.col("ingestion_date") == LAST_LOAD_DATE)
    stale_load = last_load.withColumn("ingested_at", F.timestamp_seconds(F.lit(0)))
    with measured(spark) as load_costs:
        bronze.adopt_rows(table, dispatch.unionByName(stale_load))
    with session.settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}
    ), measured(spark) as first_run_costs:
        bronze.reprocess_date(table, LAST_LOAD_DATE)
    with measured(spark) as rerun_costs:
        bronze.reprocess_date(table, LAST_LOAD_DATE)
    assert load_costs.writer_memory == rerun_costs.written_rows == 0
    assert first_run_costs.shuffled_rows < 20
    assert_same_rows(table.read(), dispatch)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Limit task input to less than two files, in a session that would otherwise pack all files into one task."""
    monkeypatch.setattr(session, "TASK_BYTES", 2**20)
    with session.settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


def test_deduplication_bounds_task_size_and_compresses_output(
    spark, warehouse, small_tasks
):
    dispatch = generate_dispatch_rows(spark, ROW_COUNT)
    table = warehouse.silver[DISPATCH]
    bronze.adopt_rows(warehouse.bronze[DISPATCH], dispatch)
    dates = silver.get_interval_dates(dispatch, DISPATCH)
    with measured(spark) as costs:
        table.replace(
            clean_intervals(warehouse.bronze[DISPATCH].read(), DISPATCH), dates
        )
    assert 0 < costs.rows_per_scan_task <= ROW_COUNT / 8
    metadata = pq.read_metadata(table.read().inputFiles()[0].removeprefix("file:"))
    assert metadata.row_group(0).column(0).compression == "ZSTD"


def test_grain_summary_bounds_task_size(spark, warehouse, small_tasks):
    bronze.adopt_rows(
        warehouse.bronze[DISPATCH], generate_dispatch_rows(spark, ROW_COUNT)
    )
    with measured(spark) as costs:
        summary = summarize_grain(warehouse).collect()
    assert [row.object_name for row in summary] == list(GRAINS)
    assert summary[0].key_count == ROW_COUNT
    assert 0 < costs.rows_per_scan_task <= ROW_COUNT / 8


def test_build_never_scans_full_table_in_one_task(spark, tmp_path, small_tasks):
    warehouse = Warehouse(spark, tmp_path, "bounded_")
    dispatch = generate_dispatch_rows(spark, ROW_COUNT)
    bronze.adopt_rows(warehouse.bronze[DISPATCH], dispatch)
    with measured(spark) as costs:
        refresh_layers(warehouse)
    assert 0 < costs.rows_per_scan_task <= ROW_COUNT / 4
    assert_warehouse_matches(warehouse, dispatch)


@pytest.mark.parametrize(
    ("capacity", "most_shuffled"), [(100, 0.1), (10, 0.6), (0, 1.1)]
)
def test_upsert_shuffles_existing_rows_at_most_once_when_keys_exceed_broadcast_limit(
    spark, warehouse, monkeypatch, capacity, most_shuffled
):
    dispatch = generate_dispatch_rows(spark, ROW_COUNT)
    corrections = make_corrections(generate_dispatch_rows(spark, 20))
    bronze.adopt_rows(warehouse.bronze[DISPATCH], dispatch)
    refresh_downstream_tables(warehouse)
    monkeypatch.setattr(silver, "_KEY_BYTES", 2**26)
    monkeypatch.setattr(silver, "FINGERPRINT_CAPACITY", capacity)
    with measured(spark) as costs:
        silver.upsert_intervals(warehouse.silver[DISPATCH], DISPATCH, corrections)
        refresh_downstream_tables(warehouse)
    assert costs.shuffled_rows < most_shuffled * ROW_COUNT
    assert_warehouse_matches(warehouse, dispatch.unionByName(corrections))
