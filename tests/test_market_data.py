"""Tests that named queries return the same results on a warehouse and on its source extract."""

from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException

from tests.expected import QUERIES
from tests.support import assert_same_rows, get_executed_plan
from wattloom.cli import main
from wattloom.market_data import Extract
from wattloom.plans.bronze import get_latest_delivery
from wattloom.plans.daily_load import bootstrap_warehouse, refresh_layers
from wattloom.plans.warehouse import Warehouse
from wattloom.schemas import DEMAND, DISPATCH, GENERATORS


@pytest.fixture(scope="module")
def warehouse_root(spark, awkward_extract, tmp_path_factory):
    extract = Extract(spark, awkward_extract)
    warehouse = Warehouse(
        spark, tmp_path_factory.mktemp("warehouse"), f"test_{uuid4().hex}_"
    )
    snapshot_df = get_latest_delivery(extract.bronze(GENERATORS))
    bootstrap_warehouse(
        warehouse,
        extract.bronze(DISPATCH),
        extract.bronze(DEMAND),
        snapshot_df,
        extract.history(),
    )
    refresh_layers(warehouse)
    return warehouse.root


@pytest.mark.parametrize(
    "name",
    [
        "top_10_generators",
        "generation_mix_for_window",
        "fuel_capture_price",
        "dispatch_limit_breaches",
        "delivery_profile",
        "stream_late_row_routing",
    ],
)
def test_warehouse_results_match_extract(spark, awkward_extract, warehouse_root, name):
    assert_same_rows(
        QUERIES[name](spark, warehouse_root), QUERIES[name](spark, awkward_extract)
    )


def test_date_range_filter_prunes_silver_partitions(spark, warehouse_root):
    plan = get_executed_plan(
        QUERIES["generation_mix_for_window"](spark, warehouse_root)
    )
    assert "PartitionFilters: [isnotnull(dispatch_date" in plan
    assert "ingested_at" not in plan


def test_landed_file_audit_raises_on_warehouse(spark, warehouse_root):
    with pytest.raises(ValueError, match="landing zone"):
        QUERIES["landed_file_audit"](spark, warehouse_root)


def test_check_command_finds_duplicate_keys_in_enriched_view_but_not_in_silver(
    spark, warehouse_root, tmp_path
):
    main(["check", f"--warehouse={warehouse_root}", f"--output={tmp_path}/check"])
    duplicate_counts = {
        row.object_name: row.repeated_keys
        for row in spark.read.parquet(f"{tmp_path}/check").collect()
    }
    assert len(duplicate_counts) == 10
    assert (
        duplicate_counts["silver.unit_dispatch_interval"]
        == 0
        < duplicate_counts["silver.unit_dispatch_enriched_mv"]
    )


def test_streaming_query_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        QUERIES["stream_dedupe"](spark, str(tmp_path))
