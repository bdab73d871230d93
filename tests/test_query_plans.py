"""Tests for the physical plan properties that queries need in order to scale to much larger datasets."""

import re

import pytest

from tests.support import get_executed_plan
from wattloom.analytics import queries as analytics
from wattloom.plans import queries as layers
from wattloom.session import settings

FULL_PLAN_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def get_scanned_columns(plan):
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {
        field.partition(":")[0]
        for schema in read_schemas
        for field in schema.split(",")
    }


def test_price_summary_prunes_unused_columns(spark, small_extract):
    with settings(spark, FULL_PLAN_CONF):
        plan = get_executed_plan(layers.region_price_summary(spark, small_extract))
    assert get_scanned_columns(plan) == {
        "interval_datetime",
        "region_id",
        "rrp",
        "ingested_at",
    }


def test_deduplicates_before_first_shuffle_and_parses_timestamps_once(
    spark, small_extract
):
    plan = get_executed_plan(layers.generation_mix_by_fuel_type(spark, small_extract))
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert plan.count("RLIKE") == 1


def test_date_range_filter_is_pushed_down_to_scan(spark, small_extract):
    with settings(spark, FULL_PLAN_CONF):
        plan = get_executed_plan(layers.generation_mix_for_window(spark, small_extract))
    assert (
        "GreaterThanOrEqual(interval_datetime,2024-12-28), LessThan(interval_datetime,2025-01-04)"
        in plan
    )


def test_top_n_queries_apply_limit_per_partition(spark, small_extract):
    assert "TakeOrderedAndProject" in get_executed_plan(
        layers.top_10_generators(spark, small_extract)
    )
    stations_plan = get_executed_plan(
        analytics.top_stations_per_region(spark, small_extract)
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", stations_plan)


@pytest.mark.parametrize(
    "query",
    [
        layers.top_10_generators,
        analytics.owner_market_share,
        analytics.unit_spot_revenue,
    ],
)
def test_no_broadcast_when_auto_broadcast_is_disabled(spark, small_extract, query):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in get_executed_plan(query(spark, small_extract))
