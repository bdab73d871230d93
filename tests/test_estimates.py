"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_rows
from wattloom.analytics import generation, queries
from wattloom.market_data import Extract
from wattloom.operators.conform import get_valid_intervals
from wattloom.plans.enriched import enrich
from wattloom.schemas import DISPATCH


@pytest.fixture(params=["medium_extract", "awkward_extract"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_ranks_within(estimates, values_by_group, percentiles, rank_error):
    assert sorted((row[:2] for row in estimates), key=repr) == sorted(
        ((group, pct) for group in values_by_group for pct in percentiles), key=repr
    )
    for group, pct, count, estimate in estimates:
        values = sorted(values_by_group[group])
        assert count == len(values)
        assert estimate in values
        assert bisect_left(values, estimate) <= (pct / 100 + rank_error) * count + 1
        assert bisect_right(values, estimate) >= (pct / 100 - rank_error) * count - 1


def test_price_quantiles(spark, folder):
    prices = defaultdict(list)
    for row in Extract(spark, folder).demand().filter("rrp IS NOT NULL").collect():
        prices[row.region_id].append(row.rrp)
        prices[None].append(row.rrp)
    estimates = collect_rows(queries.approx_price_quantiles(spark, folder))
    assert_ranks_within(estimates, prices, (1, 5, 25, 50, 75, 95, 99), 0.005)


def test_loading_quantiles(spark, folder):
    extract = Extract(spark, folder)
    loadings = defaultdict(list)
    for row in enrich(extract.dispatch(), extract.history()).collect():
        if row.dispatch_mw is not None and (row.registered_capacity_mw or 0) > 0:
            loadings[row.fuel_type].append(row.dispatch_mw / row.registered_capacity_mw)
    assert_ranks_within(
        collect_rows(queries.approx_loading_quantiles(spark, folder)),
        loadings,
        (10, 25, 50, 75, 90),
        0.01,
    )


def assert_unit_counts_are_close(bronze_df):
    units_by_group = defaultdict(list)
    active_df = get_valid_intervals(bronze_df, DISPATCH).filter(
        "dispatch_mw > 0 AND region_id IS NOT NULL"
    )
    for region, day, duid in collect_rows(
        active_df.select("region_id", "dispatch_date", "duid")
    ):
        for group in [(region, day), (region, None), (None, day), (None, None)]:
            units_by_group[group].append(duid)
    estimates = collect_rows(generation.approx_active_units(bronze_df))
    assert len(estimates) == len(units_by_group)
    for region, day, row_count, estimate in estimates:
        assert row_count == len(units_by_group[region, day])
        assert estimate == pytest.approx(
            len(set(units_by_group[region, day])), rel=0.05, abs=2
        )


def test_active_units(spark, folder):
    assert_unit_counts_are_close(Extract(spark, folder).bronze(DISPATCH))


def test_active_units_ignore_duplicates_at_high_cardinality(spark):
    bronze_df = spark.range(120_000).select(
        F.format_string("2025-01-0%d 00:00:00", F.col("id") % 3 + 1).alias(
            "interval_datetime"
        ),
        F.format_string("U%d", F.col("id") % 70_000).alias("duid"),
        F.format_string("R%d", F.floor(F.log2(F.col("id") + 1))).alias("region_id"),
        F.lit(1.0).alias("dispatch_mw"),
    )
    assert_unit_counts_are_close(bronze_df)
    expected_df, result_df = (
        generation.approx_active_units(df).drop("row_count")
        for df in (bronze_df, bronze_df.union(bronze_df))
    )
    assert_same_rows(result_df, expected_df)
