"""Tests for reports on a skewed SCD2 history where one unit has many overlapping versions. All rows are synthetic."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward import (
    CAPACITIES,
    FUELS,
    BASE_TIMESTAMPS,
    OWNERS,
    STATIONS,
    generate_edge_case_tables,
)
from tests.support import OPEN_END_TIMESTAMP, collect_rows, write_extract
from wattloom.analytics.generation import approx_loading_quantiles
from wattloom.analytics.units import dispatch_limit_breaches
from wattloom.operators.point_in_time import SKEW_THRESHOLD_VERSIONS
from wattloom.plans.enriched import enrich_preaggregated
from wattloom.schemas import HISTORY_NAME


@pytest.fixture(scope="module")
def crowded_extract(tmp_path_factory):
    choice = Random(9).choice
    tables = generate_edge_case_tables()
    for _ in range(2 * SKEW_THRESHOLD_VERSIONS):
        start = choice(BASE_TIMESTAMPS[:-1]) + timedelta(minutes=choice(range(-20, 20)))
        end = start + timedelta(minutes=choice([-5, 1, 5, 30, 2000]))
        version = (
            "U4",
            choice(STATIONS),
            "R1",
            choice(FUELS),
            choice(OWNERS),
            choice(CAPACITIES),
            start,
            end,
        )
        tables[HISTORY_NAME] += [
            version,
            (
                "U1",
                "North",
                "R1",
                "WIND",
                "Acme",
                25.0,
                BASE_TIMESTAMPS[1],
                OPEN_END_TIMESTAMP,
            ),
        ]
    return write_extract(tmp_path_factory.mktemp("crowded"), **tables)


def test_aggregates_fifty_billion_pairs_without_materializing_join(spark):
    num_readings = 500_000
    num_versions = 100_000
    duid_col = F.lit("U1").alias("duid")
    timestamp_col = F.timestamp_seconds("id").alias("interval_datetime")
    dispatch = spark.range(num_readings).select(
        duid_col, timestamp_col, F.lit(2.0).alias("dispatch_mw")
    )
    history = spark.range(num_versions).select(
        duid_col,
        F.lit("Acme").alias("owner"),
        F.timestamp_seconds(F.lit(0)).alias("effective_from"),
        F.timestamp_seconds(F.lit(num_readings)).alias("effective_to"),
    )
    totals = enrich_preaggregated(dispatch, history, "owner", by=[]).select(
        "owner", "intervals", "sum_dispatch_mw"
    )
    assert collect_rows(totals) == [
        ("Acme", num_readings * num_versions, 2.0 * num_readings * num_versions)
    ]


def test_computes_breaches_and_quantiles_of_twenty_billion_pairs_without_materializing_join(
    spark,
):
    """Version n is valid for 200,000 seconds from second 2n. Capacity rises from 10 to 50 across five version groups."""
    num_readings = 500_000
    num_versions = 100_000
    validity_seconds = 200_000
    duid_col = F.lit("U1").alias("duid")
    timestamp_col = F.timestamp_seconds("id").alias("interval_datetime")
    dispatch_col = (F.col("id") % 60 * 1.0).alias("dispatch_mw")
    dispatch = spark.range(num_readings).select(
        duid_col, timestamp_col, dispatch_col, F.lit(99.0).alias("availability_mw")
    )
    history = spark.range(num_versions).select(
        duid_col,
        F.lit("WIND").alias("fuel_type"),
        (10.0 + 10 * F.floor(F.col("id") / 20_000)).alias("registered_capacity_mw"),
        F.timestamp_seconds(2 * F.col("id")).alias("effective_from"),
        F.timestamp_seconds(2 * F.col("id") + validity_seconds).alias("effective_to"),
    )
    seconds = np.arange(num_readings)
    capacities = np.arange(10, 60, 10)[:, None]
    starts_by_capacity = 2 * np.arange(num_versions).reshape(5, -1)
    started_counts, expired_counts = np.stack(
        [
            starts.searchsorted([seconds, seconds - validity_seconds], "right")
            for starts in starts_by_capacity
        ],
        axis=1,
    )
    active_counts = started_counts - expired_counts

    max_capacity = np.where(active_counts > 0, capacities, 0).max(axis=0)
    breach_mask = (max_capacity > 0) & (seconds % 60 > max_capacity)
    breach_totals = dispatch_limit_breaches(dispatch, history).agg(
        F.count("*"), F.sum("registered_capacity_mw")
    )
    assert collect_rows(breach_totals) == [
        (breach_mask.sum(), max_capacity[breach_mask].sum())
    ]

    loadings = seconds % 60 / capacities
    quantiles = approx_loading_quantiles(dispatch, history).collect()
    assert [row.pair_count for row in quantiles] == [
        num_versions * validity_seconds
    ] * 5
    for row in quantiles:
        assert (
            active_counts[loadings < row.approx_loading].sum()
            <= (row.pct + 1) / 100 * row.pair_count
        )
        assert (
            active_counts[loadings <= row.approx_loading].sum()
            >= (row.pct - 1) / 100 * row.pair_count
        )
