"""Tests for the point-in-time join of facts to SCD2 versions under each join strategy."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    OPEN_END_TIMESTAMP,
    assert_same_rows,
    parse_datetime,
    get_executed_plan,
    create_df,
)
from wattloom.operators.point_in_time import join_valid_versions
from wattloom.session import settings

FACT_SCHEMA = "duid string, interval_datetime timestamp"
VERSION_SCHEMA = (
    "duid string, label int, effective_from timestamp, effective_to timestamp"
)

JOIN_STRATEGIES = {
    "broadcast": {"crowded_above": 10**6},
    "shuffled": {"crowded_above": 10**6, "broadcast_limit_bytes": 0},
    "binned and broadcast": {"crowded_above": 1},
    "binned and salted": {"crowded_above": 1, "broadcast_limit_bytes": 0},
}


@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_validity_period_is_start_inclusive_and_end_exclusive(spark, plan):
    versions = [
        ("U1", 2, parse_datetime("2024-01-01"), parse_datetime("2024-07-01")),
        ("U1", 9, parse_datetime("2024-07-01"), OPEN_END_TIMESTAMP),
    ]
    expected = [
        (parse_datetime("2023-12-31 23:55"), None),
        (parse_datetime("2024-01-01"), 2),
        (parse_datetime("2024-06-30 23:55"), 2),
        (parse_datetime("2024-07-01"), 9),
        (OPEN_END_TIMESTAMP, None),
    ]
    facts_df = create_df(
        spark, [("U1", timestamp) for timestamp, _ in expected], FACT_SCHEMA
    )
    joined_df = join_valid_versions(
        facts_df, create_df(spark, versions, VERSION_SCHEMA), **JOIN_STRATEGIES[plan]
    )
    assert_same_rows(joined_df.select("interval_datetime", "label"), expected)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("plan", JOIN_STRATEGIES)
def test_join_matches_brute_force_reference(spark, plan, how):
    rng = Random(3)

    def random_timestamp():
        return rng.choice([datetime(1970, 1, 1), datetime(2025, 1, 1)]) + timedelta(
            hours=rng.randint(-90, 90)
        )

    durations = [timedelta(hours=hours) for hours in (-5, 0, 1e-9, 1, 1, 1, 2, 2, 30)]
    starts = [random_timestamp() for _ in range(150)]
    versions = [
        (
            rng.choice(["busy", "busy", "other", None]),
            label,
            start,
            start + rng.choice(durations),
        )
        for label, start in enumerate(starts)
    ]
    versions += [
        *versions[:10],
        ("other", -1, parse_datetime("2025-01-02"), OPEN_END_TIMESTAMP),
        ("single", -2, parse_datetime("2025-01-01"), OPEN_END_TIMESTAMP),
    ]
    keys = ["busy", "other", "single", "unknown", None]
    facts = [(rng.choice(keys), random_timestamp()) for _ in range(1000)]
    facts += [
        (key, timestamp)
        for key in keys
        for timestamp in (None, None, datetime(1, 1, 1), datetime(9999, 12, 31, 12))
    ]

    expected = []
    for key, timestamp in facts:
        candidates = [
            version for version in versions if key and timestamp and version[0] == key
        ]
        matches = [
            (label, start, end)
            for _, label, start, end in candidates
            if start <= timestamp < end
        ]
        expected += [
            (key, timestamp, *version)
            for version in matches or ([(None,) * 3] if how == "left" else [])
        ]
    joined_df = join_valid_versions(
        create_df(spark, facts, FACT_SCHEMA),
        create_df(spark, versions, VERSION_SCHEMA),
        how,
        **JOIN_STRATEGIES[plan],
    )
    assert_same_rows(joined_df, expected)


def skewed_unit_id(row_id):
    """Return a skewed duid column that assigns a third of all rows to one hot key."""
    return (
        F.when(row_id % 3 == 0, "hot")
        .otherwise((row_id % 1000).cast("string"))
        .alias("duid")
    )


def create_open_ended_history(spark):
    start = F.timestamp_seconds(F.lit(0))
    end = F.timestamp_seconds(F.lit(10**9))
    validity_columns = start.alias("effective_from"), end.alias("effective_to")
    return (
        spark.range(3000)
        .select(skewed_unit_id(F.col("id")), *validity_columns)
        .distinct()
    )


def test_history_is_broadcast_only_when_measured_size_is_within_limit(spark):
    facts_df = spark.range(10).select(
        skewed_unit_id(F.col("id")),
        F.timestamp_seconds("id").alias("interval_datetime"),
    )
    large_history_df = create_open_ended_history(spark).withColumn(
        "owner", F.repeat("duid", 1000)
    )
    small_history_df = create_open_ended_history(spark)
    assert "BroadcastHashJoin" in get_executed_plan(
        join_valid_versions(facts_df, small_history_df, broadcast_limit_bytes=2**20)
    )
    assert "Broadcast" not in get_executed_plan(
        join_valid_versions(facts_df, large_history_df, broadcast_limit_bytes=2**20)
    )


def test_skewed_partition_is_split_even_when_result_is_grouped_by_join_key(spark):
    timestamp = F.timestamp_seconds("id").alias("interval_datetime")
    facts_df = spark.range(0, 300_000, 1, 8).select(
        skewed_unit_id(F.col("id")), timestamp
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, skew_conf):
        joined_df = join_valid_versions(
            facts_df, create_open_ended_history(spark), broadcast_limit_bytes=0
        )
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("duid").agg(F.count("effective_to"))
        )


def test_key_with_many_versions_avoids_quadratic_join(spark):
    row_count = 200_000
    epoch_seconds = F.col("id") * 300
    timestamp = F.timestamp_seconds(epoch_seconds + 7).alias("interval_datetime")
    facts_df = spark.range(row_count).select(F.lit("U1").alias("duid"), timestamp)
    versions_df = spark.range(row_count).select(
        F.lit("U1").alias("duid"),
        F.timestamp_seconds(epoch_seconds).alias("effective_from"),
        F.timestamp_seconds(epoch_seconds + 300).alias("effective_to"),
    )
    joined_df = join_valid_versions(facts_df, versions_df)
    assert tuple(
        joined_df.agg(F.count("*"), F.count_distinct("effective_from")).first()
    ) == (row_count, row_count)
