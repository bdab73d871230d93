"""Tests that anomaly scoring stays efficient for many units, regardless of input order."""

from pyspark.sql import functions as F

from tests.costs import measured
from wattloom.models.anomalies import score_dispatch
from wattloom.session import TASK_BYTES, bounded_tasks, settings
from wattloom.sources.scratch import workspace


def test_unit_aggregates_are_not_shuffled_once_per_task(spark):
    num_units, num_intervals = 500, 8
    dispatch = spark.range(0, num_units * num_intervals, 1, num_intervals).selectExpr(
        f"concat('U', id % {num_units}) AS duid",
        f"timestamp_seconds(id DIV {num_units} * 300) AS interval_datetime",
        "'R1' AS region_id",
        "'WIND' AS fuel_type",
        "rand(1) AS dispatch_mw",
        "1 + rand(2) AS availability_mw",
    )
    demand = dispatch.select(
        "region_id", "interval_datetime", F.lit(50.0).alias("rrp")
    ).distinct()
    with workspace(spark, "test") as store, measured(spark) as metrics:
        assert (
            score_dispatch(dispatch, F.broadcast(demand), store).count()
            == num_units * num_intervals
        )
    assert metrics.shuffled_rows < 3 * num_units * num_intervals


def test_bounded_tasks_only_lowers_partition_sizes_and_restores_them_on_last_exit(
    spark,
):
    max_size_key = "spark.sql.files.maxPartitionBytes"
    advisory_size_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    with settings(spark, {max_size_key: "1g", advisory_size_key: "16k"}):
        first_context = bounded_tasks(spark)
        first_context.__enter__()
        with bounded_tasks(spark):
            first_context.__exit__(None, None, None)
            assert (
                spark.conf.get(max_size_key),
                spark.conf.get(advisory_size_key),
            ) == (str(TASK_BYTES), "16384")
        assert (spark.conf.get(max_size_key), spark.conf.get(advisory_size_key)) == (
            "1g",
            "16k",
        )
