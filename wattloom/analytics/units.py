"""Per-unit time series analytics. ``dispatch`` is the silver table and ``history`` is the generator history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import (
    DAY_SECONDS,
    INTERVAL_SECONDS,
    period_index,
    seconds_between,
)
from wattloom.operators.overlaps import greatest_versions
from wattloom.operators.running import RunningAggregate, with_running_aggregates
from wattloom.operators.runs import find_runs
from wattloom.operators.scd2 import get_current_versions
from wattloom.operators.trailing import with_lookback
from wattloom.plans.enriched import enrich
from wattloom.sources.scratch import materialize


def unit_ramp_rates(dispatch: DataFrame) -> DataFrame:
    """Summarize each unit's output changes between consecutive intervals and count its starts and stops."""
    current_mw = F.col("dispatch_mw")
    previous_mw = F.col("before_mw")
    readings = dispatch.filter(current_mw.isNotNull()).select(
        "duid", "interval_datetime", current_mw
    )
    with_previous = with_lookback(
        readings,
        "duid",
        INTERVAL_SECONDS,
        lambda w: {
            "before_mw": F.first(current_mw).over(
                w.rangeBetween(-INTERVAL_SECONDS, -INTERVAL_SECONDS)
            )
        },
    )
    return (
        with_previous.filter(previous_mw.isNotNull())
        .groupBy("duid")
        .agg(
            F.count("*").alias("step_count"),
            F.max(current_mw - previous_mw).alias("max_change_mw"),
            F.min(current_mw - previous_mw).alias("min_change_mw"),
            F.avg(F.abs(current_mw - previous_mw)).alias("avg_abs_change_mw"),
            F.count_if((previous_mw <= 0) & (current_mw > 0)).alias("start_count"),
            F.count_if((previous_mw > 0) & (current_mw <= 0)).alias("stop_count"),
        )
    )


def unit_unavailability_spells(dispatch: DataFrame) -> DataFrame:
    """Find each unit's runs of consecutive unavailable intervals and the next available interval after each."""
    is_available = F.col("state")
    runs = materialize(
        find_runs(dispatch, "duid", F.col("availability_mw") > 0), "spells"
    )
    next_available = RunningAggregate(
        "min", F.when(is_available, F.col("first_interval")), "after"
    )
    day = period_index("first_interval", DAY_SECONDS)
    with_next = with_running_aggregates(
        runs, "duid", ["first_interval"], day, next_available_interval=next_available
    )
    return with_next.filter(~is_available).drop("state")


def with_registered_capacity(dispatch: DataFrame, history: DataFrame) -> DataFrame:
    """Add the highest positive registered capacity as of each row's timestamp, if any, without duplicating rows."""
    max_capacity = greatest_versions(
        history.filter(F.col("registered_capacity_mw") > 0), ["registered_capacity_mw"]
    )
    return enrich(dispatch, max_capacity, "registered_capacity_mw")


def dispatch_limit_breaches(dispatch: DataFrame, history: DataFrame) -> DataFrame:
    """Find intervals in which a unit's dispatch exceeded its availability or registered capacity."""
    power = F.col("dispatch_mw")
    # Capacities are positive, so the many idle intervals can be filtered out before joining the history.
    candidates = dispatch.filter((power > 0) | (power > F.col("availability_mw")))
    joined = with_registered_capacity(
        candidates.select("duid", "interval_datetime", power, "availability_mw"),
        history,
    )
    flags = {
        "over_availability": (power > F.col("availability_mw")).eqNullSafe(True),
        "over_capacity": (power > F.col("registered_capacity_mw")).eqNullSafe(True),
    }
    return joined.withColumns(flags).filter(
        F.col("over_availability") | F.col("over_capacity")
    )


def idle_generators(
    dispatch: DataFrame, history: DataFrame, report_time: str, idle_hours: int = 168
) -> DataFrame:
    """Find currently registered units with no generation in the ``idle_hours`` before ``report_time``."""
    report_ts = F.lit(report_time).cast("timestamp")
    interval_ts = F.col("interval_datetime")
    registered = (
        get_current_versions(history).filter(F.col("duid").isNotNull()).groupBy("duid")
    )
    registered = registered.agg(
        F.max("registered_capacity_mw").alias("registered_capacity_mw")
    )
    activity = dispatch.groupBy("duid").agg(
        F.max(
            F.when((F.col("dispatch_mw") > 0) & (interval_ts < report_ts), interval_ts)
        ).alias("last_generation"),
        F.lit(True).alias("ever_reported"),
    )
    recently_active = seconds_between("last_generation", report_ts) <= idle_hours * 3600
    units = registered.join(activity, "duid", "left").fillna({"ever_reported": False})
    return units.filter(~recently_active.eqNullSafe(True))
