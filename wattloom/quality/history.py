"""Data quality checks for the SCD2 generator history and its consistency with dispatch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.market import sum_mwh
from wattloom.functions.times import DAY_SECONDS, period_index
from wattloom.operators.conform import (
    has_key_and_time,
    with_dispatch_date,
    with_parsed_time,
)
from wattloom.operators.dedupe import keep_greatest
from wattloom.operators.point_in_time import join_preaggregated
from wattloom.operators.running import RunningAggregate, with_running_aggregates
from wattloom.operators.scd2 import TRACKED_COLUMNS
from wattloom.plans.enriched import enrich_preaggregated
from wattloom.schemas import DISPATCH, HISTORY_SCHEMA

_VALIDITY_WINDOW_COLUMNS = ["duid", "effective_from", "effective_to"]


def _distinct_windows(history: DataFrame) -> DataFrame:
    return history.groupBy(*_VALIDITY_WINDOW_COLUMNS).agg(
        F.count("*").alias("row_count")
    )


def _impact_aggregates() -> list[Column]:
    """Return aggregates over ``enrich_preaggregated`` output that measure the dispatch affected by an issue."""
    return [
        F.sum("intervals").alias("interval_count"),
        F.min("first_interval").alias("first_interval"),
        F.max("last_interval").alias("last_interval"),
        sum_mwh("sum_dispatch_mw").alias("dispatch_mwh"),
    ]


def find_invalid_versions(history: DataFrame) -> DataFrame:
    """Find validity windows that have a null unit ID, are empty, or overlap another for the same unit.

    Avoids pairwise comparison: a window overlaps if it shares its start with another, an earlier
    window ends after it starts, or the next window starts before it ends.
    """
    start = F.col("effective_from")
    end = F.col("effective_to")
    windows = _distinct_windows(history)
    by_start = windows.filter(F.col("duid").isNotNull() & (start < end)).groupBy(
        "duid", "effective_from"
    )
    by_start = by_start.agg(
        F.sum("row_count").alias("starting"), F.max(end).alias("furthest")
    )
    with_bounds = with_running_aggregates(
        by_start,
        "duid",
        ["effective_from"],
        period_index(start, DAY_SECONDS),
        reached=RunningAggregate("max", "furthest", "before"),
        next_start=RunningAggregate("min", start, "after"),
    )
    problem = (
        F.when(F.col("duid").isNull(), "null_duid")
        .when(start >= end, "empty_window")
        .when(
            (F.col("starting") > 1)
            | (F.col("reached") > start)
            | (F.col("next_start") < end),
            "overlap",
        )
    )
    joined = windows.join(with_bounds, ["duid", "effective_from"], "left")
    return joined.select(
        *_VALIDITY_WINDOW_COLUMNS, problem.alias("problem"), "row_count"
    ).filter(F.col("problem").isNotNull())


def resolve_overlaps(history: DataFrame) -> DataFrame:
    """Remove overlaps while preserving each unit's time coverage, so the enrichment join cannot fan out.

    Each version is truncated when the next starts; among versions with the same start, the longest is kept.
    If a version ends while earlier ones are still valid, the one with the latest end resumes.
    """
    start = F.col("effective_from")
    end = F.col("effective_to")
    order_cols = ["effective_to", *TRACKED_COLUMNS]
    valid_versions = history.filter(F.col("duid").isNotNull() & (start < end))
    with_bounds = with_running_aggregates(
        keep_greatest(
            valid_versions, ["duid", "effective_from"], order_cols
        ).withColumn("own", F.struct(*order_cols)),
        "duid",
        ["effective_from"],
        period_index(start, DAY_SECONDS),
        furthest=RunningAggregate("max", "own", "before"),
        next_start=RunningAggregate("min", start, "after"),
    )

    def build_segment(version_col: str, segment_start: Column) -> Column:
        segment_end = F.least(f"{version_col}.effective_to", "next_start")
        validity = segment_start.alias("effective_from"), segment_end.alias(
            "effective_to"
        )
        return F.when(
            F.col(version_col).isNotNull(),
            F.struct(*(f"{version_col}.{name}" for name in TRACKED_COLUMNS), *validity),
        )

    segments = with_bounds.select(
        "duid",
        F.inline(F.array(build_segment("own", start), build_segment("furthest", end))),
    )
    return segments.filter(start < end).select(*HISTORY_SCHEMA.names)


def find_unmatched_dispatch(dispatch: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize silver dispatch with no matching generator version, by unit and reason."""
    enriched = enrich_preaggregated(
        dispatch, history.withColumn("listed", F.lit(True)), "listed", by=[]
    )
    first_listed = history.groupBy("duid").agg(
        F.min("effective_from").alias("first_listed")
    )
    reason = (
        F.when(F.col("first_listed").isNull(), "unknown_unit")
        .when(F.col("first_interval") < F.col("first_listed"), "before_first_version")
        .otherwise("not_listed_then")
    )
    unmatched = enriched.filter(F.col("listed").isNull()).join(
        first_listed, "duid", "left"
    )
    return unmatched.groupBy("duid", reason.alias("reason")).agg(*_impact_aggregates())


def find_misspelled_unit_ids(dispatch: DataFrame, history: DataFrame) -> DataFrame:
    """Find unknown unit IDs that differ from a registered ID only in case or surrounding spaces.

    ``suggested_duid`` is the first of the ``candidate_count`` matching IDs in sort order. IDs are not
    corrected here: the list is for the data provider, whose resent rows then replace the unmatched ones.
    """
    duid = F.col("duid")
    normalized_duid = F.upper(F.trim("duid"))
    registered = history.filter(duid.isNotNull()).select(duid).distinct()
    candidates = registered.groupBy(normalized_duid.alias("spelling")).agg(
        F.min(duid).alias("suggested_duid"), F.count("*").alias("candidate_count")
    )
    unknown = (
        find_unmatched_dispatch(dispatch, history)
        .filter(F.col("reason") == "unknown_unit")
        .drop("reason")
    )
    return unknown.join(candidates, normalized_duid == F.col("spelling")).drop(
        "spelling"
    )


def find_fuel_mismatches(dispatch: DataFrame, history: DataFrame) -> DataFrame:
    """Find units whose reported fuel type differs from the one registered at the time of dispatch."""
    reported = dispatch.withColumnRenamed("fuel_type", "reported_fuel")
    registered = history.withColumnRenamed("fuel_type", "registered_fuel")
    enriched = enrich_preaggregated(
        reported, registered, "registered_fuel", by=["reported_fuel"], how="inner"
    )
    mismatches = enriched.filter(
        ~F.col("reported_fuel").eqNullSafe(F.col("registered_fuel"))
    )
    return mismatches.groupBy("duid", "reported_fuel", "registered_fuel").agg(
        *_impact_aggregates()
    )


def layer_reconciliation(bronze_dispatch: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile row counts across bronze, silver and the enriched view for each dispatch date.

    ``conserved`` is false where overlapping versions give the view more rows than silver.
    """
    key_counts = (
        with_parsed_time(bronze_dispatch)
        .groupBy(*DISPATCH.grain)
        .agg(F.count("*").alias("copies"))
    )
    key_counts = with_dispatch_date(key_counts).withColumn("keys", F.lit(1))
    joined = join_preaggregated(
        key_counts, _distinct_windows(history), {"copies": F.sum, "keys": F.sum}
    )
    match_counts = joined.groupBy(*key_counts.columns).agg(
        F.sum("row_count").alias("matches")
    )
    is_valid = has_key_and_time(DISPATCH)
    copies = F.col("copies")
    keys = F.col("keys")

    def sum_counts(row_count: Column) -> Column:
        return F.sum(F.coalesce(row_count, F.lit(0)))

    counts = match_counts.groupBy("dispatch_date").agg(
        sum_counts(copies).alias("bronze_rows"),
        sum_counts(F.when(~is_valid, copies)).alias("rejected_rows"),
        sum_counts(F.when(is_valid, copies - keys)).alias("duplicate_rows"),
        sum_counts(F.when(is_valid, keys)).alias("silver_rows"),
        sum_counts(F.when(is_valid & F.col("matches").isNull(), keys)).alias(
            "unmatched_rows"
        ),
        sum_counts(F.when(is_valid, keys * F.coalesce("matches", F.lit(1)))).alias(
            "enriched_rows"
        ),
    )
    return counts.withColumn(
        "conserved", F.col("enriched_rows") == F.col("silver_rows")
    )
