"""Enriched view: dispatch materialized with point-in-time generator attributes, so readers need no join."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.operators.point_in_time import (
    JoinType,
    join_preaggregated,
    join_valid_versions,
    make_valid_versions_joiner,
)
from wattloom.operators.scd2 import find_changed_date_range
from wattloom.plans.refresh import refresh_dates, refresh_rows
from wattloom.schemas import ENRICHED_SCHEMA
from wattloom.sources.tables import DatePartitionedTable, VersionedTable, distinct_dates

ATTRIBUTES = ("station_name", "fuel_type", "owner", "registered_capacity_mw")
_VALIDITY_COLUMNS = ("effective_from", "effective_to")


def enriched_table(spark: SparkSession, path: str) -> DatePartitionedTable:
    """Return the table backing the enriched view, partitioned by date for incremental refresh."""
    return DatePartitionedTable(spark, path, ENRICHED_SCHEMA, "dispatch_date")


def enrich(
    dispatch_df: DataFrame,
    history_df: DataFrame,
    *attributes: str,
    how: JoinType = "left",
) -> DataFrame:
    """Add generator attributes (all four by default) to dispatch rows with a point-in-time join.

    Attributes from the register replace dispatch columns of the same name. Overlapping versions
    produce one row each. Unmatched rows get null attributes, or are dropped by an ``inner`` join.
    """
    attributes = attributes or ATTRIBUTES
    versions_df = history_df.select("duid", *attributes, *_VALIDITY_COLUMNS)
    return join_valid_versions(dispatch_df.drop(*attributes), versions_df, how).drop(
        *_VALIDITY_COLUMNS
    )


def make_enricher(history_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable function that enriches dispatch batches with all attributes from a static history."""
    join_versions = make_valid_versions_joiner(
        history_df.select("duid", *ATTRIBUTES, *_VALIDITY_COLUMNS)
    )
    return lambda dispatch_df: join_versions(dispatch_df.drop(*ATTRIBUTES)).drop(
        *_VALIDITY_COLUMNS
    )


def enrich_preaggregated(
    dispatch_df: DataFrame,
    history_df: DataFrame,
    *attributes: str,
    by: Sequence[str] = ("region_id",),
    how: JoinType = "left",
) -> DataFrame:
    """Pre-aggregate and enrich dispatch for additive queries. Stays cheap however many versions overlap.

    Each output row covers one or more ``intervals`` of a unit that share the same attributes and
    ``by`` columns, from ``first_interval`` to ``last_interval``, with their ``sum_dispatch_mw``.
    """
    intervals_df = dispatch_df.select(
        "duid",
        *by,
        F.col("interval_datetime").alias("first_interval"),
        F.col("interval_datetime").alias("last_interval"),
        F.lit(1).alias("intervals"),
        F.col("dispatch_mw").alias("sum_dispatch_mw"),
    )
    measures = {"last_interval": F.max, "intervals": F.sum, "sum_dispatch_mw": F.sum}
    versions_df = history_df.select(
        "duid", *(attributes or ATTRIBUTES), *_VALIDITY_COLUMNS
    )
    return join_preaggregated(
        intervals_df, versions_df, measures, how, time="first_interval"
    ).drop(*_VALIDITY_COLUMNS)


def build_enriched(
    view: DatePartitionedTable, dispatch_df: DataFrame, history_df: DataFrame
) -> None:
    """Materialize the enriched view for every date in the given silver dispatch rows."""
    view.replace(
        enrich(dispatch_df, history_df), distinct_dates(dispatch_df, "dispatch_date")
    )


def refresh_enriched(
    view: DatePartitionedTable, silver: DatePartitionedTable, history: VersionedTable
) -> list[date]:
    """Incrementally refresh the view for new dispatch rows or changed versions, and return the affected dates."""
    checkpoint = view.progress.load()
    version = history.version()
    current_df = history.read(version)
    restated_dates: list[date] = []
    if checkpoint.get("history_version", version) != version:
        previous_df = (
            history.read(checkpoint["history_version"])
            if checkpoint["history_version"]
            else current_df.limit(0)
        )
        if changed_range := find_changed_date_range(previous_df, current_df):
            restated_dates = [
                day
                for day in silver.dates()
                if changed_range[0] <= day <= changed_range[1]
            ]
    if not restated_dates:
        return refresh_rows(
            view, silver, lambda df: enrich(df, current_df), history_version=version
        )
    return refresh_dates(
        view,
        silver,
        lambda df: enrich(df, current_df),
        restated_dates,
        history_version=version,
    )
