"""Data quality checks for interval feed deliveries in bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wattloom.functions.market import sum_mwh
from wattloom.functions.times import INTERVAL_SECONDS, period_index
from wattloom.operators.conform import (
    has_key_and_time,
    build_measure_history,
    rejection_reason,
    parse_intervals,
    get_valid_intervals,
)
from wattloom.schemas import DISPATCH, TEXT, IntervalFeed
from wattloom.sources.tables import VersionedTable


def quarantine_table(
    spark: SparkSession, path: str, feed: IntervalFeed
) -> VersionedTable:
    """Return the quarantine table for a feed's rejected rows."""
    return VersionedTable(
        spark, path, StructType([*feed.bronze_schema, StructField("reason", TEXT)])
    )


def quarantine_rejects(
    table: VersionedTable, bronze: DataFrame, feed: IntervalFeed
) -> None:
    """Quarantine bronze rows that fail silver validation, keeping all columns and adding the rejection reason."""
    table.replace(
        bronze.withColumn("reason", rejection_reason(feed)).filter(
            F.col("reason").isNotNull()
        )
    )


def find_grain_violations(
    rows: DataFrame, grain: Sequence[str], compared: Sequence[str]
) -> DataFrame:
    """Return duplicate ``grain`` keys with their row count and number of distinct ``compared`` values.

    A ``variant_count`` of 1 means exact duplicates; a higher count means conflicting rows.
    """
    variants = rows.groupBy(*grain, *compared).agg(F.count("*").alias("copies"))
    key_counts = variants.groupBy(*grain).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("variant_count")
    )
    return key_counts.filter(F.col("row_count") > 1)


def repeated_entity_times(
    rows: DataFrame, entity: str, time: Column, compared: Sequence[str]
) -> DataFrame:
    """Run ``find_grain_violations`` at the (entity, time) grain, ignoring rows where either is null."""
    keyed = rows.select(
        F.col(entity).alias("entity_id"), time.alias("grain_time"), *compared
    )
    keyed = keyed.filter(
        F.col("entity_id").isNotNull() & F.col("grain_time").isNotNull()
    )
    return find_grain_violations(keyed, ["entity_id", "grain_time"], compared)


def missing_intervals(bronze: DataFrame, feed: IntervalFeed) -> DataFrame:
    """Find gaps between each key's first and last interval on the five-minute grid.

    Partial aggregation reduces rows to a set of at most 288 intervals per key and day before the shuffle.
    """
    aligned = get_valid_intervals(bronze, feed).filter(
        F.unix_seconds("interval_datetime") % INTERVAL_SECONDS == 0
    )
    observed_slots = F.sort_array(
        F.collect_set(period_index("interval_datetime", INTERVAL_SECONDS))
    )
    slots = F.col("slots")

    def make_pair(earlier: Column, later: Column) -> Column:
        return F.struct(earlier.alias("earlier"), later.alias("later"))

    def is_gap(pair: Column) -> Column:
        return pair["later"] - pair["earlier"] > 1

    daily_slots = aligned.groupBy(feed.key, "dispatch_date").agg(
        observed_slots.alias("slots")
    )
    adjacent_pairs = F.transform(
        slots, lambda slot, index: make_pair(slot, F.get(slots, index + 1))
    )
    intraday_gaps = daily_slots.select(
        feed.key, F.explode(F.filter(adjacent_pairs, is_gap)).alias("gap")
    )
    daily_bounds = daily_slots.select(
        feed.key, F.array_min(slots).alias("first"), F.array_max(slots).alias("last")
    )
    next_first_slot = F.lead("first").over(
        Window.partitionBy(feed.key).orderBy("first")
    )
    cross_day_gaps = daily_bounds.select(
        feed.key, make_pair(F.col("last"), next_first_slot).alias("gap")
    ).filter(is_gap(F.col("gap")))

    earlier = F.col("gap.earlier")
    later = F.col("gap.later")
    return intraday_gaps.unionByName(cross_day_gaps).select(
        feed.key,
        F.timestamp_seconds((earlier + 1) * INTERVAL_SECONDS).alias("gap_start"),
        F.timestamp_seconds((later - 1) * INTERVAL_SECONDS).alias("gap_end"),
        (later - earlier - 1).alias("missing_intervals"),
    )


def delivery_profile(bronze: DataFrame, feed: IntervalFeed) -> DataFrame:
    """Count rows, files, null measures, and new and resent keys by ingestion date and lag in days."""
    group_cols = ["ingestion_date", "lag_days"]
    lag_days = F.datediff("ingestion_date", F.col("interval_datetime").cast("date"))
    parsed = parse_intervals(bronze)
    volume = (
        parsed.withColumn("lag_days", lag_days)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("source_file_name").alias("file_count"),
            F.count_if(F.col(feed.measure).isNull()).alias("null_measure_rows"),
        )
    )
    # Each set is bounded by the number of ingestion dates, even for heavily duplicated keys.
    dates_per_key = (
        parsed.filter(has_key_and_time(feed))
        .groupBy(*feed.grain)
        .agg(F.collect_set("ingestion_date").alias("dates"))
    )
    key_counts = (
        dates_per_key.select(
            "interval_datetime",
            F.posexplode(F.sort_array("dates")).alias("earlier", "ingestion_date"),
        )
        .withColumn("lag_days", lag_days)
        .groupBy(*group_cols)
        .agg(
            F.count_if(F.col("earlier") == 0).alias("new_keys"),
            F.count_if(F.col("earlier") > 0).alias("resent_keys"),
        )
    )
    combined = volume.unionByName(key_counts, allowMissingColumns=True)
    count_cols = [name for name in combined.columns if name not in group_cols]
    return combined.groupBy(*group_cols).agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )


def summarize_dispatch_corrections(bronze_dispatch: DataFrame) -> DataFrame:
    """Summarize how much each delivery restated the energy of previously delivered intervals.

    Returns one row per ingestion date and dispatch date with resent intervals. Nulls count as zero
    energy. The net change sums signed corrections; the gross change sums their absolute values.
    """
    current_mw = F.col("dispatch_mw")
    previous_mw = F.col("before.dispatch_mw")
    delta_mw = F.coalesce(current_mw, F.lit(0.0)) - F.coalesce(previous_mw, F.lit(0.0))
    resent = build_measure_history(bronze_dispatch, DISPATCH).filter(
        F.col("before").isNotNull()
    )
    return resent.groupBy(
        F.col("known_from").alias("ingestion_date"),
        F.col("interval_datetime").cast("date").alias("dispatch_date"),
    ).agg(
        F.count("*").alias("resent_intervals"),
        F.count_if(~current_mw.eqNullSafe(previous_mw)).alias("corrected_intervals"),
        sum_mwh(delta_mw).alias("net_change_mwh"),
        sum_mwh(F.abs(delta_mw)).alias("gross_change_mwh"),
    )
