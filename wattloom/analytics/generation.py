"""Generation by owner, station and fuel. ``dispatch`` is the silver table and ``history`` the generator history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.market import fuel_category, percent_of, sum_mwh
from wattloom.functions.rounding import round_half_up
from wattloom.functions.times import period_start
from wattloom.operators.conform import get_valid_intervals
from wattloom.operators.overlaps import counted_versions
from wattloom.operators.quantiles import weighted_percentiles
from wattloom.plans.enriched import enrich, enrich_preaggregated
from wattloom.schemas import DISPATCH


def _aggregate_units_and_energy(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Return the distinct unit count and ``energy_mwh`` per group, aggregating by unit first to reduce skew."""
    per_unit = totals.groupBy(*group_cols, "duid").agg(
        F.sum("sum_dispatch_mw").alias("dispatch_mw")
    )
    return per_unit.groupBy(*group_cols).agg(
        F.count("*").alias("unit_count"), sum_mwh("dispatch_mw").alias("energy_mwh")
    )


def owner_market_share(dispatch: DataFrame, history: DataFrame) -> DataFrame:
    """Return each owner's share of regional generation and the market concentration, using point-in-time ownership.

    ``region_hhi`` is the Herfindahl-Hirschman index: the sum of the known owners' squared shares.
    """
    generation = enrich_preaggregated(
        dispatch.filter(F.col("dispatch_mw") > 0), history, "owner"
    )
    owner_totals = _aggregate_units_and_energy(generation, "region_id", "owner")
    energy = F.col("energy_mwh")
    sum_of_squares = F.sum(
        F.when(F.col("owner").isNotNull(), energy * energy).otherwise(0.0)
    )
    region_totals = owner_totals.groupBy(F.col("region_id").alias("region")).agg(
        F.sum(energy).alias("region_mwh"),
        (F.try_divide(sum_of_squares, F.sum(energy) ** 2) * 100**2).alias("region_hhi"),
    )
    return owner_totals.join(
        region_totals, F.col("region_id").eqNullSafe(F.col("region"))
    ).select(
        "region_id",
        "owner",
        "unit_count",
        energy.alias("generation_mwh"),
        percent_of(energy, "region_mwh").alias("share_pct"),
        "region_hhi",
    )


def top_stations_per_region(
    dispatch: DataFrame, history: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` stations by dispatched energy in each region.

    Spark applies the rank limit within each task before the window shuffle, so no single task
    has to process all of a region's stations.
    """
    valid_dispatch = dispatch.filter(
        F.col("region_id").isNotNull() & F.col("dispatch_mw").isNotNull()
    )
    enriched = enrich_preaggregated(
        valid_dispatch,
        history.filter(F.col("station_name").isNotNull()),
        "station_name",
        how="inner",
    )
    stations = _aggregate_units_and_energy(enriched, "region_id", "station_name")
    stations = stations.withColumn(
        "total_dispatch_mwh", round_half_up(F.col("energy_mwh"))
    )
    rank = F.row_number().over(
        Window.partitionBy("region_id").orderBy(
            F.desc("total_dispatch_mwh"), "station_name"
        )
    )
    ranked = stations.select(
        "region_id",
        rank.alias("station_rank"),
        "station_name",
        "unit_count",
        "total_dispatch_mwh",
    )
    return ranked.filter(F.col("station_rank") <= top_n)


def monthly_energy_rollup(dispatch: DataFrame) -> DataFrame:
    """Roll up energy and unit counts by month, region and fuel category; ``grain`` gives the aggregation level."""
    rollup_cols = ["month_start", "region_id", "fuel_type_category"]
    with_dimensions = dispatch.withColumns(
        {
            "month_start": F.trunc("dispatch_date", "month"),
            "fuel_type_category": fuel_category(F.col("fuel_type")),
        }
    )
    # A rollup duplicates each input row per level, so pre-aggregate intervals to one row per unit and group.
    per_unit = with_dimensions.groupBy(*rollup_cols, "duid").agg(
        F.count("*").alias("rows"), F.sum("dispatch_mw").alias("power")
    )
    grain = F.lit(["category", "region", "month", "total"])[
        F.bit_count(F.grouping_id())
    ]
    totals = per_unit.rollup(*rollup_cols).agg(
        grain.alias("grain"),
        F.sum("rows").alias("interval_count"),
        F.count_distinct("duid").alias("unit_count"),
        sum_mwh("power").alias("dispatch_mwh"),
    )
    return totals.select(
        "grain", *rollup_cols, "interval_count", "unit_count", "dispatch_mwh"
    )


def hourly_generation(dispatch: DataFrame, *group_cols: str) -> DataFrame:
    """Return the interval count and energy per hour, region, fuel category and any extra ``group_cols``."""
    hour = period_start("interval_datetime", 3600).alias("hour_start")
    category = fuel_category(F.col("fuel_type")).alias("fuel_type_category")
    return dispatch.groupBy(*group_cols, hour, "region_id", category).agg(
        F.count("*").alias("interval_count"),
        sum_mwh("dispatch_mw").alias("dispatch_mwh"),
    )


def time_of_day_fuel_profile(dispatch: DataFrame) -> DataFrame:
    """Return the mean, minimum and maximum total output per region, fuel type and hour of day."""
    valid_dispatch = dispatch.filter(F.col("dispatch_mw").isNotNull())
    fuel_output = valid_dispatch.groupBy(
        "region_id", "fuel_type", "interval_datetime"
    ).agg(F.sum("dispatch_mw").alias("output"))
    return fuel_output.groupBy(
        "region_id", "fuel_type", F.hour("interval_datetime").alias("hour_of_day")
    ).agg(
        F.count("*").alias("interval_count"),
        F.avg("output").alias("avg_output_mw"),
        F.min("output").alias("min_output_mw"),
        F.max("output").alias("max_output_mw"),
    )


def approx_loading_quantiles(
    dispatch: DataFrame,
    history: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90),
) -> DataFrame:
    """Estimate percentiles of output divided by registered capacity per registered fuel, within 1% rank error."""
    dispatch_mw = F.col("dispatch_mw")
    capacity_mw = F.col("registered_capacity_mw")
    attributes = ["fuel_type", "registered_capacity_mw"]
    versions = counted_versions(history.filter(capacity_mw > 0), attributes)
    enriched = enrich(
        dispatch.filter(dispatch_mw.isNotNull()),
        versions,
        *attributes,
        "versions",
        how="inner",
    )
    loadings = enriched.withColumn("loading", dispatch_mw / capacity_mw)
    quantiles = weighted_percentiles(
        loadings, "fuel_type", "loading", "versions", percentiles, rank_error=0.01
    )
    quantiles = quantiles.withColumnsRenamed(
        {"total": "pair_count", "estimate": "approx_loading"}
    )
    return quantiles.select("fuel_type", "pct", "pair_count", "approx_loading")


def approx_active_units(
    bronze_dispatch: DataFrame, relative_error: float = 0.015
) -> DataFrame:
    """Estimate the number of distinct generating units per region and day; a null region or day marks a total.

    Reads bronze to avoid silver's deduplication shuffle, since duplicates do not affect a distinct count.
    """
    generation = bronze_dispatch.filter(
        F.col("region_id").isNotNull() & (F.col("dispatch_mw") > 0)
    )
    # Each HyperLogLog sketch takes several kilobytes, so pre-aggregate by unit and day before allocating any.
    unit_days = (
        get_valid_intervals(generation, DISPATCH)
        .groupBy("region_id", "dispatch_date", "duid")
        .count()
    )
    return unit_days.cube("region_id", "dispatch_date").agg(
        F.sum("count").alias("row_count"),
        F.approx_count_distinct("duid", relative_error).alias("approx_units"),
    )
