"""Analytics that join silver dispatch to silver prices and demand on region and interval.

Unless the result is per unit, dispatch is pre-aggregated by region and interval before the join, so
regions with many units do not skew the join keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.market import (
    PRICE_CAP,
    is_renewable,
    percent_of,
    to_mwh,
    sum_mwh,
)
from wattloom.functions.rounding import round_half_up, round_float_noise
from wattloom.operators.overlaps import greatest_versions
from wattloom.plans.enriched import enrich
from wattloom.sources.scratch import materialize

REGION_INTERVAL_KEYS = ["interval_datetime", "region_id"]

# Fuels whose unused availability is curtailed and cannot be stored for later.
WEATHER_DEPENDENT_FUELS = ("WIND", "SOLAR_UTILITY")

# When versions overlap, the one that sorts highest by these columns determines the unit's owner.
_OWNERSHIP_COLUMNS = (
    "effective_from",
    "registered_capacity_mw",
    "region_id",
    "fuel_type",
    "station_name",
    "owner",
)


def unit_spot_revenue(dispatch: DataFrame, demand: DataFrame) -> DataFrame:
    """Return each unit's daily energy and spot revenue; charging or a negative price can make revenue negative."""
    with_prices = dispatch.join(
        demand.select(*REGION_INTERVAL_KEYS, "rrp"), REGION_INTERVAL_KEYS, "left"
    )
    return with_prices.groupBy("duid", "dispatch_date").agg(
        F.count("*").alias("interval_count"),
        F.count_if(F.col("rrp").isNull()).alias("unpriced_count"),
        sum_mwh("dispatch_mw").alias("dispatch_mwh"),
        to_mwh(F.sum(F.col("dispatch_mw") * F.col("rrp"))).alias("revenue"),
    )


def fuel_capture_price(dispatch: DataFrame, demand: DataFrame) -> DataFrame:
    """Return the output-weighted price per region and fuel type, and its ratio to the region's unweighted mean."""
    prices = demand.filter(F.col("rrp").isNotNull()).select(
        *REGION_INTERVAL_KEYS, "rrp"
    )
    generation = dispatch.filter(F.col("dispatch_mw") > 0)
    fuel_output = generation.groupBy(*REGION_INTERVAL_KEYS, "fuel_type").agg(
        F.sum("dispatch_mw").alias("output_mw")
    )
    capture_prices = fuel_output.join(prices, REGION_INTERVAL_KEYS).groupBy(
        "region_id", "fuel_type"
    )
    capture_prices = capture_prices.agg(
        sum_mwh("output_mw").alias("generation_mwh"),
        (F.sum(F.col("output_mw") * F.col("rrp")) / F.sum("output_mw")).alias(
            "capture_price"
        ),
    )
    avg_price = F.col("region_avg_rrp")
    joined = capture_prices.join(
        prices.groupBy("region_id").agg(F.avg("rrp").alias("region_avg_rrp")),
        "region_id",
    )
    return joined.withColumn(
        "capture_ratio", F.when(avg_price > 0, F.col("capture_price") / avg_price)
    )


def price_by_renewable_share(
    dispatch: DataFrame, demand: DataFrame, price_cap: float = PRICE_CAP
) -> DataFrame:
    """Summarize each region's prices by renewable share of generation, in bands of ten percentage points."""
    dispatch_mw = F.col("dispatch_mw")
    price = F.col("rrp")
    renewable_mw = F.when(is_renewable(F.col("fuel_type")), dispatch_mw).otherwise(0.0)
    renewable_pct = round_float_noise(
        percent_of(F.sum(renewable_mw), F.sum(dispatch_mw))
    )
    share_band = F.least(F.floor(renewable_pct / 10) * 10, F.lit(90)).cast("int")
    interval_bands = (
        dispatch.filter(dispatch_mw > 0)
        .groupBy(*REGION_INTERVAL_KEYS)
        .agg(share_band.alias("share_band"))
    )
    return (
        interval_bands.join(demand.filter(price.isNotNull()), REGION_INTERVAL_KEYS)
        .groupBy("region_id", "share_band")
        .agg(
            F.count("*").alias("interval_count"),
            F.avg(price).alias("avg_rrp"),
            F.count_if(price < 0).alias("negative_count"),
            F.count_if(price >= price_cap).alias("cap_count"),
        )
    )


def regional_supply_reconciliation(
    dispatch: DataFrame, demand: DataFrame, tolerance_mw: float = 1.0
) -> DataFrame:
    """Reconcile total unit dispatch with the reported scheduled generation, per region and day."""
    units_mw = F.col("units_mw")
    scheduled_mw = F.col("scheduled_generation_mw")
    valid_dispatch = dispatch.filter(
        F.col("region_id").isNotNull() & F.col("dispatch_mw").isNotNull()
    )
    dispatch_totals = valid_dispatch.groupBy(*REGION_INTERVAL_KEYS).agg(
        F.sum("dispatch_mw").alias("units_mw")
    )
    reported_totals = demand.filter(scheduled_mw.isNotNull()).select(
        *REGION_INTERVAL_KEYS, scheduled_mw
    )
    in_both_sources = units_mw.isNotNull() & scheduled_mw.isNotNull()
    return (
        dispatch_totals.join(reported_totals, REGION_INTERVAL_KEYS, "full")
        .groupBy(
            "region_id", F.col("interval_datetime").cast("date").alias("dispatch_date")
        )
        .agg(
            F.count_if(in_both_sources).alias("compared_intervals"),
            F.count_if(scheduled_mw.isNull()).alias("units_only_intervals"),
            F.count_if(units_mw.isNull()).alias("region_only_intervals"),
            F.count_if(
                round_float_noise(F.abs(units_mw - scheduled_mw)) > tolerance_mw
            ).alias("mismatch_intervals"),
            sum_mwh(F.when(in_both_sources, units_mw)).alias("unit_mwh"),
            sum_mwh(F.when(in_both_sources, scheduled_mw)).alias("scheduled_mwh"),
        )
    )


def daily_reserve_margin(dispatch: DataFrame, demand: DataFrame) -> DataFrame:
    """Return the lowest-reserve interval per region and day, and how often demand exceeded available capacity."""
    offers = dispatch.filter(F.col("availability_mw").isNotNull())
    availability = offers.groupBy(*REGION_INTERVAL_KEYS).agg(
        F.sum("availability_mw").alias("available_mw")
    )
    margins = availability.join(
        demand.filter(F.col("total_demand_mw").isNotNull()), REGION_INTERVAL_KEYS
    )
    margins = margins.withColumn(
        "reserve_mw", round_half_up(F.col("available_mw") - F.col("total_demand_mw"), 5)
    )
    interval_metrics = F.struct(
        F.col("interval_datetime").alias("tightest_interval"),
        "available_mw",
        "total_demand_mw",
        "reserve_mw",
        "rrp",
    )
    daily_margins = margins.groupBy("region_id", "dispatch_date").agg(
        F.min_by(interval_metrics, F.struct("reserve_mw", "interval_datetime")).alias(
            "tightest"
        ),
        F.count_if(F.col("reserve_mw") < 0).alias("shortfall_intervals"),
    )
    return daily_margins.select(
        "region_id", "dispatch_date", "tightest.*", "shortfall_intervals"
    )


def pivotal_owners(
    dispatch: DataFrame,
    demand: DataFrame,
    history: DataFrame,
    price_cap: float = PRICE_CAP,
) -> DataFrame:
    """Count the intervals in which each owner was needed to meet regional demand, and how many hit the price cap.

    An owner's residual supply index is the capacity offered by all others divided by demand. Below 1, it is pivotal.
    """
    offers = enrich(
        dispatch.filter(F.col("availability_mw") > 0),
        greatest_versions(history, _OWNERSHIP_COLUMNS),
        "owner",
    )
    owner_offers = offers.groupBy(*REGION_INTERVAL_KEYS, "owner").agg(
        F.sum("availability_mw").alias("own_mw")
    )
    owner_offers = materialize(owner_offers, "offers")
    region_totals = owner_offers.groupBy(*REGION_INTERVAL_KEYS).agg(
        F.sum("own_mw").alias("offered_mw")
    )
    demand_mw = F.col("total_demand_mw")
    residual_mw = round_half_up(F.col("offered_mw") - F.col("own_mw"), 5)
    region_totals = region_totals.join(
        demand.filter(demand_mw > 0), REGION_INTERVAL_KEYS
    )
    return (
        owner_offers.filter(F.col("owner").isNotNull())
        .join(region_totals, REGION_INTERVAL_KEYS)
        .groupBy("region_id", "owner")
        .agg(
            F.count("*").alias("offered_intervals"),
            F.count_if(residual_mw < demand_mw).alias("pivotal_intervals"),
            F.count_if((residual_mw < demand_mw) & (F.col("rrp") >= price_cap)).alias(
                "pivotal_cap_intervals"
            ),
            F.min(residual_mw / demand_mw).alias("min_residual_supply_index"),
        )
    )


def renewable_curtailment(dispatch: DataFrame, demand: DataFrame) -> DataFrame:
    """Return curtailed wind and solar energy per region and day, including the amount at negative prices."""
    offered_mw = F.col("availability_mw")
    dispatch_mw = F.col("dispatch_mw")
    curtailment = (
        dispatch.filter(
            F.col("fuel_type").isin(*WEATHER_DEPENDENT_FUELS)
            & (offered_mw > 0)
            & dispatch_mw.isNotNull()
        )
        .groupBy(*REGION_INTERVAL_KEYS, "fuel_type", "dispatch_date")
        .agg(
            F.sum(offered_mw).alias("offered_mw"),
            F.sum(F.greatest(offered_mw - dispatch_mw, F.lit(0.0))).alias("unused_mw"),
        )
    )
    negative_prices = demand.filter(F.col("rrp") < 0).select(
        *REGION_INTERVAL_KEYS, "rrp"
    )
    curtailed_at_negative_price = F.when(
        F.col("rrp") < 0, F.col("unused_mw")
    ).otherwise(0.0)
    return (
        curtailment.join(negative_prices, REGION_INTERVAL_KEYS, "left")
        .groupBy("region_id", "fuel_type", "dispatch_date")
        .agg(
            sum_mwh("offered_mw").alias("available_mwh"),
            sum_mwh("unused_mw").alias("curtailed_mwh"),
            sum_mwh(curtailed_at_negative_price).alias(
                "curtailed_at_negative_price_mwh"
            ),
        )
        .withColumn("curtailed_pct", percent_of("curtailed_mwh", "available_mwh"))
    )
