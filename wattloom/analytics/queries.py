"""Named analytics queries that run against an extract or a warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattloom.analytics import fleet, generation, market_value, prices, units
from wattloom.market_data import open_market_data
from wattloom.schemas import DEMAND, DISPATCH


def daily_price_and_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices, energy demand and peak demand by region and day."""
    return prices.daily_price_and_demand(
        open_market_data(spark, data_dir).demand("rrp", "total_demand_mw")
    )


def half_hour_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample regional prices and demand to 30-minute periods."""
    return prices.period_prices(
        open_market_data(spark, data_dir).demand("rrp", "total_demand_mw"), minutes=30
    )


def gap_filled_demand(
    spark: SparkSession, data_dir: str, max_gap_minutes: int = 60
) -> DataFrame:
    """Return regional demand at five-minute intervals, with short gaps imputed and flagged."""
    return prices.gap_filled_demand(
        open_market_data(spark, data_dir).demand("total_demand_mw"), max_gap_minutes
    )


def price_event_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive intervals with capped or negative prices."""
    return prices.price_event_episodes(open_market_data(spark, data_dir).demand("rrp"))


def rolling_week_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day sum and mean of prices for each region and interval."""
    return prices.rolling_price(open_market_data(spark, data_dir).demand("rrp"), days=7)


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price each region meets or exceeds for each percentage of time."""
    return prices.price_duration_curve(open_market_data(spark, data_dir).demand("rrp"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per region and for the whole market."""
    return prices.approx_price_quantiles(
        open_market_data(spark, data_dir).demand("rrp")
    )


def interregional_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest- and highest-priced regions in each interval."""
    return prices.interregional_price_spread(
        open_market_data(spark, data_dir).demand("rrp")
    )


def price_summary_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price summary as of each ingestion date."""
    return prices.price_summary_restatements(
        open_market_data(spark, data_dir).bronze(DEMAND)
    )


def unit_spot_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's daily revenue at the spot price."""
    data = open_market_data(spark, data_dir)
    return market_value.unit_spot_revenue(
        data.dispatch("region_id", "dispatch_mw"), data.demand("rrp")
    )


def fuel_capture_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fuel's capture price with the regional mean price."""
    data = open_market_data(spark, data_dir)
    return market_value.fuel_capture_price(data.dispatch(), data.demand("rrp"))


def price_by_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize regional prices by the renewable share of generation."""
    data = open_market_data(spark, data_dir)
    return market_value.price_by_renewable_share(data.dispatch(), data.demand("rrp"))


def regional_supply_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total unit dispatch with each region's reported generation."""
    data = open_market_data(spark, data_dir)
    return market_value.regional_supply_reconciliation(
        data.dispatch("region_id", "dispatch_mw"), data.demand()
    )


def daily_reserve_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the interval with the lowest reserve margin for each region and day."""
    data = open_market_data(spark, data_dir)
    availability = data.dispatch("region_id", "availability_mw")
    return market_value.daily_reserve_margin(
        availability, data.demand("rrp", "total_demand_mw")
    )


def pivotal_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often regional demand exceeded the capacity available without each owner."""
    data = open_market_data(spark, data_dir)
    availability = data.dispatch("region_id", "availability_mw")
    return market_value.pivotal_owners(
        availability, data.demand("rrp", "total_demand_mw"), data.history()
    )


def renewable_curtailment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the wind and solar energy that was available but not dispatched."""
    data = open_market_data(spark, data_dir)
    return market_value.renewable_curtailment(data.dispatch(), data.demand("rrp"))


def owner_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's share of regional generation and each region's market concentration."""
    data = open_market_data(spark, data_dir)
    return generation.owner_market_share(
        data.dispatch("region_id", "dispatch_mw"), data.history()
    )


def top_stations_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations by energy in each region."""
    data = open_market_data(spark, data_dir)
    return generation.top_stations_per_region(
        data.dispatch("region_id", "dispatch_mw"), data.history()
    )


def monthly_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly energy and unit counts by region and fuel category, with subtotals."""
    return generation.monthly_energy_rollup(
        open_market_data(spark, data_dir).dispatch()
    )


def time_of_day_fuel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-of-day generation profile for each region and fuel."""
    return generation.time_of_day_fuel_profile(
        open_market_data(spark, data_dir).dispatch()
    )


def approx_loading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of unit loading by fuel."""
    data = open_market_data(spark, data_dir)
    return generation.approx_loading_quantiles(
        data.dispatch("dispatch_mw"), data.history()
    )


def approx_active_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of generating units per region and day, with totals."""
    return generation.approx_active_units(
        open_market_data(spark, data_dir).bronze(DISPATCH)
    )


def unit_ramp_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ramp rates and start and stop counts for each unit."""
    return units.unit_ramp_rates(
        open_market_data(spark, data_dir).dispatch("dispatch_mw")
    )


def unit_unavailability_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive intervals in which a unit had no available capacity."""
    return units.unit_unavailability_spells(
        open_market_data(spark, data_dir).dispatch("availability_mw")
    )


def dispatch_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a unit's dispatch exceeded its availability or registered capacity."""
    data = open_market_data(spark, data_dir)
    return units.dispatch_limit_breaches(
        data.dispatch("dispatch_mw", "availability_mw"), data.history()
    )


def idle_generators(
    spark: SparkSession, data_dir: str, report_time: str = "2025-01-05 00:00:00"
) -> DataFrame:
    """Find registered units with no generation in the seven days before the report time."""
    data = open_market_data(spark, data_dir)
    return units.idle_generators(
        data.dispatch("dispatch_mw"), data.history(), report_time
    )


def fleet_capacity_by_month(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2024, 1, 1),
    last_month: date = date(2025, 1, 1),
) -> DataFrame:
    """Summarize registered fleet capacity by region and fuel at the start of each month."""
    return fleet.fleet_capacity_by_month(
        open_market_data(spark, data_dir).history(), first_month, last_month
    )


def station_lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units into sites that are stable across station renames and transfers."""
    return fleet.station_lineage_groups(open_market_data(spark, data_dir).history())
