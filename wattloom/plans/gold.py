"""Gold reports: regional prices, generation mix and top generators.

Each report is computed in two stages: ``*_totals`` produces mergeable partial aggregates, and a
second function combines them into the final report. The warehouse stores the partial aggregates
per day, so a daily refresh reads only the changed days instead of the full history.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.market import (
    PRICE_CAP,
    fuel_category,
    percent_of,
    to_mwh,
    sum_mwh,
)
from wattloom.functions.rounding import round_half_up, round_float_noise
from wattloom.functions.times import in_date_range
from wattloom.schemas import DEMAND, DISPATCH, ENRICHED_NAME

# A unit whose attributes change is reported once per set of attributes, each with its own capacity.
UNIT_GROUP_COLUMNS = (
    "duid",
    "region_id",
    "station_name",
    "owner",
    "fuel_type",
    "registered_capacity_mw",
)

# Maps each ``price_totals`` column to the function that merges its partial aggregates.
PRICE_AGGREGATES = {
    "intervals": F.sum,
    "prices": F.sum,
    "price_sum": F.sum,
    "lowest": F.min,
    "highest": F.max,
    "at_cap": F.sum,
    "negative": F.sum,
}


def price_totals(
    demand: DataFrame, *by: str, price_cap: float = PRICE_CAP
) -> DataFrame:
    """Compute price counts, sum, min and max per region and ``by`` columns."""
    price = F.col("rrp")
    return demand.groupBy(*by, "region_id").agg(
        F.count("*").alias("intervals"),
        F.count(price).alias("prices"),
        F.sum(price).alias("price_sum"),
        F.min(price).alias("lowest"),
        F.max(price).alias("highest"),
        F.count_if(price >= price_cap).alias("at_cap"),
        F.count_if(price < 0).alias("negative"),
    )


def price_statistics(totals: DataFrame, *by: str) -> DataFrame:
    """Merge price totals into summary statistics and an interval count per region and ``by`` columns."""
    aggregates = {name: agg_func(name) for name, agg_func in PRICE_AGGREGATES.items()}
    return totals.groupBy(*by, "region_id").agg(
        aggregates["intervals"].alias("interval_count"),
        F.try_divide(aggregates["price_sum"], aggregates["prices"]).alias("avg_rrp"),
        aggregates["lowest"].alias("min_rrp"),
        aggregates["highest"].alias("max_rrp"),
        aggregates["at_cap"].alias("count_intervals_at_price_cap"),
        aggregates["negative"].alias("count_intervals_negative_price"),
    )


def price_summary(totals: DataFrame) -> DataFrame:
    """Return each region's mean, min and max price, with counts of intervals at the cap or below zero."""
    stats_df = price_statistics(totals).drop("interval_count")
    return stats_df.withColumn("avg_rrp", round_half_up(F.col("avg_rrp"))).orderBy(
        "region_id"
    )


def fuel_totals(dispatch: DataFrame, *by: str) -> DataFrame:
    """Count rows and sum dispatched power per region, fuel category and ``by`` columns."""
    category = fuel_category(F.col("fuel_type")).alias("fuel_type_category")
    return dispatch.groupBy(*by, "region_id", category).agg(
        F.count("*").alias("row_count"), F.sum("dispatch_mw").alias("total_dispatch_mw")
    )


def fuel_shares(totals: DataFrame) -> DataFrame:
    """Compute each fuel category's dispatch, the regional total and the category's percentage share.

    Battery charging reduces both the category and regional totals.
    """
    category_mw = F.sum("total_dispatch_mw")
    region_mw = F.sum(category_mw).over(Window.partitionBy("region_id"))
    aggregated_df = totals.groupBy("region_id", "fuel_type_category").agg(
        category_mw.alias("total_dispatch_mw"),
        region_mw.alias("region_total_dispatch_mw"),
    )
    region_total = F.col("region_total_dispatch_mw")
    share = round_half_up(
        percent_of(
            "total_dispatch_mw",
            F.when(round_float_noise(region_total) != 0, region_total),
        )
    )
    return aggregated_df.withColumn("percentage_of_total_regional_dispatch", share)


def registered_fuel_shares(units_df: DataFrame) -> DataFrame:
    """Compute ``fuel_shares`` from per-unit totals, using the registered rather than the reported fuel type."""
    category = fuel_category(F.col("fuel_type")).alias("fuel_type_category")
    return fuel_shares(
        units_df.select(
            "region_id", category, F.col("sum_dispatch_mw").alias("total_dispatch_mw")
        )
    )


def generation_mix(totals: DataFrame) -> DataFrame:
    """Return each fuel category's share of its region's dispatch, largest first."""
    shares_df = fuel_shares(totals).drop(
        "total_dispatch_mw", "region_total_dispatch_mw"
    )
    return shares_df.orderBy(
        "region_id",
        F.desc("percentage_of_total_regional_dispatch"),
        "fuel_type_category",
    )


def unit_totals(enriched: DataFrame, *by: str) -> DataFrame:
    """Count non-null interval timestamps and sum dispatched power per unit, attribute set and ``by`` columns."""
    return enriched.groupBy(*by, *UNIT_GROUP_COLUMNS).agg(
        F.count("interval_datetime").alias("intervals"),
        F.sum("dispatch_mw").alias("sum_dispatch_mw"),
    )


def capacity_factors(totals: DataFrame) -> DataFrame:
    """Compute each unit's dispatched energy and capacity factor over the intervals it reported.

    The factor uses the rounded energy so that readers can reproduce it from the report.
    """
    interval_count = F.sum("intervals")
    units_df = totals.groupBy(
        "duid",
        "station_name",
        "owner",
        "fuel_type",
        "region_id",
        "registered_capacity_mw",
    ).agg(
        interval_count.alias("interval_count"),
        round_half_up(sum_mwh("sum_dispatch_mw")).alias("total_dispatch_mwh"),
        to_mwh(F.col("registered_capacity_mw") * interval_count).alias(
            "max_possible_mwh"
        ),
    )
    max_possible_mwh = F.when(F.col("max_possible_mwh") > 0, F.col("max_possible_mwh"))
    return units_df.withColumn(
        "capacity_factor_pct",
        round_half_up(percent_of("total_dispatch_mwh", max_possible_mwh)),
    )


def top_units_by_energy(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``capacity_factors`` rows by energy, breaking ties by unit for deterministic results."""
    return (
        capacity_factors(totals)
        .orderBy(F.desc("total_dispatch_mwh"), *UNIT_GROUP_COLUMNS)
        .limit(count)
    )


def top_generators(totals: DataFrame, count: int = 10) -> DataFrame:
    """Return the top units by dispatched energy, with the report's output columns."""
    top_df = top_units_by_energy(totals, count).withColumnsRenamed(
        {"station_name": "station", "region_id": "region"}
    )
    return top_df.select(
        "station",
        "owner",
        "fuel_type",
        "region",
        "total_dispatch_mwh",
        "capacity_factor_pct",
    )


@dataclass(frozen=True)
class Report:
    """Report definition: name, source silver table, and partial and final aggregation functions."""

    name: str
    source: str
    totals: Callable[..., DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    @property
    def view_name(self) -> str:
        """The name of the report's SQL view."""
        return f"{self.name}_v"

    def daily_totals(self, df: DataFrame) -> DataFrame:
        """Compute the report's partial aggregates per dispatch date."""
        return self.totals(df, "dispatch_date")

    def of(
        self, df: DataFrame, date_from: date | None = None, date_to: date | None = None
    ) -> DataFrame:
        """Compute the report from source rows, optionally filtered to an inclusive date range."""
        return self.finish(
            self.totals(
                df.filter(in_date_range(F.col("dispatch_date"), date_from, date_to))
            )
        )

    def publish(self, totals: DataFrame) -> DataFrame:
        """Build the report from ``totals``, register it as a temporary view and return that view."""
        self.finish(totals).createOrReplaceTempView(self.view_name)
        return totals.sparkSession.table(self.view_name)


PRICE_SUMMARY = Report(
    "region_price_summary", DEMAND.silver_name, price_totals, price_summary
)
GENERATION_MIX = Report(
    "generation_mix_by_fuel_type", DISPATCH.silver_name, fuel_totals, generation_mix
)
TOP_GENERATORS = Report(
    "top_10_generators_by_dispatch_volume", ENRICHED_NAME, unit_totals, top_generators
)
REPORTS = (PRICE_SUMMARY, GENERATION_MIX, TOP_GENERATORS)
