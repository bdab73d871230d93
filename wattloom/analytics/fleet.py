"""Analytics on the registered fleet, derived only from the generator history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.components import connected_components
from wattloom.operators.dedupe import keep_greatest


def fleet_capacity_by_month(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the unit count and capacity per region and fuel type at the start of each month.

    If a unit has overlapping versions, the one with the latest ``effective_from`` is used.
    """
    months = F.sequence(
        F.trunc(F.lit(first_month), "month"),
        F.lit(last_month),
        F.expr("INTERVAL 1 MONTH"),
    )
    effective_months = F.filter(
        months,
        lambda day: (F.col("effective_from") <= day) & (day < F.col("effective_to")),
    )
    versions = history.filter(F.col("duid").isNotNull()).withColumn(
        "month_start", F.explode(effective_months)
    )
    units = keep_greatest(
        versions,
        ["duid", "month_start"],
        ["effective_from", "registered_capacity_mw", "region_id", "fuel_type"],
    )
    return units.groupBy("month_start", "region_id", "fuel_type").agg(
        F.count("*").alias("unit_count"),
        F.sum("registered_capacity_mw").alias("capacity_mw"),
    )


def station_lineage_groups(history: DataFrame) -> DataFrame:
    """Group units into sites: connected components over shared station names, identified by their minimum ``duid``.

    Each station's units are linked to its minimum ``duid``, which needs one edge per unit instead of
    one per pair. The station name is counted once, on that hub unit, towards ``site_name_count``.
    """
    unit_stations = history.filter(F.col("duid").isNotNull()).select(
        "duid", "station_name"
    )
    hubs = (
        unit_stations.filter(F.col("station_name").isNotNull())
        .groupBy("station_name")
        .agg(F.min("duid").alias("hub"))
    )
    components = connected_components(
        unit_stations.join(hubs, "station_name"), "duid", "hub"
    )

    name_counts = hubs.select(F.col("hub").alias("duid"), F.lit(1).alias("names"))
    units = unit_stations.select("duid", F.lit(0).alias("names")).unionByName(
        name_counts
    )
    units = units.groupBy("duid").agg(F.sum("names").alias("names"))
    unit_sites = units.join(components, F.col("duid") == F.col("node"), "left")
    unit_sites = unit_sites.withColumn("site_id", F.coalesce("component", "duid"))
    site_counts = unit_sites.groupBy("site_id").agg(
        F.count("*").alias("site_unit_count"), F.sum("names").alias("site_name_count")
    )
    return unit_sites.join(site_counts, "site_id").select(
        "duid", "site_id", "site_unit_count", "site_name_count"
    )
