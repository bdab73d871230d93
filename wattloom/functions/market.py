"""Electricity market rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market constants: the price cap per MWh, the length of a dispatch interval in hours,
# and the fuels that reports group into a single renewables category.
PRICE_CAP = 17500.0
INTERVAL_HOURS = 5 / 60
RENEWABLE_FUELS = ("WIND", "SOLAR_UTILITY", "HYDRO")
RENEWABLES_LABEL = "RENEWABLES"


def to_mwh(megawatts: Column) -> Column:
    """Convert one interval's power in MW, or a sum of such values, to energy in MWh."""
    return megawatts * INTERVAL_HOURS


def sum_mwh(megawatts: Column | str) -> Column:
    """Aggregate per-interval MW values into total MWh; null if the group has no non-null values."""
    return to_mwh(F.sum(megawatts))


def is_renewable(fuel: Column) -> Column:
    """Return whether the fuel is renewable, or null for a null fuel."""
    return fuel.isin(*RENEWABLE_FUELS)


def fuel_category(fuel: Column) -> Column:
    """Map a fuel to its reporting category, grouping all renewables under one label."""
    return F.when(is_renewable(fuel), RENEWABLES_LABEL).otherwise(fuel)


def classify_price_event(price: Column, price_cap: float = PRICE_CAP) -> Column:
    """Label a price ``price_cap`` at or above the cap or ``negative`` below zero; null otherwise."""
    return F.when(price >= price_cap, "price_cap").when(price < 0, "negative")


def percent_of(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return F.try_divide(part, total) * 100
