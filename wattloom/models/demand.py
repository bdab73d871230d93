"""Regional price-demand regression and demand forecasting. Inputs are silver demand rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.market import PRICE_CAP
from wattloom.functions.times import second_of_day

_SLOT_SECONDS = 15 * 60


def price_demand_regression(
    demand: DataFrame, price_cap: float = PRICE_CAP
) -> DataFrame:
    """Fit an OLS regression of price on demand per region, excluding capped prices as they no longer track demand."""
    price = F.col("rrp")
    load = F.col("total_demand_mw")
    # Comparing min and max detects a constant column exactly; its variance may be nonzero due to rounding.
    load_varies = F.min(load) < F.max(load)
    price_varies = F.min(price) < F.max(price)
    return (
        demand.filter(load.isNotNull() & (price < price_cap))
        .groupBy("region_id")
        .agg(
            F.count("*").alias("sample_count"),
            F.when(load_varies, F.regr_slope(price, load)).alias("slope"),
            F.when(load_varies, F.regr_intercept(price, load)).alias("intercept"),
            F.when(load_varies & price_varies, F.regr_r2(price, load)).alias(
                "r_squared"
            ),
        )
    )


def _slot() -> Column:
    return F.floor(second_of_day("interval_datetime") / _SLOT_SECONDS)


def _is_weekend() -> Column:
    return F.weekday("interval_datetime") >= 5


def fit_demand_patterns(train_df: DataFrame) -> DataFrame:
    """Compute each region's mean demand, mean per 15-minute slot of the day, and weekday and weekend offsets."""
    slot_totals = (
        train_df.filter(F.col("total_demand_mw").isNotNull())
        .groupBy("region_id", _slot().alias("slot"), _is_weekend().alias("weekend"))
        .agg(F.sum("total_demand_mw").alias("load"), F.count("*").alias("readings"))
    )
    # A region has at most 192 rows here, so the window and the aggregation can share one shuffle by region.
    slot_window = Window.partitionBy("region_id", "slot")
    slot_mean = F.sum("load").over(slot_window) / F.sum("readings").over(slot_window)
    slot_totals = slot_totals.repartition("region_id").withColumn("usual", slot_mean)

    def compute_offset(day_filter: Column) -> Column:
        residual_sum = F.sum(
            F.when(day_filter, F.col("load") - F.col("usual") * F.col("readings"))
        )
        return F.coalesce(
            residual_sum / F.sum(F.when(day_filter, F.col("readings"))), F.lit(0.0)
        )

    return slot_totals.groupBy("region_id").agg(
        (F.sum("load") / F.sum("readings")).alias("baseline_demand_mw"),
        F.map_from_entries(F.collect_set(F.struct("slot", "usual"))).alias(
            "usual_by_slot"
        ),
        compute_offset(~F.col("weekend")).alias("weekday_shift"),
        compute_offset(F.col("weekend")).alias("weekend_shift"),
    )


def forecast_demand(intervals: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add the baseline and forecast for each row's region and timestamp, dropping regions without a pattern."""
    slot_mean = F.coalesce(
        F.try_element_at("usual_by_slot", _slot()), "baseline_demand_mw"
    )
    offset = F.when(_is_weekend(), F.col("weekend_shift")).otherwise(
        F.col("weekday_shift")
    )
    forecast = (slot_mean + offset).alias("forecast_demand_mw")
    return intervals.join(patterns, "region_id").select(
        *intervals.columns, "baseline_demand_mw", forecast
    )


def backtest_demand_forecast(demand: DataFrame, holdout_start: str) -> DataFrame:
    """Train on rows before ``holdout_start`` and return forecast and actual demand for the holdout period."""
    is_holdout = F.col("interval_datetime") >= F.lit(holdout_start).cast("timestamp")
    actual = F.col("total_demand_mw").alias("actual_demand_mw")
    valid_df = demand.filter(F.col("total_demand_mw").isNotNull())
    holdout_df = valid_df.filter(is_holdout).select(
        "region_id", "interval_datetime", actual
    )
    return forecast_demand(holdout_df, fit_demand_patterns(demand.filter(~is_holdout)))
