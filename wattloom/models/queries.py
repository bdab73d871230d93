"""Named queries that run the models on an extract or a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.market_data import open_market_data
from wattloom.models import anomalies, demand, negative_prices, unit_profiles


def price_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on demand for each region, using prices below the cap."""
    return demand.price_demand_regression(
        open_market_data(spark, data_dir).demand("rrp", "total_demand_mw")
    )


def demand_forecast(
    spark: SparkSession, data_dir: str, holdout_start: str = "2025-01-03 00:00:00"
) -> DataFrame:
    """Return forecast and actual regional demand for the holdout period."""
    return demand.backtest_demand_forecast(
        open_market_data(spark, data_dir).demand("total_demand_mw"), holdout_start
    )


def negative_price_classifier(
    spark: SparkSession, data_dir: str, holdout_start: str = "2025-01-02 00:00:00"
) -> DataFrame:
    """Predict the probability of a negative price 30 minutes ahead for the holdout period."""
    return negative_prices.backtest_negative_prices(
        open_market_data(spark, data_dir).demand("rrp"), holdout_start
    )


def unit_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units into six clusters by daily output profile."""
    return unit_profiles.cluster_units(
        open_market_data(spark, data_dir).dispatch("dispatch_mw")
    )


def dispatch_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a unit deviates from its expected output."""
    data = open_market_data(spark, data_dir)
    return anomalies.detect_dispatch_anomalies(
        data.dispatch(), data.demand("rrp"), data.history()
    )
