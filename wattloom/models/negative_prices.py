"""Predicts whether a region's price will be negative, 30 minutes ahead."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from wattloom.functions.times import INTERVAL_SECONDS, daily_fourier_terms, period_start
from wattloom.operators.trailing import with_lookback
from wattloom.sources.scratch import materialize

LEAD_SECONDS = 30 * 60
_LOOKBACK_SECONDS = 90 * 60
_BASE_COLUMNS = ["region_id", "interval_datetime", "is_negative"]


@dataclass(frozen=True)
class NegativePriceModel:
    """A logistic regression on the columns of ``price_features``."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def price_features(demand: DataFrame) -> DataFrame:
    """Build the label, time-of-day features and 30-minute lagged price features for each silver row with a price.

    Rows are bucketed into five-minute slots, each holding at most 300 distinct seconds. The sliding
    window frame then spans 12 slots, regardless of how frequently a region reports.
    """
    price = F.col("rrp")
    slot = period_start("interval_datetime", INTERVAL_SECONDS).alias("slot")
    slots = demand.filter(price.isNotNull()).groupBy("region_id", slot)
    slots = slots.agg(
        F.collect_list(
            F.struct("interval_datetime", (price < 0).alias("is_negative"))
        ).alias("rows"),
        # asinh preserves the sign, is near-linear for small prices and compresses extreme spikes.
        F.avg(F.asinh(price / 20)).alias("level"),
        F.avg((price < 0).cast("double")).alias("negative"),
    )

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        # Use only slots that have ended by prediction time, to avoid leakage.
        lag_window = window.rangeBetween(
            -_LOOKBACK_SECONDS, -LEAD_SECONDS - INTERVAL_SECONDS
        )
        agg_exprs = {
            "has_recent_prices": F.max(F.lit(1.0)),
            "latest_level": F.last("level"),
            "mean_level": F.avg("level"),
            "negative_share": F.avg("negative"),
        }
        return {
            name: F.coalesce(expr.over(lag_window), F.lit(0.0))
            for name, expr in agg_exprs.items()
        }

    lagged_df = with_lookback(
        slots.withColumnRenamed("slot", "interval_datetime"),
        "region_id",
        _LOOKBACK_SECONDS,
        build_lag_features,
    )
    exploded_df = (
        lagged_df.drop("interval_datetime", "level", "negative")
        .select("*", F.inline("rows"))
        .drop("rows")
    )
    return exploded_df.withColumns(
        daily_fourier_terms("interval_datetime", harmonics=2)
    )


def fit_negative_price_model(train_df: DataFrame) -> NegativePriceModel:
    """Fit on the output of ``price_features``. With fewer than two classes, predict the smoothed base rate."""
    row_count, negative_count = train_df.agg(
        F.count("*"), F.count_if("is_negative")
    ).first()
    if negative_count in (0, row_count):
        return NegativePriceModel(
            math.log((negative_count + 1) / (row_count - negative_count + 1)), {}
        )
    feature_cols = [name for name in train_df.columns if name not in _BASE_COLUMNS]
    examples = train_df.select(
        F.col("is_negative").cast("double").alias("label"),
        array_to_vector(F.array(*feature_cols)).alias("features"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(examples)
    return NegativePriceModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )


def backtest_negative_prices(demand: DataFrame, holdout_start: str) -> DataFrame:
    """Train on rows before ``holdout_start`` and return the probability and label for the holdout period."""
    is_holdout = F.col("interval_datetime") >= F.lit(holdout_start).cast("timestamp")
    features = materialize(price_features(demand), "price-features")
    model = fit_negative_price_model(features.filter(~is_holdout))
    return features.filter(is_holdout).select(
        *_BASE_COLUMNS, model.probability().alias("probability")
    )
