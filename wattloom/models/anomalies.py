"""Detects intervals in which a unit deviates from its expected response to price, availability and time of day."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.analytics.market_value import REGION_INTERVAL_KEYS
from wattloom.analytics.units import with_registered_capacity
from wattloom.functions.times import DAY_SECONDS, daily_fourier_terms, second_of_day
from wattloom.operators.regression import fit_ridge, predict
from wattloom.session import bounded_tasks, shared_setting
from wattloom.sources.scratch import Materializer, materialize, workspace

# The unit model and the fuel-type model get equal weight when the unit has this many readings.
PRIOR_READINGS = 8

# Price bands, per MWh, for the piecewise-linear price response, since units bid in steps.
_PRICE_BANDS = ((-40, 0), (0, 40), (40, 120), (120, 200), (200, 400))
_HARMONICS = 3
# Lower bound on a model's RMSE, as a fraction of the unit's size.
_MIN_RMSE = 1e-3
# Nested feature sets, stored in the ``view`` column; each includes the ones before it.
_TIME_ALONE, _WITH_AVAILABILITY, _WITH_PRICE = range(3)

_READING_COLUMNS = (
    "duid",
    "interval_datetime",
    "region_id",
    "dispatch_mw",
    "availability_mw",
    "rrp",
)

# The JVM does not JIT-compile longer methods, so it is faster for Spark to split the generated scoring code.
_HUGE_METHOD_LIMIT_SETTING = ("spark.sql.codegen.hugeMethodLimit", "8000")


def _build_features() -> dict[str, Column]:
    """Build features that model output as a fraction of availability, which varies with price and time."""
    price = F.when(F.col("view") >= _WITH_PRICE, F.col("rrp")).otherwise(0.0)
    availability = F.when(
        F.col("view") >= _WITH_AVAILABILITY, F.col("availability_mw") / F.col("size_mw")
    ).otherwise(1.0)
    terms = {
        "base": F.lit(1.0),
        "negative_price": (price < 0).cast("double"),
        **{
            f"price_to_{high}": F.least(F.greatest(price, F.lit(low)), F.lit(high))
            - low
            for low, high in _PRICE_BANDS
        },
        **daily_fourier_terms("interval_datetime", _HARMONICS),
    }
    return {name: availability * term for name, term in terms.items()}


def _load_factor() -> Column:
    return F.col("dispatch_mw") / F.col("size_mw")


def _fit_models(readings: DataFrame, group_col: str) -> DataFrame:
    """Fit one ``model`` per group and feature set.

    Each reading is sent to Python once, and the features of ``_build_features`` are computed there.
    """
    feature_names = list(_build_features())

    def expand_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        group_keys, max_feature_set = batch["model"].flatten()
        rrp, raw_availability, seconds = (
            column.fill_null(0).to_numpy() for column in batch.columns[2:]
        )
        angle = seconds * (math.tau / DAY_SECONDS)
        fourier_terms = [
            fn(angle * harmonic)
            for harmonic in range(1, _HARMONICS + 1)
            for fn in (np.sin, np.cos)
        ]
        for feature_set in (_TIME_ALONE, _WITH_AVAILABILITY, _WITH_PRICE):
            price = rrp if feature_set >= _WITH_PRICE else 0.0
            availability = (
                raw_availability
                if feature_set >= _WITH_AVAILABILITY
                else np.ones(len(batch))
            )
            terms = [
                1.0,
                price < 0,
                *(np.clip(price, low, high) - low for low, high in _PRICE_BANDS),
                *fourier_terms,
            ]
            model_key = pa.StructArray.from_arrays(
                [group_keys, np.full(len(batch), feature_set, np.int32)],
                [group_col, "view"],
            )
            columns = [
                model_key,
                batch["loading"],
                *(availability * term for term in terms),
            ]
            yield pa.record_batch(columns, ["model", "loading", *feature_names]).filter(
                max_feature_set.to_numpy() >= feature_set
            )

    train_df = readings.select(
        F.struct(group_col, "view").alias("model"),
        _load_factor().alias("loading"),
        "rrp",
        (F.col("availability_mw") / F.col("size_mw")).alias("available"),
        second_of_day("interval_datetime").alias("second"),
    )
    return fit_ridge(
        train_df, "model", feature_names, "loading", expand=expand_features
    )


def _prepare_readings(
    dispatch: DataFrame, demand: DataFrame, store: Materializer
) -> DataFrame:
    """Return non-null readings with their unit's ``size_mw`` and the largest available feature set as ``view``."""
    valid_df = dispatch.filter(F.col("dispatch_mw").isNotNull())
    priced_df = valid_df.join(
        demand.select(*REGION_INTERVAL_KEYS, "rrp"), REGION_INTERVAL_KEYS, "left"
    )
    priced_df = store(priced_df.select(*_READING_COLUMNS, "fuel_type"), bulky=True)
    peak_exprs = [
        F.nullif(F.max(F.abs(name)), F.lit(0.0))
        for name in ("availability_mw", "dispatch_mw")
    ]
    unit_sizes = store(
        priced_df.groupBy("duid").agg(
            F.coalesce(*peak_exprs, F.lit(1.0)).alias("size_mw")
        )
    )
    feature_set = (
        F.when(F.col("availability_mw").isNull(), _TIME_ALONE)
        .when(F.col("rrp").isNull(), _WITH_AVAILABILITY)
        .otherwise(_WITH_PRICE)
    )
    # The sort-merge join co-locates each unit's readings, so fitting its model needs few partial aggregates.
    readings = store(priced_df.join(unit_sizes.hint("merge"), "duid"), bulky=True)
    return readings.withColumn("view", feature_set)


def _with_predictions(
    df: DataFrame,
    readings: DataFrame,
    group_col: str,
    output_col: str,
    store: Materializer,
) -> DataFrame:
    """Add a struct with the group model's ``expected`` load factor, ``readings`` count and residual ``variance``.

    Every reading also trains the smaller feature sets, so a rare interval without a price still has a reliable
    model. A row's own residual is excluded from the variance, otherwise a large outlier would mask itself.
    """
    features = _build_features()
    models = store(_fit_models(readings, group_col), bulky=True)
    join_condition = F.col(group_col).eqNullSafe(F.col("model")[group_col]) & (
        F.col("view") == F.col("model.view")
    )
    # The features would triple the width of a shuffled row, so they are derived after the join.
    joined_df = df.join(models, join_condition).withColumns(features)
    # The single-element explode stops Catalyst from inlining the prediction into every downstream filter.
    joined_df = joined_df.withColumn(
        "expected", F.explode(F.array(predict(list(features))))
    )
    count = F.col("sample_count")
    sse_excluding_row = (
        count * F.col("rmse") ** 2 - (_load_factor() - F.col("expected")) ** 2
    )
    prediction = F.struct(
        "expected",
        count.alias("readings"),
        (sse_excluding_row / F.greatest(count - 1, F.lit(1))).alias("variance"),
    )
    return joined_df.select(*df.columns, prediction.alias(output_col))


def score_dispatch(
    dispatch: DataFrame, demand: DataFrame, store: Materializer
) -> DataFrame:
    """Return every silver interval with non-null output, with its ``expected_mw`` and ``anomaly_score``.

    The prediction and residual variance are weighted averages of the unit and fuel-type models. ``own_weight``
    grows smoothly with the unit's reading count. The score is the absolute residual in standard deviations.
    An interval with no price or availability is scored by models that do not use the missing features.
    """
    readings = _prepare_readings(dispatch, demand, store)
    scored_df = _with_predictions(readings, readings, "duid", "own", store)
    scored_df = _with_predictions(scored_df, readings, "fuel_type", "peers", store)
    weight = F.col("own.readings") / (F.col("own.readings") + PRIOR_READINGS)

    def blend(field: str) -> Column:
        return weight * F.col("own")[field] + (1 - weight) * F.col("peers")[field]

    residual_std = F.sqrt(F.greatest(blend("variance"), F.lit(_MIN_RMSE**2)))
    return scored_df.select(
        *_READING_COLUMNS,
        (blend("expected") * F.col("size_mw")).alias("expected_mw"),
        (F.abs(_load_factor() - blend("expected")) / residual_std).alias(
            "anomaly_score"
        ),
        weight.alias("own_weight"),
        "size_mw",
    )


def detect_dispatch_anomalies(
    dispatch: DataFrame,
    demand: DataFrame,
    history: DataFrame,
    *,
    min_score: float = 4.0,
    min_share_of_capacity: float = 0.05,
) -> DataFrame:
    """Return the intervals from ``score_dispatch`` that score at least ``min_score``.

    A very stable unit has a tiny residual variance, so the deviation must also reach ``min_share_of_capacity``
    of its registered capacity, or of its peak availability if it is not registered.
    """
    spark = dispatch.sparkSession
    with bounded_tasks(spark), shared_setting(
        spark, *_HUGE_METHOD_LIMIT_SETTING
    ), workspace(spark, "anomalies") as store:
        candidates = score_dispatch(dispatch, demand, store).filter(
            F.col("anomaly_score") >= min_score
        )
        enriched_df = with_registered_capacity(
            materialize(candidates, "anomalies"), history
        )
    deviation_mw = F.abs(F.col("dispatch_mw") - F.col("expected_mw"))
    is_large_deviation = deviation_mw >= min_share_of_capacity * F.coalesce(
        "registered_capacity_mw", "size_mw"
    )
    return enriched_df.filter(is_large_deviation).drop("size_mw")
