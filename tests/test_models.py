"""Model tests covering holdout accuracy, data leakage and degenerate inputs."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    OPEN_END_TIMESTAMP,
    assert_same_rows,
    parse_datetime,
    create_df,
    collect_rows,
)
from wattloom.market_data import Extract
from wattloom.models import queries
from wattloom.models.anomalies import detect_dispatch_anomalies, score_dispatch
from wattloom.models.demand import backtest_demand_forecast
from wattloom.models.negative_prices import backtest_negative_prices
from wattloom.models.unit_profiles import DAY_PARTS, cluster_units
from wattloom.operators.regression import fit_ridge
from wattloom.schemas import HISTORY_SCHEMA
from wattloom.sources.scratch import workspace

TIME = "interval_datetime"


@pytest.fixture(params=["small_extract", "medium_extract"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_demand_forecast_beats_mean_baseline_on_holdout(spark, folder):
    forecast_pdf = queries.demand_forecast(spark, folder).toPandas()
    assert np.isfinite(forecast_pdf.forecast_demand_mw).all()
    mae = (forecast_pdf.forecast_demand_mw - forecast_pdf.actual_demand_mw).abs().mean()
    assert (
        mae
        <= 0.7
        * (forecast_pdf.baseline_demand_mw - forecast_pdf.actual_demand_mw).abs().mean()
    )


def test_demand_forecast_covers_holdout_rows_of_known_regions_without_leakage(
    spark, awkward_extract
):
    demand_df = Extract(spark, awkward_extract).demand()
    is_holdout = F.col(TIME) >= "2025-01-03"
    labeled_df = demand_df.where("total_demand_mw IS NOT NULL")
    train_means_df = (
        labeled_df.where(~is_holdout).groupBy("region_id").avg("total_demand_mw")
    )
    expected_df = (
        labeled_df.where(is_holdout)
        .select("region_id", TIME, "total_demand_mw")
        .join(train_means_df, "region_id")
    )
    forecast_df = backtest_demand_forecast(demand_df, "2025-01-03")
    assert_same_rows(forecast_df.dropna().drop("forecast_demand_mw"), expected_df)

    perturbed_df = demand_df.withColumn(
        "total_demand_mw",
        F.col("total_demand_mw") + F.when(is_holdout, 500).otherwise(0),
    )
    perturbed_forecast_df = backtest_demand_forecast(perturbed_df, "2025-01-03")
    assert_same_rows(
        perturbed_forecast_df.drop("actual_demand_mw"),
        forecast_df.drop("actual_demand_mw"),
    )


def test_negative_price_classifier_meets_auc_threshold_on_holdout(spark, folder):
    predictions_pdf = queries.negative_price_classifier(spark, folder).toPandas()
    holdout_df = (
        Extract(spark, folder)
        .demand()
        .where((F.col(TIME) >= "2025-01-02") & F.col("rrp").isNotNull())
    )
    assert len(predictions_pdf) == holdout_df.count()
    assert predictions_pdf.probability.between(0, 1).all()
    negative_count = predictions_pdf.is_negative.sum()
    non_negative_count = (~predictions_pdf.is_negative).sum()
    rank_sum = predictions_pdf.probability.rank()[predictions_pdf.is_negative].sum()
    roc_auc = (rank_sum - negative_count * (negative_count + 1) / 2) / (
        negative_count * non_negative_count
    )
    assert roc_auc >= 0.7


def test_predictions_ignore_prices_less_than_30_minutes_old(spark, awkward_extract):
    demand_df = Extract(spark, awkward_extract).demand("rrp")
    price = F.col("rrp")
    perturbed_df = demand_df.withColumn(
        "rrp", F.when(F.col(TIME) > "2025-01-02 23:45", price * -3 + 1).otherwise(price)
    )
    predictions_df, perturbed_predictions_df = (
        backtest_negative_prices(df, "2025-01-02").drop("is_negative")
        for df in (demand_df, perturbed_df)
    )
    is_unaffected = F.col(TIME) <= "2025-01-03 00:15"
    assert_same_rows(
        perturbed_predictions_df.where(is_unaffected),
        predictions_df.where(is_unaffected),
    )
    with pytest.raises(AssertionError):
        assert_same_rows(
            perturbed_predictions_df.where(~is_unaffected),
            predictions_df.where(~is_unaffected),
        )


def test_predicts_constant_low_probability_when_trained_without_negative_prices(
    spark, small_extract
):
    demand_df = (
        Extract(spark, small_extract).demand("rrp").withColumn("rrp", F.abs("rrp"))
    )
    [(probability,)] = collect_rows(
        backtest_negative_prices(demand_df, "2025-01-02")
        .select("probability")
        .distinct()
    )
    assert 0 < probability < 0.01


@pytest.mark.parametrize(
    "extract", ["small_extract", "medium_extract", "awkward_extract"]
)
def test_clusters_are_compact_and_contain_expected_profiles(spark, request, extract):
    folder = request.getfixturevalue(extract)
    clusters_pdf = (
        queries.unit_profile_clusters(spark, folder)
        .toPandas()
        .set_index("duid")
        .sort_index()
    )
    dispatch_pdf = Extract(spark, folder).dispatch().toPandas()
    peaks = dispatch_pdf.dispatch_mw.abs().groupby(dispatch_pdf.duid).max()
    means_pdf = (
        dispatch_pdf.groupby(["duid", dispatch_pdf.interval_datetime.dt.hour // 6])
        .dispatch_mw.mean()
        .unstack()
    )
    expected_pdf = (
        means_pdf.reindex(columns=range(4)).div(peaks, axis=0)[peaks > 0].fillna(0)
    )
    profiles = clusters_pdf[list(DAY_PARTS)].to_numpy()
    assert list(clusters_pdf.index) == list(expected_pdf.index)
    np.testing.assert_allclose(profiles, expected_pdf, atol=1e-12)

    assert set(clusters_pdf.cluster_id) == set(range(6))
    distances = (
        (profiles[:, None] - clusters_pdf.groupby("cluster_id").mean().to_numpy()) ** 2
    ).sum(2)
    assert (distances.argmin(1) == clusters_pdf.cluster_id).mean() >= 0.95
    assert (
        distances[np.arange(len(clusters_pdf)), clusters_pdf.cluster_id].sum()
        <= 0.6 * ((profiles - profiles.mean(0)) ** 2).sum()
    )


@pytest.mark.parametrize("shapes", [1, 3, 6, 8])
def test_cluster_count_is_capped_by_distinct_profile_count(spark, shapes):
    noon_outputs = [0.1] * 2000 + [0.1 + 1e-7 * step for step in range(shapes)]
    rows = [
        (f"U{unit}", parse_datetime(timestamp), dispatch_mw)
        for unit, noon_mw in enumerate(noon_outputs)
        for timestamp, dispatch_mw in [
            ("2025-01-01 00:00", 3.0),
            ("2025-01-01 12:00", noon_mw),
        ]
    ]
    clusters_df = cluster_units(
        create_df(
            spark, rows, "duid string, interval_datetime timestamp, dispatch_mw double"
        )
    )
    assignments = collect_rows(clusters_df.select("afternoon", "cluster_id").distinct())
    assert len(assignments) == shapes
    assert {cluster_id for _, cluster_id in assignments} == set(range(min(shapes, 6)))


def test_ridge_matches_least_squares_and_ignores_constant_features(spark):
    rng = np.random.default_rng(1)
    feature_a = rng.normal(500, 20, 300)
    feature_b = rng.normal(0, 1, 300)
    target = 3 + 0.5 * feature_a - 2 * feature_b + rng.normal(0, 0.3, 300)
    rows = [("many", a, b, 0.1, y) for a, b, y in zip(feature_a, feature_b, target)] + [
        ("one", 1.0, 2.0, 0.0, 7.0)
    ]
    train_df = create_df(
        spark, rows, "key string, a double, b double, constant double, y double"
    ).repartition(4)
    models = {
        row.key: row
        for row in fit_ridge(
            train_df, "key", ["a", "b", "constant"], "y", penalty=1e-9
        ).collect()
    }

    ols_coefficients, squared_error, *_ = np.linalg.lstsq(
        np.column_stack([np.ones(300), feature_a, feature_b]), target, rcond=None
    )
    np.testing.assert_allclose(
        [models["many"].intercept, *models["many"].weights],
        [*ols_coefficients, 0],
        atol=1e-5,
    )
    assert models["many"].rmse == pytest.approx(
        np.sqrt(squared_error[0] / 300), rel=1e-5
    )
    assert (models["one"].intercept, models["one"].weights, models["one"].rmse) == (
        7.0,
        [0.0] * 3,
        0.0,
    )


def test_flags_injected_faults_but_not_normal_price_responses(spark):
    """Inject one fault each into a wind farm that curtails at negative prices and a price-following gas unit."""
    rng = np.random.default_rng(2)
    timestamps = [
        parse_datetime("2025-01-01") + timedelta(minutes=5 * step)
        for step in range(576)
    ]
    prices = rng.choice([-30.0, 20.0, 50.0, 90.0, 17500.0], len(timestamps))
    prices[[100, 300]] = 50.0
    wind_mw = rng.uniform(40, 100, len(timestamps))
    rows = []
    for step, (timestamp, price) in enumerate(zip(timestamps, prices)):
        rows += [
            (
                "wind",
                timestamp,
                "R1",
                0.0 if price < 0 or step == 100 else wind_mw[step] - rng.uniform(0, 1),
                wind_mw[step],
            ),
            (
                "gas",
                timestamp,
                "R1",
                200.0 if step == 300 else np.clip(price, 0, 120) + rng.normal(0, 1),
                200.0,
            ),
            ("steady", timestamp, "R1", 300.1 if step == 7 else 300.0, 300.0),
            ("silent", timestamp, "R1", None, None),
        ]
    join_key_schema = "interval_datetime timestamp, region_id string"
    dispatch_df = create_df(
        spark,
        rows,
        f"duid string, {join_key_schema}, dispatch_mw double, availability_mw double",
    )
    anomalies_df = detect_dispatch_anomalies(
        dispatch_df.withColumn("fuel_type", F.upper("duid")),
        create_df(
            spark,
            [(timestamp, "R1", price) for timestamp, price in zip(timestamps, prices)],
            f"{join_key_schema}, rrp double",
        ),
        create_df(
            spark,
            [
                (
                    "wind",
                    "S",
                    "R1",
                    "WIND",
                    "O",
                    100.0,
                    parse_datetime("2024-01-01"),
                    OPEN_END_TIMESTAMP,
                )
            ]
            * 2,
            HISTORY_SCHEMA,
        ),
    )
    expected_faults = [("wind", timestamps[100], 100.0), ("gas", timestamps[300], None)]
    assert_same_rows(
        anomalies_df.select("duid", TIME, "registered_capacity_mw"), expected_faults
    )


def test_units_with_few_readings_are_scored_against_fuel_peers_regardless_of_capacity(
    spark,
):
    rng = np.random.default_rng(3)
    timestamp = parse_datetime("2025-01-01")
    capacities = rng.choice([2.0, 30.0, 500.0], 200)
    rows = [
        (f"U{n}", None, capacity * rng.uniform(0.8, 0.9), capacity)
        for n, capacity in enumerate(capacities)
    ]
    rows += [("stalled", None, 0.1, 2.0), ("without peers", "DIESEL", 0.1, 2.0)]
    join_key_columns = {
        TIME: F.lit(str(timestamp)).cast("timestamp"),
        "region_id": F.lit("R1"),
    }
    dispatch_df = create_df(
        spark,
        rows,
        "duid string, fuel_type string, dispatch_mw double, availability_mw double",
    )
    prices_df = create_df(spark, [(50.0,)], "rrp double")
    anomalies_df = detect_dispatch_anomalies(
        dispatch_df.withColumns(join_key_columns),
        prices_df.withColumns(join_key_columns),
        create_df(spark, [], HISTORY_SCHEMA),
    )
    assert collect_rows(anomalies_df.select("duid", F.col("own_weight") < 0.2)) == [
        ("stalled", True)
    ]


def test_detects_unit_trips_in_short_histories_incomplete_intervals_and_batteries(
    spark,
):
    rng = np.random.default_rng(4)
    timestamps = [
        parse_datetime("2025-01-01") + timedelta(minutes=5 * step)
        for step in range(576)
    ]
    prices = list(rng.uniform(-40, 200, len(timestamps)))
    prices[20], prices[200], prices[400] = 80.0, None, -38.0
    rows = []
    for step, (timestamp, price) in enumerate(zip(timestamps, prices)):
        dispatch_mw = 0.0 if step == 20 else rng.normal(90, 1)
        rows += [
            (f"{count} readings", timestamp, "R1", dispatch_mw, 100.0)
            for count in (47, 48)
            if step < count
        ]
        rows += [
            (
                "unpriced",
                timestamp,
                "R1",
                0.0 if step == 200 else rng.normal(90, 1),
                100.0,
            ),
            (
                "no availability",
                timestamp,
                "R1",
                dispatch_mw,
                None if step in (20, 21) else 100.0,
            ),
            (
                "battery",
                timestamp,
                "R1",
                0.0 if step == 400 else rng.normal(((price or 190) - 80) / 1.3, 5),
                100.0,
            ),
        ]
    join_key_schema = "interval_datetime timestamp, region_id string"
    dispatch_df = create_df(
        spark,
        rows,
        f"duid string, {join_key_schema}, dispatch_mw double, availability_mw double",
    )
    demand_df = create_df(
        spark,
        [(timestamp, "R1", price) for timestamp, price in zip(timestamps, prices)],
        f"{join_key_schema}, rrp double",
    )
    empty_history_df = create_df(spark, [], HISTORY_SCHEMA)
    anomalies_df = detect_dispatch_anomalies(
        dispatch_df.withColumn("fuel_type", F.upper("duid")),
        demand_df,
        empty_history_df,
    )
    trip_steps = {
        "47 readings": 20,
        "48 readings": 20,
        "unpriced": 200,
        "no availability": 20,
        "battery": 400,
    }
    assert_same_rows(
        anomalies_df.select("duid", TIME),
        [(duid, timestamps[step]) for duid, step in trip_steps.items()],
    )


def test_scores_every_interval_with_non_null_dispatch(spark, awkward_extract):
    extract = Extract(spark, awkward_extract)
    with workspace(spark, "test") as store:
        scored_df = score_dispatch(extract.dispatch(), extract.demand(), store).where(
            F.col("anomaly_score") < float("inf")
        )
        assert_same_rows(
            scored_df.select("duid", TIME),
            extract.dispatch().dropna(subset="dispatch_mw").select("duid", TIME),
        )


def test_anomaly_rate_is_low_for_normal_dispatch(spark, medium_extract):
    anomaly_count = queries.dispatch_anomaly_detection(spark, medium_extract).count()
    assert 0 < anomaly_count < 0.02 * Extract(spark, medium_extract).dispatch().count()
