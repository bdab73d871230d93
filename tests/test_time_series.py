"""Tests that compare operators that partition a series by day or value band with plain Python implementations."""

import math
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df
from wattloom.functions.times import DAY_SECONDS, period_index
from wattloom.operators.quantiles import exceedance_curve
from wattloom.operators.running import RunningAggregate, with_running_aggregates
from wattloom.operators.runs import find_runs
from wattloom.operators.touched import by_periods
from wattloom.operators.trailing import aggregate_trailing_days, with_lookback


@pytest.fixture(scope="module")
def series():
    """Return ordered (time, value) pairs per key, with long constant runs, gaps, nulls and pre-1970 timestamps."""
    rng, points_by_key = Random(5), {}
    for key, change_prob in [("steady", 0.01), ("jumpy", 0.5)]:
        time, value, points_by_key[key] = datetime(1969, 12, 20), 1.0, []
        for _ in range(700):
            time += timedelta(
                minutes=(
                    rng.choice([1, 61, 3000]) if rng.random() < change_prob / 5 else 60
                )
            )
            value = (
                rng.choice([-2.5, -1.0, 0.0, 1.0, 1.25, 7.0, None])
                if rng.random() < change_prob
                else value
            )
            points_by_key[key].append((time, value))
    return points_by_key


@pytest.fixture(scope="module")
def rows(spark, series):
    records = [
        (key, time, value) for key, points in series.items() for time, value in points
    ]
    return create_df(
        spark, records, "key string, interval_datetime timestamp, value double"
    ).repartition(3)


def get_non_null_values(points):
    return [value for _, value in points if value is not None]


def test_runs_span_multiple_day_boundaries(rows, series):
    expected = []
    for key, points in series.items():
        runs, prev_time, prev_state = [], None, None
        for time, value in points:
            state = None if value is None else value > 0
            if (
                state is not None
                and state == prev_state
                and time - prev_time <= timedelta(hours=1)
            ):
                runs[-1].append((time, value))
            elif state is not None:
                runs.append([(time, value)])
            prev_time, prev_state = time, state
        expected += [
            (
                key,
                run[0][1] > 0,
                run[0][0],
                run[-1][0],
                len(run),
                sum(get_non_null_values(run)),
            )
            for run in runs
        ]
    assert max(run[4] for run in expected) > 3 * 24
    assert_same_rows(
        find_runs(rows, "key", F.col("value") > 0, 3600, total=(F.sum, "value")),
        expected,
    )


def test_find_runs_rejects_max_gap_of_one_day(rows):
    with pytest.raises(ValueError, match="shorter than a day"):
        find_runs(rows, "key", F.lit(True), DAY_SECONDS)


@pytest.mark.parametrize("days", [1, 2, 7])
def test_trailing_window_excludes_lower_bound(rows, series, days):
    expected = []
    for key, points in series.items():
        for time, _ in points:
            values = get_non_null_values(
                point
                for point in points
                if time - timedelta(days=days) < point[0] <= time
            )
            expected.append(
                (key, time, sum(values) if values else None, min(values, default=None))
            )
    value = F.col("value")
    assert_same_rows(
        aggregate_trailing_days(
            rows, "key", days, total=(F.sum, value), lowest=(F.min, value)
        ),
        expected,
    )


def test_lookback_includes_rows_from_previous_day(rows, series):
    expected = [
        (
            key,
            time,
            value,
            sum(
                timedelta(hours=1) <= time - other <= timedelta(hours=3)
                for other, _ in points
            ),
        )
        for key, points in series.items()
        for time, value in points
    ]
    result = with_lookback(
        rows,
        "key",
        10800,
        lambda window: {"seen": F.count("*").over(window.rangeBetween(-10800, -3600))},
    )
    assert_same_rows(result, expected)


def test_running_aggregates_cover_all_preceding_or_following_rows(rows, series):
    expected = [
        (
            key,
            time,
            value,
            float(sum(get_non_null_values(points[:index]))),
            max(get_non_null_values(points[index + 1 :]), default=None),
        )
        for key, points in series.items()
        for index, (time, value) in enumerate(points)
    ]
    aggregates = {
        "so_far": RunningAggregate("sum", "value", "before"),
        "to_come": RunningAggregate("max", "value", "after"),
    }
    day_index = period_index("interval_datetime", DAY_SECONDS)
    assert_same_rows(
        with_running_aggregates(
            rows, "key", ["interval_datetime"], day_index, **aggregates
        ),
        expected,
    )


@pytest.mark.parametrize("band_width", [0.1, 3.0, 1000.0])
def test_exceedance_curve_is_independent_of_band_width(rows, series, band_width):
    expected = []
    for key, points in series.items():
        ranked = sorted(get_non_null_values(points), reverse=True)
        expected += [
            (key, pct, ranked[math.ceil(pct * len(ranked) / 100) - 1], len(ranked))
            for pct in range(1, 101)
        ]
    assert_same_rows(exceedance_curve(rows, "key", "value", band_width), expected)


@pytest.mark.parametrize("date_count", [2, 10_000])
def test_incoming_rows_affect_only_existing_rows_in_same_five_minute_period(
    spark, date_count
):
    def create_timestamps_df(*timestamps):
        return create_df(
            spark,
            [(datetime.fromisoformat(ts),) for ts in timestamps],
            "interval_datetime timestamp",
        )

    in_period = ["1969-12-31 23:55", "2025-01-01 00:05", "2025-01-01 00:09:59"]
    out_of_period = ["1970-01-01", "2025-01-01 00:10"]
    incoming = create_timestamps_df(
        "1969-12-31 23:59:59", "2025-01-01 00:05:17", "2025-01-01 00:05:17"
    )
    affected, unaffected = by_periods(incoming, date_count)(
        create_timestamps_df(*in_period, *out_of_period)
    )
    assert_same_rows(affected, create_timestamps_df(*in_period))
    assert_same_rows(unaffected, create_timestamps_df(*out_of_period))
