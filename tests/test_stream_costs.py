"""Tests for the memory usage, shuffle volume and write volume of the streaming jobs."""

import pytest

from tests.costs import generate_dispatch_rows, measured
from tests.support import assert_same_rows, parse_datetime, day, create_df
from wattloom.plans.bronze import adopt_rows
from wattloom.schemas import DEMAND, DISPATCH
from wattloom.streaming.late_rows import LateRowRouter
from wattloom.streaming.price_alerts import PriceEventAlerts


def to_streaming_df(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.readStream.schema(df.schema).parquet(str(path))


def test_routed_rows_are_written_without_buffering_in_memory(spark, tmp_path):
    stream_df = to_streaming_df(
        generate_dispatch_rows(spark, 4000), tmp_path / "bronze"
    )
    router = LateRowRouter(spark, tmp_path / "job", DISPATCH)
    with measured(spark) as metrics:
        router.catch_up(stream_df)
    assert metrics.written_rows == router.on_time.read().count() == 4000
    assert metrics.writer_memory == 0


def test_dispatch_rows_without_price_event_are_not_shuffled(spark, tmp_path):
    dispatch_df = generate_dispatch_rows(spark, 4000, days=1)
    price_event = (
        "2025-01-01 12:00:00",
        "R7",
        -5.0,
        1.0,
        1.0,
        day("2025-01-02"),
        "a.csv",
        parse_datetime("2025-01-02"),
    )
    prices_df = create_df(spark, [price_event], DEMAND.bronze_schema)
    streams = to_streaming_df(dispatch_df, tmp_path / "dispatch"), to_streaming_df(
        prices_df, tmp_path / "demand"
    )
    with measured(spark) as metrics:
        alerts_df = PriceEventAlerts(spark, tmp_path / "job").catch_up(*streams)
    assert_same_rows(
        alerts_df.select("duid"), dispatch_df.filter("region_id = 'R7'").select("duid")
    )
    assert metrics.shuffled_rows < 400
