"""Named queries for the streaming jobs. Each streams all available bronze data into a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.market_data import open_market_data
from wattloom.schemas import DEMAND, DISPATCH
from wattloom.sources.scratch import scratch_folder
from wattloom.streaming.first_arrivals import FirstArrivals
from wattloom.streaming.late_rows import LateRowRouter
from wattloom.streaming.price_alerts import PriceCapIncidents, PriceEventAlerts
from wattloom.streaming.upserts import (
    LiveEnriched,
    LiveHourlyGeneration,
    LivePriceSummary,
    LiveSilver,
)


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dispatch stream, keeping the first record received for each unit and interval."""
    job = FirstArrivals(spark, scratch_folder(spark, "first-arrivals"), DISPATCH)
    return job.catch_up(open_market_data(spark, data_dir).bronze_stream(DISPATCH))


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the demand stream into the silver demand table."""
    job = LiveSilver(spark, scratch_folder(spark, "live-silver"), DEMAND)
    return job.catch_up(open_market_data(spark, data_dir).bronze_stream(DEMAND))


def stream_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the enriched dispatch table from the dispatch stream."""
    market_data = open_market_data(spark, data_dir)
    job = LiveEnriched(
        spark, scratch_folder(spark, "live-enriched"), market_data.history()
    )
    return job.catch_up(market_data.bronze_stream(DISPATCH))


def stream_region_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build the regional price summary from the demand stream."""
    job = LivePriceSummary(spark, scratch_folder(spark, "live-prices"))
    return job.catch_up(open_market_data(spark, data_dir).bronze_stream(DEMAND))


def stream_hourly_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dispatch stream into hourly energy by region and fuel category."""
    job = LiveHourlyGeneration(spark, scratch_folder(spark, "live-hourly"))
    return job.catch_up(open_market_data(spark, data_dir).bronze_stream(DISPATCH))


def stream_price_event_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the dispatch and demand streams to alert on units generating at capped or negative prices."""
    market_data = open_market_data(spark, data_dir)
    job = PriceEventAlerts(spark, scratch_folder(spark, "price-alerts"))
    return job.catch_up(
        market_data.bronze_stream(DISPATCH), market_data.bronze_stream(DEMAND)
    )


def stream_price_cap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed price-cap readings into incidents per region."""
    job = PriceCapIncidents(spark, scratch_folder(spark, "cap-incidents"))
    return job.catch_up(open_market_data(spark, data_dir).bronze_stream(DEMAND))


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the on-time, late and invalid dispatch rows in each delivery."""
    job = LateRowRouter(spark, scratch_folder(spark, "late-rows"), DISPATCH)
    return job.catch_up(open_market_data(spark, data_dir).bronze_stream(DISPATCH))
