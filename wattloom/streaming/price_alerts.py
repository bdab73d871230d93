"""Alerts on capped and negative prices. Alerts are not retracted if the price is later corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.analytics.market_value import REGION_INTERVAL_KEYS
from wattloom.functions.market import PRICE_CAP, classify_price_event
from wattloom.operators.conform import get_valid_intervals
from wattloom.operators.runs import find_daily_runs, merge_daily_runs
from wattloom.operators.touched import split_by_bloom_filter, by_periods
from wattloom.plans.refresh import derived_table, refresh_dates
from wattloom.schemas import DATE, DEMAND, DISPATCH, NUMBER, TEXT, TIMESTAMP, schema_of
from wattloom.sources.tables import (
    MicroBatchTable,
    DatePartitionedTable,
    distinct_dates,
)
from wattloom.streaming.job import StreamJob

_COMMON_FIELDS = {
    "region_id": TEXT,
    "interval_datetime": TIMESTAMP,
    "dispatch_date": DATE,
}
_PRICE_SCHEMA = schema_of(**_COMMON_FIELDS, rrp=NUMBER)
_DISPATCH_SCHEMA = schema_of(**_COMMON_FIELDS, duid=TEXT, dispatch_mw=NUMBER)
_READING_SCHEMA = schema_of(**_COMMON_FIELDS, duid=TEXT, dispatch_mw=NUMBER, rrp=NUMBER)
_ALERT_SCHEMA = schema_of(
    **_COMMON_FIELDS, duid=TEXT, dispatch_mw=NUMBER, rrp=NUMBER, event_type=TEXT
)


class PriceEventAlerts(StreamJob):
    """Emit alerts for units that generate while their region's price is capped or negative.

    Either stream may lag the other by any amount. Readings from both are stored by date, and each
    dispatch/price pair is emitted exactly once, in the micro-batch where its later side first arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, price_cap: float = PRICE_CAP):
        super().__init__(spark, folder, DISPATCH, DEMAND)
        self._price_cap = price_cap
        self.readings = MicroBatchTable(
            spark, f"{folder}/readings", _READING_SCHEMA, "dispatch_date"
        )
        self.alerts = MicroBatchTable(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, "dispatch_date"
        )

    def prepare(
        self, bronze_dispatch: DataFrame, bronze_demand: DataFrame
    ) -> DataFrame:
        generating = bronze_dispatch.filter(
            F.col("region_id").isNotNull() & (F.col("dispatch_mw") > 0)
        )
        price_events = bronze_demand.filter(
            (F.col("rrp") >= self._price_cap) | (F.col("rrp") < 0)
        )
        dispatch = get_valid_intervals(generating, DISPATCH).select(
            *_DISPATCH_SCHEMA.names
        )
        prices = get_valid_intervals(price_events, DEMAND).select(*_PRICE_SCHEMA.names)
        return dispatch.unionByName(prices, allowMissingColumns=True)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        dates = distinct_dates(batch, "dispatch_date")
        self.readings.append(batch, dates, batch_id)
        stored = self.readings.read(dates)
        affected = by_periods(stored.filter(F.col("batch_id") == batch_id), len(dates))(
            stored
        ).touched
        # Price events are rare, so a Bloom filter drops most dispatch rows before the groupBy shuffle.
        split_by_events = split_by_bloom_filter(
            affected.filter(F.col("rrp").isNotNull()).select(*REGION_INTERVAL_KEYS)
        )
        dispatch = split_by_events(
            affected.filter(F.col("duid").isNotNull())
        ).touched.groupBy(*_DISPATCH_SCHEMA.names)
        prices = affected.filter(F.col("rrp").isNotNull()).groupBy(
            *REGION_INTERVAL_KEYS, "rrp"
        )
        alerts = (
            dispatch.agg(F.min("batch_id").alias("output_since"))
            .join(
                prices.agg(F.min("batch_id").alias("price_since")), REGION_INTERVAL_KEYS
            )
            .filter(F.greatest("output_since", "price_since") == batch_id)
            .withColumn(
                "event_type", classify_price_event(F.col("rrp"), self._price_cap)
            )
        )
        self.alerts.append(alerts, dates, batch_id)

    def read(self) -> DataFrame:
        return self.alerts.read_all().drop("dispatch_date")


class PriceCapIncidents(StreamJob):
    """Sessionize each region's capped intervals into incidents, allowing gaps of up to ``gap_minutes``.

    The job maintains runs of capped intervals per day, and ``read`` merges them across midnight.
    A late reading can therefore merge two incidents while recomputing only one date partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        price_cap: float = PRICE_CAP,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, folder, DEMAND)
        self._price_cap = price_cap
        self._gap_seconds = gap_minutes * 60
        self._measures = {"max_rrp": (F.max, "rrp")}
        self.hits = DatePartitionedTable(
            spark, f"{folder}/hits", _PRICE_SCHEMA, "dispatch_date"
        )
        self.pieces = derived_table(self.hits, f"{folder}/pieces", self._pieces_of)

    def _pieces_of(self, capped_intervals: DataFrame) -> DataFrame:
        daily_runs = find_daily_runs(
            capped_intervals,
            "region_id",
            F.lit(True),
            self._gap_seconds,
            **self._measures,
        )
        return daily_runs.withColumn(
            "dispatch_date", F.col("first_interval").cast("date")
        )

    def prepare(self, bronze_demand: DataFrame) -> DataFrame:
        capped = bronze_demand.filter(F.col("rrp") >= self._price_cap)
        return get_valid_intervals(capped, DEMAND).select(*_PRICE_SCHEMA.names)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.hits.rewrite(
            distinct_dates(batch, "dispatch_date"),
            lambda stored: stored.unionByName(batch)
            .groupBy(*_COMMON_FIELDS)
            .agg(F.max("rrp").alias("rrp")),
        )
        refresh_dates(self.pieces, self.hits, self._pieces_of)

    def read(self) -> DataFrame:
        incidents = merge_daily_runs(
            self.pieces.read(), "region_id", self._gap_seconds, **self._measures
        )
        return incidents.withColumnRenamed("interval_count", "hit_count").drop("state")
