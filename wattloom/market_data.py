"""Data sources for the named queries: a folder of exported tables, or a warehouse."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from wattloom.operators.conform import clean_intervals
from wattloom.plans.warehouse import Warehouse
from wattloom.schemas import (
    DEMAND,
    DISPATCH,
    HISTORY_NAME,
    HISTORY_SCHEMA,
    TEXT,
    TIMESTAMP,
    Feed,
    IntervalFeed,
    schema_of,
)
from wattloom.session import use_utc
from wattloom.sources.files import Folder

LINES_SCHEMA = schema_of(
    file_path=TEXT, line_no=LongType(), line_text=TEXT, landed_at=TIMESTAMP
)

# A backlog is streamed in micro-batches of this size, so that a restart reprocesses only the in-flight batch.
BATCH_BYTES = 2**40

# Start and end dates, both inclusive.
DateRange = tuple[date, date]


def open_market_data(spark: SparkSession, folder: str) -> MarketData:
    """Open a folder as a warehouse if it has a silver layer, otherwise as an extract."""
    source_cls = (
        WarehouseMarketData if Folder(spark, f"{folder}/silver").exists() else Extract
    )
    return source_cls(spark, folder)


class MarketData(ABC):
    """Read-only access to the raw and cleaned feeds and to the generator history."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @abstractmethod
    def bronze(self, feed: Feed) -> DataFrame:
        """Return the feed's raw records with lineage columns."""

    @abstractmethod
    def _stream_source(self, feed: IntervalFeed) -> str:
        """Return the folder or glob pattern from which to stream the feed's bronze files."""

    @abstractmethod
    def lines(self, feed: Feed) -> DataFrame:
        """Return the feed's landed files, one row per line."""

    @abstractmethod
    def history(self) -> DataFrame:
        """Return all versions of the generator register."""

    @abstractmethod
    def silver(
        self,
        feed: IntervalFeed,
        value_cols: Sequence[str] = (),
        date_range: DateRange | None = None,
    ) -> DataFrame:
        """Return one row per key and timestamp, optionally restricted to ``value_cols`` and ``date_range``."""

    def bronze_stream(
        self, feed: IntervalFeed, batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Stream the feed's bronze records with the declared schema, in micro-batches of ``batch_bytes``."""
        reader = self.spark.readStream.schema(feed.bronze_schema).option(
            "maxBytesPerTrigger", batch_bytes
        )
        return reader.parquet(self._stream_source(feed))

    def demand(self, *value_cols: str) -> DataFrame:
        """Return cleaned regional demand."""
        return self.silver(DEMAND, value_cols)

    def dispatch(self, *value_cols: str) -> DataFrame:
        """Return cleaned unit dispatch."""
        return self.silver(DISPATCH, value_cols)


class Extract(MarketData):
    """Exported tables, each a file or folder ``<table name>.parquet``. Silver is computed on the fly."""

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def bronze(self, feed: Feed) -> DataFrame:
        return self._read(feed.bronze_name, feed.bronze_schema)

    def _stream_source(self, feed: IntervalFeed) -> str:
        name = f"{feed.bronze_name}.parquet"
        # A file stream source requires a folder or a glob, so wrap a single file name in a glob pattern.
        is_file = Folder(self.spark, self.folder).has_file(name)
        return f"{self.folder}/{{{name}}}" if is_file else f"{self.folder}/{name}"

    def lines(self, feed: Feed) -> DataFrame:
        return self._read(feed.lines_name, LINES_SCHEMA)

    def history(self) -> DataFrame:
        return self._read(HISTORY_NAME, HISTORY_SCHEMA)

    def silver(
        self,
        feed: IntervalFeed,
        value_cols: Sequence[str] = (),
        date_range: DateRange | None = None,
    ) -> DataFrame:
        df = self.bronze(feed)
        if date_range is not None:
            # Valid timestamps sort lexicographically, so the date filter can be pushed down to the scan.
            raw_ts = F.col("interval_datetime")
            df = df.filter(
                (raw_ts >= str(date_range[0]))
                & (raw_ts < str(date_range[1] + timedelta(days=1)))
            )
        return clean_intervals(df, feed, value_cols)


class WarehouseMarketData(MarketData):
    """Warehouse tables. Silver is materialized, so queries do not have to deduplicate again."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._warehouse = Warehouse(spark, folder)

    def bronze(self, feed: Feed) -> DataFrame:
        return self._warehouse.tables()[f"bronze.{feed.bronze_name}"].read()

    def _stream_source(self, feed: IntervalFeed) -> str:
        return self._warehouse.bronze[feed].path

    def lines(self, feed: Feed) -> DataFrame:
        raise ValueError(
            "a warehouse does not keep the lines of landed files; audit the landing zone instead"
        )

    def history(self) -> DataFrame:
        return self._warehouse.history.read()

    def silver(
        self,
        feed: IntervalFeed,
        value_cols: Sequence[str] = (),
        date_range: DateRange | None = None,
    ) -> DataFrame:
        df = self._warehouse.silver[feed].read()
        if date_range is not None:
            df = df.filter(F.col("dispatch_date").between(*date_range))
        return (
            df.select("interval_datetime", "dispatch_date", feed.key, *value_cols)
            if value_cols
            else df
        )
