"""Base class and helpers for streaming jobs.

Corrections can arrive up to a year late, and late rows must never be dropped. A watermark therefore
cannot bound Spark's state store, so these jobs keep their state in date-partitioned tables and read
only the partitions affected by each micro-batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wattloom.schemas import IntervalFeed
from wattloom.session import bounded_tasks, use_utc


def start_query(
    writer: DataStreamWriter, checkpoint: str, every: str | None
) -> StreamingQuery:
    """Start a query with a trigger interval such as ``5 minutes``, or ``availableNow`` if ``every`` is ``None``."""
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint in one folder.

    It takes one bronze stream for each of its ``feeds``, in the same order.
    """

    def __init__(self, spark: SparkSession, folder: str, *feeds: IntervalFeed):
        use_utc(spark)
        self.spark = spark
        self.folder = str(folder)
        self.feeds = feeds

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the stateless, row-level transformations, which Spark can push down to the bronze scans."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, because Spark may replay the last batch after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the bronze streams, resuming from the last checkpoint."""
        writer = self.prepare(*streams).writeStream.foreachBatch(self.apply)
        # A streaming query keeps the session settings it was started with.
        with bounded_tasks(self.spark):
            return start_query(writer, f"{self.folder}/checkpoint", every)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()
