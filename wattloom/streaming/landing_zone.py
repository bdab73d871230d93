"""Orchestration of streaming jobs fed directly from a landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattloom.schemas import INTERVAL_FEEDS
from wattloom.sources.inbox import Inbox
from wattloom.streaming.ingest import StreamingIngest
from wattloom.streaming.job import StreamJob


def stream_landing_zone(
    spark: SparkSession,
    landing_root: str,
    bronze_folder: str,
    jobs: Sequence[StreamJob],
    every: str | None = None,
) -> list[StreamingQuery]:
    """Stream landing zone files into shared bronze tables, then run each job on those tables.

    All available data is processed first. If ``every`` is a trigger interval such as ``5 minutes``,
    processing then continues and the active queries are returned.
    """
    required_feeds = [
        feed for feed in INTERVAL_FEEDS if any(feed in job.feeds for job in jobs)
    ]
    # Arrival timestamps give the later of two files precedence, even within the same micro-batch.
    ingests = {
        feed: StreamingIngest(
            Inbox.in_landing_zone(spark, feed, landing_root),
            f"{bronze_folder}/{feed.name}",
            stamp_arrival=True,
        )
        for feed in required_feeds
    }
    for ingest in ingests.values():
        ingest.catch_up()
    streams_by_job = {
        job: [ingests[feed].read_stream() for feed in job.feeds] for job in jobs
    }
    for job, streams in streams_by_job.items():
        job.catch_up(*streams)
    if every is None:
        return []
    return [
        *(ingest.start(every) for ingest in ingests.values()),
        *(job.start(*streams, every=every) for job, streams in streams_by_job.items()),
    ]
