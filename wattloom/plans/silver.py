"""Silver interval tables: typed and deduplicated to one row per key and timestamp."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from wattloom.functions.times import in_date_list, in_date_range
from wattloom.operators.conform import (
    deduplicate_intervals,
    may_be_in_date_range,
    parse_intervals,
    get_valid_intervals,
    with_dispatch_date,
)
from wattloom.operators.dedupe import merge_and_classify
from wattloom.operators.touched import (
    BROADCAST_LIMIT_BYTES,
    FINGERPRINT_CAPACITY,
    Splitter,
    split_by_condition,
    split_by_either,
    split_by_bloom_filter,
    split_by_keys,
)
from wattloom.schemas import TEXT, IntervalFeed
from wattloom.sources.tables import (
    DatePartitionedTable,
    Day,
    VersionedTable,
    distinct_dates,
)

# Estimated broadcast size per key, excluding the unit or region ID string.
_KEY_BYTES = 64


def silver_table(
    spark: SparkSession, path: str, feed: IntervalFeed
) -> DatePartitionedTable:
    """Return a feed's silver table, partitioned by dispatch date."""
    return DatePartitionedTable(spark, path, feed.silver_schema, "dispatch_date")


def change_table(spark: SparkSession, path: str, feed: IntervalFeed) -> VersionedTable:
    """Return the table where ``update_silver`` can record the change type of each key in its latest run."""
    return VersionedTable(
        spark, path, StructType([*feed.silver_schema, StructField("change_type", TEXT)])
    )


def get_interval_dates(bronze: DataFrame, feed: IntervalFeed) -> list[Day]:
    """Return the dispatch dates of valid bronze rows, parsing each distinct timestamp string only once."""
    raw_timestamps = (
        bronze.filter(F.col(feed.key).isNotNull())
        .select("interval_datetime")
        .distinct()
    )
    return distinct_dates(parse_intervals(raw_timestamps).dropna(), "dispatch_date")


def upsert_intervals(
    table: DatePartitionedTable, feed: IntervalFeed, bronze: DataFrame
) -> None:
    """Upsert bronze rows with a non-null key and a valid timestamp into silver.

    The highest-precedence row per key is kept, whether existing or incoming, so upserts are
    idempotent and order-independent. New keys are appended. Existing rows are shuffled, and their
    files rewritten, only if they match an incoming key. If the key set is too large to broadcast,
    some non-matching rows also pass through the merge unchanged.
    """
    _merge_into_silver(
        table,
        feed,
        bronze,
        lambda existing, incoming: deduplicate_intervals(
            existing.unionByName(incoming), feed
        ),
    )


def _merge_into_silver(
    table: DatePartitionedTable,
    feed: IntervalFeed,
    bronze: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    exact_keys: bool = False,
) -> None:
    """Replace existing rows that match an incoming key with ``merge_fn(matched, incoming)``.

    Unless ``exact_keys`` is set, ``merge_fn`` may also receive non-matching rows and must preserve them.
    """
    table.recover()
    incoming = get_valid_intervals(bronze, feed).select(*table.schema.names)
    daily_stats = _collect_daily_key_stats(bronze, feed)
    existing_dates = set(table.dates())
    splitter = None
    if late_stats := [
        stats for stats in daily_stats if stats.dispatch_date in existing_dates
    ]:
        dates, _, key_bytes, min_times, max_times = zip(*late_stats)
        if exact_keys or sum(key_bytes) <= BROADCAST_LIMIT_BYTES:
            keys = _get_valid_intervals_for_dates(bronze, feed, dates).select(
                *feed.grain
            )
            time_bounds = (
                F.timestamp_seconds(F.lit(bound))
                for bound in (min(min_times), max(max_times))
            )
            splitter = split_by_keys(
                keys, sum(key_bytes), F.col("interval_datetime").between(*time_bounds)
            )
        else:
            splitter = _split_by_candidate_keys(bronze, feed, late_stats)
    if daily_stats:
        table.patch(
            [stats.dispatch_date for stats in daily_stats],
            splitter,
            lambda matched: merge_fn(matched, incoming),
        )


def _collect_daily_key_stats(bronze: DataFrame, feed: IntervalFeed) -> list[Row]:
    """Collect the key count, estimated key size and min/max epoch seconds for each dispatch date."""
    by_raw_timestamp = bronze.filter(F.col(feed.key).isNotNull()).groupBy(
        "interval_datetime"
    )
    size_aggs = F.count("*").alias("key_count"), F.sum(
        F.octet_length(feed.key) + _KEY_BYTES
    ).alias("key_bytes")
    by_date = (
        parse_intervals(by_raw_timestamp.agg(*size_aggs))
        .dropna()
        .groupBy("dispatch_date")
    )
    totals = [F.sum(name).alias(name) for name in ("key_count", "key_bytes")]
    epoch_seconds = F.unix_seconds("interval_datetime")
    return by_date.agg(*totals, F.min(epoch_seconds), F.max(epoch_seconds)).collect()


def _split_by_candidate_keys(
    bronze: DataFrame, feed: IntervalFeed, days: Sequence[Row]
) -> Splitter:
    """Build a splitter that matches a superset of the bronze keys on ``days``, with no shuffle at any key count.

    Dates with the fewest keys use a Bloom filter, up to its capacity. The remaining dates match in full.
    """
    days = sorted(days, key=lambda stats: stats.key_count)
    num_bloom_dates = sum(
        total <= FINGERPRINT_CAPACITY
        for total in accumulate(stats.key_count for stats in days)
    )
    dates = [stats.dispatch_date for stats in days]
    partition_splitter = split_by_condition(
        in_date_list(F.col("dispatch_date"), dates[num_bloom_dates:])
    )
    if not num_bloom_dates:
        return partition_splitter
    return split_by_either(
        partition_splitter,
        split_by_bloom_filter(
            _get_valid_intervals_for_dates(
                bronze, feed, dates[:num_bloom_dates]
            ).select(*feed.grain)
        ),
    )


def _get_valid_intervals_for_dates(
    bronze: DataFrame, feed: IntervalFeed, dates: Sequence[date]
) -> DataFrame:
    candidates = bronze.filter(may_be_in_date_range(min(dates), max(dates)))
    return get_valid_intervals(candidates, feed).filter(
        in_date_list(F.col("dispatch_date"), dates)
    )


def _upsert_with_changes(
    table: DatePartitionedTable,
    feed: IntervalFeed,
    bronze: DataFrame,
    changes: VersionedTable,
    run: dict,
) -> None:
    """Upsert like ``upsert_intervals``, first recording each incoming key's merged row and ``change_type``."""

    def merge_and_record_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        merged = with_dispatch_date(
            merge_and_classify(
                existing, incoming, feed.grain, feed.precedence, feed.values
            )
        )
        # A retry after a completed upsert would classify every key as unchanged, so keep the original change log.
        if changes.progress.load().get("run") == run:
            return merged
        changes.replace(merged, run=run)
        return changes.read()

    _merge_into_silver(table, feed, bronze, merge_and_record_changes, exact_keys=True)


def high_water_mark(table: DatePartitionedTable) -> date | None:
    """Return the latest ingestion date processed into the silver table."""
    watermark = table.progress.load().get("high_water_mark")
    return date.fromisoformat(watermark) if watermark else None


def update_silver(
    table: DatePartitionedTable,
    feed: IntervalFeed,
    bronze: DataFrame,
    *,
    through: date | None = None,
    reopened: Sequence[Day] = (),
    changes: VersionedTable | None = None,
) -> None:
    """Upsert the bronze rows ingested after the table's high-water mark, then advance the mark.

    ``through`` is the last ingestion date to include. ``reopened`` lists dates at or before the mark
    that have since received new rows. ``changes`` records the change type of each incoming key.
    """
    ingestion_date = F.col("ingestion_date")
    watermark = high_water_mark(table)
    is_unprocessed = (
        F.lit(True)
        if watermark is None
        else (ingestion_date > watermark) | in_date_list(ingestion_date, reopened)
    )
    incoming = bronze.filter(
        is_unprocessed & in_date_range(ingestion_date, None, through)
    )
    ingestion_dates = distinct_dates(incoming, "ingestion_date")
    if not ingestion_dates:
        return
    if changes is None:
        upsert_intervals(table, feed, incoming)
    else:
        run = {
            "after": str(watermark),
            "ingestion_dates": sorted(map(str, ingestion_dates)),
        }
        _upsert_with_changes(table, feed, incoming, changes, run)
    if new_watermark := max(filter(None, [watermark, *ingestion_dates]), default=None):
        table.progress.update(high_water_mark=new_watermark.isoformat())


def forget_rows(
    table: DatePartitionedTable, feed: IntervalFeed, bronze: DataFrame
) -> None:
    """Mark the dates of bronze rows about to be deleted for rebuild, since upserts do not propagate deletes."""
    pending_dates = table.progress.load().get("rebuild", [])
    table.progress.update(
        rebuild=sorted({*pending_dates, *map(str, get_interval_dates(bronze, feed))})
    )


def invalidate_keys(
    table: DatePartitionedTable, feed: IntervalFeed, bronze: DataFrame
) -> None:
    """Mark keys for rebuild: a key-level ``forget_rows`` for whole deliveries, whose few late rows span most dates."""
    invalidated_table = _invalidated_keys_table(table, feed)
    keys = bronze.select(*feed.grain)
    if invalidated_table.progress.load().get("pending"):
        keys = keys.unionByName(invalidated_table.read())
    invalidated_table.replace(keys, pending=True)


def _invalidated_keys_table(
    table: DatePartitionedTable, feed: IntervalFeed
) -> VersionedTable:
    schema = StructType([feed.bronze_schema[name] for name in feed.grain])
    return VersionedTable(table.spark, f"{table.path}_forgotten", schema)


def _rebuild_invalidated_keys(
    table: DatePartitionedTable, feed: IntervalFeed, bronze: DatePartitionedTable
) -> None:
    """Rebuild each invalidated key from bronze, or delete it if absent. Other rows in its partition are copied."""
    invalidated_table = _invalidated_keys_table(table, feed)
    if not invalidated_table.progress.load().get("pending"):
        return
    keys = invalidated_table.read()
    if daily_stats := _collect_daily_key_stats(keys, feed):
        dates = [stats.dispatch_date for stats in daily_stats]
        splitter = _split_by_candidate_keys(keys, feed, daily_stats)
        remaining = splitter(
            _get_valid_intervals_for_dates(bronze.read(), feed, dates)
        ).touched
        table.patch(dates, splitter, lambda _: deduplicate_intervals(remaining, feed))
    invalidated_table.progress.update(pending=False)


def sync_from_bronze(
    table: DatePartitionedTable, feed: IntervalFeed, bronze: DatePartitionedTable
) -> None:
    """Apply new bronze rows with ``update_silver``, then rebuild the keys and partitions affected by deletes."""
    bronze.recover()
    table.recover()
    revision = bronze.revision()
    synced_revision = table.progress.load().get("source_revision", 0)
    if changed_dates := bronze.changed_since(synced_revision):
        patch = bronze.patch_since(synced_revision)
        update_silver(
            table,
            feed,
            bronze.read_files(patch.files) if patch else bronze.read(changed_dates),
            reopened=changed_dates,
        )
        table.progress.update(source_revision=revision)
    _rebuild_invalidated_keys(table, feed, bronze)
    if pending_dates := table.progress.load().get("rebuild"):
        dates = list(map(date.fromisoformat, pending_dates))
        table.replace(
            deduplicate_intervals(
                _get_valid_intervals_for_dates(bronze.read(), feed, dates), feed
            ),
            dates,
        )
        table.progress.update(rebuild=[])
