"""Incremental refresh of date-partitioned derived tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import in_date_list
from wattloom.sources.tables import DatePartitionedTable, Patch


def derived_table(
    source: DatePartitionedTable, path: str, transform: Callable[[DataFrame], DataFrame]
) -> DatePartitionedTable:
    """Return a table with the output schema of ``transform`` and the same partitioning as ``source``."""
    return DatePartitionedTable(
        source.spark, path, transform(source.read([])).schema, source.date_column
    )


def get_pending_patch(
    target: DatePartitionedTable, source: DatePartitionedTable
) -> Patch | None:
    """Return the source's latest patch if it is the only change not yet applied to the target.

    No patch is available after an interrupted run, so callers must fall back to refreshing whole partitions.
    """
    target.recover()
    return source.patch_since(target.progress.load().get("source_revision", 0))


def read_patched_rows(source: DatePartitionedTable, patch: Patch) -> DataFrame:
    """Read the rows a key-level patch wrote for its keys and new dates, excluding rows copied unchanged."""
    written_df = source.read_files(patch.files)
    if patch.split is None:
        return written_df
    is_new_date = in_date_list(F.col(source.date_column), patch.new_dates)
    return written_df.filter(is_new_date).unionByName(
        patch.split(written_df.filter(~is_new_date)).touched
    )


def refresh_dates(
    target: DatePartitionedTable,
    source: DatePartitionedTable,
    transform: Callable[[DataFrame], DataFrame],
    extra_dates: Iterable[date] = (),
    **progress,
) -> list[date]:
    """Recompute the partitions that changed in the source since the last refresh, plus ``extra_dates``.

    Progress is checkpointed last, so an interrupted refresh is retried on the next run. Returns the recomputed dates.
    """
    target.recover()
    revision = source.revision()
    stale_dates = sorted(
        {
            *source.changed_since(target.progress.load().get("source_revision", 0)),
            *extra_dates,
        }
    )
    if stale_dates:
        target.replace(transform(source.read(stale_dates)), stale_dates)
    target.progress.update(source_revision=revision, **progress)
    return stale_dates


def refresh_rows(
    target: DatePartitionedTable,
    source: DatePartitionedTable,
    transform: Callable[[DataFrame], DataFrame],
    **progress,
) -> list[date]:
    """Refresh only the patched keys when possible, otherwise fall back to ``refresh_dates``.

    ``transform`` must operate row by row and preserve the key columns.
    """
    patch = get_pending_patch(target, source)
    # An interrupted partition-level refresh may already have written the patch's new dates.
    if patch is None or not set(target.dates()).isdisjoint(patch.new_dates):
        return refresh_dates(target, source, transform, **progress)
    updates_df = transform(read_patched_rows(source, patch))
    target.patch(
        patch.dates,
        patch.split,
        lambda _: updates_df,
        source_revision=patch.revision,
        **progress,
    )
    return sorted(patch.dates)
