"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_greatest(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the ``precedence`` columns of each key's greatest row, ordered by those columns with nulls lowest.

    Uses an aggregate so that each task deduplicates its own rows before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("kept"))
        .select(*keys, "kept.*")
    )


def keep_least(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``keep_greatest``, but keep each key's least row."""
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*precedence)).alias("kept"))
        .select(*keys, "kept.*")
    )


def merge_and_classify(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Upsert incoming rows using the ``keep_greatest`` ordering, and derive ``change_type`` in the same shuffle.

    The change type is ``insert`` for a new key, ``update`` if any of ``value_cols`` changed,
    ``unchanged`` if none did, and null for a key without an incoming row.
    """
    record = F.struct(*precedence)
    is_new = F.col("is_new")
    combined = existing.withColumn("is_new", F.lit(False)).unionByName(
        incoming.withColumn("is_new", F.lit(True))
    )
    merged = combined.groupBy(*keys).agg(
        F.max(F.when(~is_new, record)).alias("before"),
        F.max(F.when(is_new, record)).alias("offered"),
    )
    before, after = (
        F.struct(*(f"{side}.{name}" for name in value_cols))
        for side in ("before", "after")
    )
    change_type = (
        F.when(F.col("offered").isNull(), None)
        .when(F.col("before").isNull(), "insert")
        .when(before == after, "unchanged")
        .otherwise("update")
    )
    merged = merged.withColumn("after", F.greatest("before", "offered"))
    return merged.select(*keys, "after.*", change_type.alias("change_type"))
