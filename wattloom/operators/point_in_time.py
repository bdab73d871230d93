"""Point-in-time joins that match each fact to the versions of its key valid at its timestamp."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import DAY_SECONDS, period_index
from wattloom.operators.running import RunningAggregate, with_running_aggregates
from wattloom.operators.time_bins import (
    END_OF_TIME,
    bin_facts,
    bin_versions,
    is_unmatched_probe,
)
from wattloom.operators.touched import BROADCAST_LIMIT_BYTES
from wattloom.sources.scratch import materialize

SKEW_THRESHOLD_VERSIONS = 64
_SKEW_SALT_BUCKETS = 16
# Estimated size of a row holding a skewed key's bin scales, of which there are at most sixteen.
_SCALES_ROW_BYTES = 128

JoinType = Literal["left", "inner"]


class _HistoryStats(NamedTuple):
    """Size and skew statistics used to choose a join strategy."""

    crowded_above: int
    has_crowded_keys: bool
    fits_broadcast: bool
    crowded_keys_fit_broadcast: bool


def join_valid_versions(
    facts: DataFrame,
    history: DataFrame,
    how: JoinType = "left",
    *,
    key: str = "duid",
    time: str = "interval_datetime",
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    crowded_above: int = SKEW_THRESHOLD_VERSIONS,
) -> DataFrame:
    """Join each fact to every version of its key where ``effective_from <= time < effective_to``.

    The result has the fact columns and the history's non-key columns. A left join keeps an
    unmatched fact once, with nulls in the history columns, including ``effective_from``.

    One aggregate over the history determines the join strategy. The history is broadcast only if its
    measured size is within the limit; otherwise both sides are shuffled in a way that lets adaptive query
    execution split a hot key. Skewed keys, those with more than ``crowded_above`` versions, are also
    joined on time bin so that their facts are not compared with every version.
    """
    return _join_with_stats(
        facts,
        history,
        how,
        key,
        time,
        _compute_history_stats(history, key, broadcast_limit_bytes, crowded_above),
    )


def make_valid_versions_joiner(history: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable ``join_valid_versions`` with default options, computing history statistics once for all batches."""
    stats = _compute_history_stats(
        history, "duid", BROADCAST_LIMIT_BYTES, SKEW_THRESHOLD_VERSIONS
    )
    return lambda facts: _join_with_stats(
        facts, history, "left", "duid", "interval_datetime", stats
    )


def join_preaggregated(
    facts: DataFrame,
    history: DataFrame,
    measures: Mapping[str, Callable[[str], Column]],
    how: JoinType = "left",
    *,
    key: str = "duid",
    time: str = "interval_datetime",
) -> DataFrame:
    """Join like ``join_valid_versions``, for callers that only need the sum, min or max of ``measures``.

    A result row may represent many matches and carries their earliest timestamp. If any key is skewed,
    facts with the same versions and grouping columns are pre-aggregated, and duplicate versions are
    collapsed. Fan-out is then limited to the aggregated rows and distinct overlapping versions.
    """
    stats = _compute_history_stats(
        history, key, BROADCAST_LIMIT_BYTES, SKEW_THRESHOLD_VERSIONS
    )
    if not stats.has_crowded_keys:
        return _join_with_stats(facts, history, how, key, time, stats)

    group_cols = [
        name for name in facts.columns if name != time and name not in measures
    ]
    aggregated_facts = (
        join_valid_versions(
            facts, _split_into_segments(history, key), key=key, time=time
        )
        .groupBy(*group_cols, "effective_from")
        .agg(
            F.min(time).alias(time),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
        .select(*facts.columns)
    )
    distinct_versions = history.groupBy(*history.columns).agg(
        F.count("*").alias("_copies")
    )
    joined = join_valid_versions(
        aggregated_facts, distinct_versions, how, key=key, time=time
    )
    sum_cols = [name for name, agg_func in measures.items() if agg_func is F.sum]
    return joined.withColumns(
        {name: F.col(name) * F.coalesce("_copies", F.lit(1)) for name in sum_cols}
    ).drop("_copies")


def _filter_valid_versions(history: DataFrame, key: str) -> DataFrame:
    return history.filter(
        F.col(key).isNotNull() & (F.col("effective_from") < F.col("effective_to"))
    )


def _compute_history_stats(
    history: DataFrame, key: str, limit_bytes: int, crowded_above: int
) -> _HistoryStats:
    """Estimate size and skew from the history's values, since compressed text can be 100x smaller on disk."""
    string_cols = [name for name, dtype in history.dtypes if dtype == "string"]
    row_bytes = F.octet_length(F.concat_ws("", *string_cols)) + 16 * (
        len(history.columns) + 4
    )
    key_stats = (
        _filter_valid_versions(history, key)
        .groupBy(key)
        .agg(F.sum(row_bytes).alias("bytes"), F.count("*").alias("versions"))
    )
    is_skewed = F.col("versions") > crowded_above
    sizes = key_stats.agg(
        # Binning stores a version at most twice and adds at most as many gap rows.
        F.sum(F.when(is_skewed, 4).otherwise(1) * F.col("bytes")),
        F.sum(F.when(is_skewed, F.octet_length(key) + _SCALES_ROW_BYTES)),
    )
    total_bytes, skewed_key_bytes = (size or 0 for size in sizes.first())
    if history.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        limit_bytes = -1
    return _HistoryStats(
        crowded_above,
        skewed_key_bytes > 0,
        total_bytes <= limit_bytes,
        skewed_key_bytes <= limit_bytes,
    )


def _join_with_stats(
    facts: DataFrame,
    history: DataFrame,
    how: JoinType,
    key: str,
    time: str,
    stats: _HistoryStats,
) -> DataFrame:
    output_cols = [*facts.columns, *(name for name in history.columns if name != key)]
    facts = facts.withColumn("_at", F.unix_micros(time))
    bounds = {
        "_from": F.unix_micros("effective_from"),
        "_to": F.unix_micros("effective_to"),
    }
    versions = _filter_valid_versions(history, key).withColumns(bounds)
    if stats.has_crowded_keys:
        salt_buckets = 1 if stats.fits_broadcast else _SKEW_SALT_BUCKETS
        versions, scales = bin_versions(
            versions, key, stats.crowded_above, salt_buckets
        )
        facts = bin_facts(
            facts,
            _with_join_hint(stats.crowded_keys_fit_broadcast, scales),
            key,
            salt_buckets,
        )
    else:
        # Spark will not split a skewed join if a downstream groupBy on the key could reuse its partitioning.
        # Adding the key's hash to the join keys prevents that reuse.
        join_bucket = F.lit(0) if stats.fits_broadcast else F.xxhash64(key)
        facts = facts.withColumn("_lane", join_bucket)
        versions = versions.withColumn("_lane", join_bucket)

    versions = versions.withColumnsRenamed(
        {key: "_version_key", "_lane": "_version_lane"}
    )
    join_conditions = [
        F.col("_lane") == F.col("_version_lane"),
        F.col(key) == F.col("_version_key"),
        F.col("_from") <= F.col("_at"),
        F.col("_at") < F.col("_to"),
    ]
    joined = facts.join(
        _with_join_hint(stats.fits_broadcast, versions), join_conditions, how
    )
    if stats.has_crowded_keys:
        joined = joined.filter(
            ~is_unmatched_probe()
            if how == "left"
            else F.col("effective_from").isNotNull()
        )
    return joined.select(*output_cols)


def _with_join_hint(fits_broadcast: bool, df: DataFrame) -> DataFrame:
    return df.hint("broadcast" if fits_broadcast else "merge")


def _split_into_segments(history: DataFrame, key: str) -> DataFrame:
    """Split each key's timeline at every version boundary, starting from the earliest. The last segment is open-ended."""
    boundary = F.explode(F.array("effective_from", "effective_to")).alias(
        "effective_from"
    )
    boundaries = history.filter(F.col(key).isNotNull()).select(key, boundary).distinct()
    day_index = period_index("effective_from", DAY_SECONDS)
    segments = with_running_aggregates(
        boundaries,
        key,
        ["effective_from"],
        day_index,
        next_cut=RunningAggregate("min", "effective_from", "after"),
    )
    effective_to = F.coalesce("next_cut", F.timestamp_micros(F.lit(END_OF_TIME))).alias(
        "effective_to"
    )
    return materialize(
        segments.select(key, "effective_from", effective_to), "stretches"
    )
