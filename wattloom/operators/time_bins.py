"""Range join binning for skewed keys with many versions, to avoid comparing every fact with every version.

Time is divided into bins at several scales, each sixteen times coarser than the last. A skewed key's version
uses the finest scale at which its length spans at most two bins, and a fact probes its own bin at every
scale that its key uses. Only a few non-overlapping versions fit into one bin, so the work is proportional
to the output size. Scale, bin and salt form the join bucket (``_lane``) that both sides are joined on;
non-skewed keys use a single default bucket.

Gaps in a skewed key's history are filled with placeholder versions whose attributes are null. Each of its
facts then has a match, so unmatched probes can be dropped safely.

Times are microseconds since the Unix epoch: ``_at`` for facts, ``_from`` and ``_to`` for versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import DAY_SECONDS
from wattloom.operators.running import RunningAggregate, with_running_aggregates

# Sentinel in epoch microseconds: later than year 9999, and earlier than year 1 when negated.
END_OF_TIME = 2**58


def bin_versions(
    versions: DataFrame, key: str, skew_threshold: int, salt_buckets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the versions replicated across their join buckets (``_lane``), and the ``_scales`` of each skewed key."""
    skewed_keys = (
        versions.groupBy(key)
        .count()
        .filter(F.col("count") > skew_threshold)
        .select(key)
    )
    skewed_versions = versions.join(skewed_keys, key, "left_semi")
    gap_filled = skewed_versions.unionByName(
        _find_coverage_gaps(skewed_versions, key), allowMissingColumns=True
    )
    # The scale is the bit length of the version's duration, rounded up to a multiple of four.
    gap_filled = gap_filled.withColumn(
        "_scale", F.length(F.hex(F.col("_to") - F.col("_from"))) * 4
    )

    binned = (
        gap_filled.withColumn(
            "_bin", F.explode(F.sequence(_bin_index("_from"), _bin_index("_to")))
        )
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
        .select(
            *versions.columns,
            _lane(F.col("_scale"), F.col("_bin"), F.col("_salt")).alias("_lane"),
        )
    )
    non_skewed_versions = versions.join(skewed_keys, key, "left_anti").withColumn(
        "_lane", _default_join_bucket()
    )
    return binned.unionByName(non_skewed_versions), gap_filled.groupBy(key).agg(
        F.collect_set("_scale").alias("_scales")
    )


def bin_facts(
    facts: DataFrame, scales: DataFrame, key: str, salt_buckets: int
) -> DataFrame:
    """Replicate each fact per join bucket (``_lane``) it probes. It shares exactly one with each matching version."""
    # A fact with a null timestamp has no bin, so it uses the default bucket like facts of non-skewed keys.
    probes = facts.join(scales, key, "left").withColumn(
        "_scales", F.when(F.col("_at").isNotNull(), F.col("_scales"))
    )
    probes = probes.withColumn("_scale", F.explode_outer("_scales")).drop("_scales")
    join_bucket = _lane(
        F.col("_scale"), _bin_index("_at"), F.pmod(F.hash("_at"), F.lit(salt_buckets))
    )
    return probes.withColumn(
        "_lane",
        F.when(F.col("_scale").isNull(), _default_join_bucket()).otherwise(join_bucket),
    )


def is_unmatched_probe() -> Column:
    """Check whether a left-joined row is a bin probe that matched no version."""
    return F.col("_scale").isNotNull() & F.col("_from").isNull()


def _bin_index(micros_col: str) -> Column:
    return F.call_function("shiftright", F.col(micros_col), F.col("_scale"))


def _lane(scale: Column, time_bin: Column, salt: Column) -> Column:
    return F.struct(
        scale.alias("scale"), time_bin.cast("long").alias("bin"), salt.alias("salt")
    )


def _default_join_bucket() -> Column:
    return _lane(F.lit(0), F.lit(0), F.lit(0))


def _find_coverage_gaps(versions: DataFrame, key: str) -> DataFrame:
    """Return the time ranges that no version of a key covers, including before the first and after the last."""
    ranges = versions.groupBy(key, "_from").agg(F.max("_to").alias("_to"))
    end_sentinels = (
        versions.select(key)
        .distinct()
        .withColumns({"_from": F.lit(END_OF_TIME), "_to": F.lit(END_OF_TIME)})
    )
    day_index = F.floor(F.col("_from") / (DAY_SECONDS * 10**6))
    coverage = with_running_aggregates(
        ranges.unionByName(end_sentinels),
        key,
        ["_from"],
        day_index,
        _reached=RunningAggregate("max", "_to", "before"),
    )
    gaps = coverage.select(
        key,
        F.coalesce("_reached", F.lit(-END_OF_TIME)).alias("_from"),
        F.col("_from").alias("_to"),
    )
    return gaps.filter(F.col("_from") < F.col("_to"))
