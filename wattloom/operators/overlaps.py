"""Flatten overlapping versions into disjoint time segments to avoid fan-out when joining facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import DAY_SECONDS, period_index
from wattloom.operators.running import RunningAggregate, with_running_aggregates
from wattloom.sources.scratch import materialize


def _filter_valid_versions(history: DataFrame) -> DataFrame:
    return history.filter(
        F.col("duid").isNotNull() & (F.col("effective_from") < F.col("effective_to"))
    )


def _with_next_boundary_and_prefix_sum(
    boundaries: DataFrame, key: str, value: Column
) -> DataFrame:
    """Add the next boundary (``following``) and exclusive prefix sum (``before``) to each distinct ``moment`` of a key."""
    aggregates = {
        "before": RunningAggregate("sum", value, "before"),
        "following": RunningAggregate("min", "moment", "after"),
    }
    return with_running_aggregates(
        boundaries, key, ["moment"], period_index("moment", DAY_SECONDS), **aggregates
    )


def counted_versions(history: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return disjoint segments per unit and set of attributes, with the number of ``versions`` covering each."""
    boundary_events = F.explode(
        F.create_map("effective_from", F.lit(1), "effective_to", F.lit(-1))
    ).alias("moment", "step")
    deltas = _filter_valid_versions(history).select(
        F.struct("duid", *attributes).alias("kind"), boundary_events
    )
    prefix_sums = _with_next_boundary_and_prefix_sum(
        deltas.groupBy("kind", "moment").agg(F.sum("step").alias("step")),
        "kind",
        F.col("step"),
    )
    segments = prefix_sums.select(
        "kind.*",
        (F.col("before") + F.col("step")).alias("versions"),
        F.col("moment").alias("effective_from"),
        F.col("following").alias("effective_to"),
    )
    return materialize(segments.filter(F.col("versions") > 0), "counted-versions")


def greatest_versions(history: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Return disjoint segments per unit, with the last ``precedence`` column of the greatest version covering each.

    A unit's timeline is split at every version boundary into numbered segments. At each level k, a version is
    assigned to the first and last full block of 2^k segments within it; across levels, these blocks cover it. Each
    segment then looks up its block at every level. Work per version and segment is logarithmic, regardless of overlap.
    """
    versions = _filter_valid_versions(history).select(
        "duid", "effective_from", "effective_to", F.struct(*precedence).alias("best")
    )
    boundaries = versions.select(
        "duid", F.explode(F.array("effective_from", "effective_to")).alias("moment")
    ).distinct()
    indexed_boundaries = materialize(
        _with_next_boundary_and_prefix_sum(boundaries, "duid", F.lit(1)), "cuts"
    )
    for boundary_col, index_col in (
        ("effective_from", "first"),
        ("effective_to", "end"),
    ):
        versions = versions.join(
            indexed_boundaries.select("duid", "moment", "before").toDF(
                "duid", boundary_col, index_col
            ),
            ["duid", boundary_col],
        )

    first_block = _block_index(F.col("first") - 1) + 1
    last_block = _block_index(F.col("end")) - 1
    version_blocks = versions.withColumn(
        "level", _explode_tree_levels(F.col("end") - F.col("first"))
    ).filter(first_block <= last_block)
    version_blocks = version_blocks.withColumn(
        "block", F.explode(F.array(first_block, last_block))
    )
    block_maxima = version_blocks.groupBy("duid", "level", "block").agg(
        F.max("best").alias("best")
    )

    segments = indexed_boundaries.join(
        indexed_boundaries.groupBy("duid").agg(F.max("before").alias("stretches")),
        "duid",
    )
    probes = segments.withColumn(
        "level", _explode_tree_levels(F.col("stretches"))
    ).withColumn("block", _block_index(F.col("before")))
    segment_matches = probes.join(block_maxima, ["duid", "level", "block"]).groupBy(
        "duid", "moment", "following"
    )
    segment_maxima = segment_matches.agg(F.max("best")[precedence[-1]]).toDF(
        "duid", "effective_from", "effective_to", precedence[-1]
    )
    return materialize(segment_maxima, "greatest-versions")


def _explode_tree_levels(segment_count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(segment_count)) - 1))


def _block_index(segment_index: Column) -> Column:
    return F.call_function("shiftright", segment_index, F.col("level"))
