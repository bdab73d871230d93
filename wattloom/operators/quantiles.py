"""Exact (rank-based) and approximate (sketch-based) quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wattloom.operators.running import RunningAggregate, with_running_aggregates


def exceedance_curve(
    df: DataFrame, key: str, value_col: str, band_width: float
) -> DataFrame:
    """Return the value met or exceeded by ``pct`` percent of each key's ``total`` rows, for ``pct`` from 1 to 100.

    This is the k-th highest non-null value, with k rounded up. Rows are counted per value first, and
    the distinct values are ranked within bands of ``band_width``, so no task sorts a whole key.
    """
    value_counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(key, value_col)
        .agg(F.count("*").alias("equal"))
    )
    band = F.rint(F.col(value_col) / band_width)
    ranked = with_running_aggregates(
        value_counts,
        key,
        [value_col],
        band,
        lower=RunningAggregate("sum", "equal", "before"),
        higher=RunningAggregate("sum", "equal", "after"),
    )
    # A value is the result for every pct where higher < pct * total / 100 <= higher + equal.
    pct_ranges = ranked.withColumn(
        "total", F.col("lower") + F.col("equal") + F.col("higher")
    ).withColumns(
        {
            "first": F.expr("higher * 100 div total + 1"),
            "last": F.expr("(higher + equal) * 100 div total"),
        }
    )
    pct = F.explode(F.sequence(F.col("first").cast("int"), F.col("last").cast("int")))
    return pct_ranges.filter(F.col("first") <= F.col("last")).select(
        key, pct.alias("pct"), value_col, "total"
    )


def approx_percentiles(
    grouped: GroupedData, value_col: str, percentiles: Sequence[int], rank_error: float
) -> DataFrame:
    """Return an ``estimate`` (always an observed value) and the exact value count (``total``) per group and ``pct``."""
    # Use a fifth of the allowed error to leave headroom for the error added by merging many sketches.
    estimates = F.percentile_approx(
        value_col, [pct / 100 for pct in percentiles], round(5 / rank_error)
    )
    aggregated = grouped.agg(
        F.count(value_col).alias("total"), estimates.alias("estimates")
    )
    estimates_by_pct = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "estimate")
    return aggregated.select("*", estimates_by_pct).drop("estimates")


def weighted_percentiles(
    df: DataFrame,
    key: str,
    value_col: str,
    weight_col: str,
    percentiles: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Compute ``approx_percentiles`` per key, treating each row's positive integer weight as its frequency.

    Sketches do not support weights, so one is built for each bit of the weight. Each is sampled at evenly
    spaced ranks, and only these few points per key are ranked together.
    """
    num_points = round(2 / rank_error)
    weight_bits = df.withColumn(
        "digit", F.explode(F.sequence(F.lit(0), F.length(F.bin(weight_col)) - 1))
    )
    ranks = F.expr(
        f"array({', '.join(f'{(point + 0.5) / num_points}D' for point in range(num_points))})"
    )
    sketches = weight_bits.filter(F.getbit(weight_col, "digit") == 1).groupBy(
        key, "digit"
    )
    sketches = sketches.agg(
        F.call_function("shiftleft", F.count(value_col), F.col("digit")).alias("mass"),
        F.percentile_approx(value_col, ranks, round(5 / rank_error)).alias("points"),
    )
    points = sketches.select(
        key, "mass", F.explode("points").alias("point")
    ).withColumns(
        {
            "reached": F.sum("mass").over(Window.partitionBy(key).orderBy("point"))
            / num_points,
            "total": F.call_function(
                "div", F.sum("mass").over(Window.partitionBy(key)), F.lit(num_points)
            ),
        }
    )
    points_by_pct = points.withColumn("pct", F.explode(F.lit(list(percentiles))))
    candidates = points_by_pct.filter(
        100 * F.col("reached") >= F.col("pct") * F.col("total")
    )
    return candidates.groupBy(key, "pct", "total").agg(F.min("point").alias("estimate"))
