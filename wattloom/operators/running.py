"""Running sum, min and max over a key's ordered rows, without shuffling the whole key to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


# Maps each kind to its aggregate function and the function that merges two partial results.
_AGGREGATE_FUNCTIONS = {
    "sum": (F.sum, _null_safe_add),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


class RunningAggregate(NamedTuple):
    """An aggregate over the rows strictly before or after a row. An empty frame gives 0 for sum and null for min or max."""

    kind: Literal["sum", "min", "max"]
    value: Column | str
    side: Literal["before", "after"]


def _exclusive_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], side: str
) -> WindowSpec:
    # An unbounded following frame takes quadratic time in Spark, so "after" reverses the sort order instead.
    direction = F.asc if side == "before" else F.desc
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*map(direction, order_cols))
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    order_cols: Sequence[str],
    bucket: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column per running aggregate over rows with the same non-null key, ordered by ``order_cols``.

    ``bucket`` must be a number that is non-decreasing in that order, such as a timestamp's day index. Each bucket
    is aggregated separately; only one partial result per bucket passes through the window over the whole key.
    The input is read twice, so materialize it first if it is expensive to compute.
    """
    # A non-nullable bucket stops the join from inferring a null filter, so both branches reuse their input's shuffles.
    rows = rows.withColumn("_bucket", F.coalesce(bucket, F.lit(0)))
    bucket_aggs = []
    across_buckets = {}
    within_bucket = {}
    combined = {}
    for name, spec in aggregates.items():
        agg_func, merge_func = _AGGREGATE_FUNCTIONS[spec.kind]
        partial_col = f"_other_buckets_{name}"
        bucket_aggs.append(agg_func(spec.value).alias(partial_col))
        across_buckets[partial_col] = agg_func(partial_col).over(
            _exclusive_window([key], ["_bucket"], spec.side)
        )
        within_bucket[name] = agg_func(spec.value).over(
            _exclusive_window([key, "_bucket"], order_cols, spec.side)
        )
        combined[name] = merge_func(F.col(name), F.col(partial_col))
    other_buckets = (
        rows.groupBy(key, "_bucket").agg(*bucket_aggs).withColumns(across_buckets)
    )
    joined = rows.withColumns(within_bucket).join(other_buckets, [key, "_bucket"])
    return joined.withColumns(combined).drop("_bucket", *across_buckets)
