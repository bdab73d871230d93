"""Split stored rows into those affected and unaffected by incoming rows, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.functions.times import INTERVAL_SECONDS, period_index

# At 288 intervals per date, this limits the broadcast to about a million interval indexes.
_BROADCAST_LIMIT_DATES = 3660
BROADCAST_LIMIT_BYTES = 64 * 2**20

# Bloom filter size in 64-bit words. At eight keys per word, the false positive rate is about 1 in 30.
_BLOOM_FILTER_WORDS = 2**20
FINGERPRINT_CAPACITY = 8 * _BLOOM_FILTER_WORDS


class Split(NamedTuple):
    """Two disjoint DataFrames that together contain every input row exactly once."""

    touched: DataFrame
    untouched: DataFrame


Splitter = Callable[[DataFrame], Split]


def split_by_condition(condition: Column) -> Splitter:
    """Return a splitter that marks rows as touched where ``condition`` is true."""
    return lambda df: Split(
        df.filter(condition), df.filter(~condition.eqNullSafe(True))
    )


def split_by_keys(
    keys_df: DataFrame, key_bytes: int, pruning_filter: Column | None = None
) -> Splitter:
    """Return a splitter that marks rows matching ``keys_df`` as touched.

    The keys are broadcast if their measured size, ``key_bytes``, is within the limit.
    ``pruning_filter`` must hold for all keys. It enables file skipping when scanning for touched rows.
    """
    keys_df = keys_df.hint(
        "broadcast" if key_bytes <= BROADCAST_LIMIT_BYTES else "merge"
    )

    def split(df: DataFrame) -> Split:
        pruned_df = df if pruning_filter is None else df.filter(pruning_filter)
        return Split(
            pruned_df.join(keys_df, keys_df.columns, "left_semi"),
            df.join(keys_df, keys_df.columns, "left_anti"),
        )

    return split


def split_by_bloom_filter(keys_df: DataFrame) -> Splitter:
    """Approximate ``split_by_keys`` using a Bloom filter to bound the broadcast size.

    Every row matching ``keys_df`` is touched, along with a few false positives, so reprocessing extra
    rows must be safe. The false positive keys are the same for every table.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    bitmask = F.lit(0)
    for shift in (40, 46, 52):
        bit_index = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    bloom_df = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.bitwise_not("_bits").bitwiseAND(bitmask) == 0
    )
    return lambda df: Split(
        *(df.join(bloom_df, might_contain, how) for how in ("left_semi", "left_anti"))
    )


def split_by_either(first: Splitter, second: Splitter) -> Splitter:
    """Combine two splitters so that a row is touched if either one matches it."""

    def split(df: DataFrame) -> Split:
        first_touched_df, remaining_df = first(df)
        second_touched_df, untouched_df = second(remaining_df)
        return Split(first_touched_df.unionByName(second_touched_df), untouched_df)

    return split


def by_periods(
    incoming: DataFrame,
    date_count: int,
    seconds: int = INTERVAL_SECONDS,
    time: str = "interval_datetime",
) -> Splitter:
    """Return a splitter that marks rows as touched if their ``time`` is in the same period as an incoming row.

    Periods default to five minutes. ``date_count`` is the number of distinct dates in ``incoming``.
    Shuffling only the touched rows limits the cost of a late row to its period rather than its whole day.
    """
    periods_df = incoming.select(
        period_index("interval_datetime", seconds).alias("_slot")
    ).distinct()
    periods_df = periods_df.hint(
        "broadcast" if date_count <= _BROADCAST_LIMIT_DATES else "merge"
    )
    same_period = period_index(time, seconds) == F.col("_slot")
    return lambda df: Split(
        *(df.join(periods_df, same_period, how) for how in ("left_semi", "left_anti"))
    )
