"""Find duplicate substrings in a byte block by interval expansion on its Burrows-Wheeler transform (BWT).

Follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based on
the Burrows-Wheeler transform" (2013), processing a whole level of the queue at a time. The block is
treated as cyclic, so it needs no sentinel and may contain any byte value.
"""

from __future__ import annotations

import numpy as np

from wattloom.llm.batches import concat_ranges, run_start_mask

# Two ranks and a position must fit into one 64-bit sort key.
MAX_BLOCK_BYTES = 1 << 21


def build_suffix_array(block: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` bytes, using prefix multiplication."""
    if len(block) > MAX_BLOCK_BYTES:
        raise ValueError(f"a block holds at most {MAX_BLOCK_BYTES} bytes")
    position_bits = max(1, (len(block) - 1).bit_length())
    positions = np.arange(len(block), dtype=np.uint64)
    ranks = block.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        ranks_per_key = (64 - position_bits) // rank_bits
        keys = ranks
        for i in range(1, ranks_per_key):
            keys = (keys << rank_bits) | np.roll(ranks, -i * prefix_length)
        keys = np.sort((keys << position_bits) | positions)
        suffix_array = (keys & ((1 << position_bits) - 1)).astype(np.int64)
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return suffix_array
        ranks[suffix_array], rank_bits = (
            np.cumsum(run_start_mask(keys >> position_bits)) - 1,
            position_bits,
        )


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute each sorted suffix's longest common prefix (LCP) length with its predecessor, capped at ``max_lcp``.

    Level k holds intervals of suffixes with a common k-byte prefix. Extending an interval backwards by each
    byte that precedes its suffixes gives intervals with a common prefix of k + 1 bytes. If one ends at an
    unvisited boundary, the LCP there is k, and only these intervals advance to the next level.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    is_bucket_start = run_start_mask(bwt[sort_order])
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[sort_order] = np.arange(size)
    prev_occurrence[sort_order] = np.where(is_bucket_start, -1, np.roll(sort_order, 1))
    next_occurrence[sort_order] = np.where(
        np.roll(is_bucket_start, -1), size, np.roll(sort_order, -1)
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low, high = np.array([0]), np.array([size])
    for level in range(max_lcp):
        widths = high - low
        rows = concat_ranges(low, widths)
        # The first and last occurrences of a byte within an interval bound its backward extension by that byte.
        first_rows = rows[prev_occurrence[rows] < np.repeat(low, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(high, widths)]
        low = np.sort(lf_mapping[first_rows])
        high = np.sort(lf_mapping[last_rows]) + 1
        unvisited = lcp[high] == max_lcp
        low, high = low[unvisited], high[unvisited]
        if not len(low):
            break
        lcp[high] = level
    return lcp[:size]


def min_value_per_substring(
    block: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum value over all occurrences of the ``length``-byte substring there."""
    suffix_array = build_suffix_array(block, length)
    is_group_start = build_lcp_array(block[suffix_array - 1], length) < length
    minima = np.empty_like(values)
    minima[suffix_array] = np.minimum.reduceat(
        values[suffix_array], np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    return minima
