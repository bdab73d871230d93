"""Executor-side functions for substring deduplication: split texts into fragments and match them in blocks.

A window is a substring of the minimum match length. Its routing key (``route``) is the minimum hash of the
shorter substrings, or anchors, it contains. Identical windows therefore have the same routing key, and adjacent
windows usually do too. A fragment is a run of consecutive windows with the same routing key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattloom.llm.batches import (
    as_bytes,
    iter_chunk_slices,
    sliding_uint64,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from wattloom.llm.burrows_wheeler import min_value_per_substring
from wattloom.llm.census import truncate_keys

# Long enough that unrelated texts rarely share an anchor, short enough that a fragment spans many windows.
MAX_ANCHOR_BYTES = 24
# Fragments are indexed in blocks of this many bytes so that each block's tables fit in the CPU cache.
BLOCK_BYTES = 1 << 17

SPAN_SCHEMA = "doc_id long, version long, start int, end int"
# ``piece`` holds the span's bytes, or null if the whole span is already known to occur in an earlier document.
FRAGMENT_SCHEMA = f"{SPAN_SCHEMA}, route long, piece binary"

_SCAN_BYTES = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_DOC_ID_SENTINEL = np.iinfo(np.int64).max


def get_anchor_length(window_length: int) -> int:
    """Return the anchor length for windows of ``window_length`` bytes."""
    return min(MAX_ANCHOR_BYTES, (window_length + 1) // 2)


def _compute_routing_keys(data: bytes, window_length: int) -> np.ndarray:
    """Compute the routing key of every window in ``data``."""
    anchor_length = get_anchor_length(window_length)
    width = min(anchor_length, 8)
    num_anchors = len(data) - anchor_length + 1
    values = sliding_uint64(data) << (64 - 8 * width)
    hashes = np.ones(num_anchors, np.uint64)
    for offset in (*range(0, anchor_length - width, width), anchor_length - width):
        hashes ^= hashes >> 29
        hashes += values[offset : offset + num_anchors]
        hashes *= _GOLDEN_RATIO
    covered = 1
    anchors_per_window = window_length - anchor_length + 1
    while covered < anchors_per_window:
        step = min(covered, anchors_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def cut(texts: pa.Array, window_length: int) -> tuple[np.ndarray, ...]:
    """Return each fragment's routing key, text index, start and end. Every text must be at least one window long."""
    encoded = as_bytes(texts)
    data = b"".join(encoded)
    offsets = sizes_to_offsets([len(text) for text in encoded])
    scan_results = []
    for scan_start in range(0, len(data) - window_length + 1, _SCAN_BYTES):
        routing_keys = _compute_routing_keys(
            data[scan_start : scan_start + _SCAN_BYTES + window_length - 1],
            window_length,
        )
        is_fragment_start = run_start_mask(routing_keys)
        is_fragment_start[
            offsets[
                slice(
                    *np.searchsorted(
                        offsets, [scan_start, scan_start + len(routing_keys)]
                    )
                )
            ]
            - scan_start
        ] = True
        scan_results.append(
            (
                routing_keys[is_fragment_start],
                scan_start + np.flatnonzero(is_fragment_start),
            )
        )
    routing_keys, starts = map(np.concatenate, zip(*scan_results))
    text_indexes = np.searchsorted(offsets, starts, side="right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)) + window_length - 1, offsets[text_indexes + 1]
    )
    is_valid = ends - starts >= window_length
    return (
        routing_keys[is_valid],
        text_indexes[is_valid],
        (starts - offsets[text_indexes])[is_valid],
        (ends - offsets[text_indexes])[is_valid],
    )


def _deduplicate_fragments(
    fragments: pa.Array, holders: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct fragments, each row's index into them, and each distinct fragment's minimum document id."""
    encoded = fragments.dictionary_encode()
    indexes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _DOC_ID_SENTINEL)
    np.minimum.at(min_doc_ids, indexes, holders)
    return encoded.dictionary, indexes, min_doc_ids


def extract_candidate_fragments(
    batches: Iterator[pa.RecordBatch], window_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield fragments whose routing key is in ``routes``, resolving duplicates within each chunk before the shuffle."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["text"]):
            chunk = batch[chunk_slice]
            routing_keys, *locations = cut(chunk["text"], window_length)
            is_candidate = np.isin(
                truncate_keys(routing_keys), chunk["routes"].flatten()
            )
            text_indexes, starts, ends = (values[is_candidate] for values in locations)
            encoded, doc_ids = (
                as_bytes(chunk["text"]),
                chunk["doc_id"].to_numpy()[text_indexes],
            )
            fragments = [
                encoded[i][start:end]
                for i, start, end in zip(
                    text_indexes.tolist(), starts.tolist(), ends.tolist()
                )
            ]
            distinct_fragments, indexes, min_doc_ids = _deduplicate_fragments(
                pa.array(fragments, pa.binary()), doc_ids
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "version": chunk["version"].take(text_indexes),
                    "start": starts.astype(np.int32),
                    "end": ends.astype(np.int32),
                    "route": routing_keys[is_candidate].view(np.int64),
                    "piece": distinct_fragments.take(
                        pa.array(indexes, mask=doc_ids > min_doc_ids[indexes])
                    ),
                }
            )


def find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield spans that also occur in an earlier document. Fragments must be sorted by routing key and document.

    A fragment only needs to be compared with preceding fragments, so a routing key can span multiple blocks
    as long as its distinct fragments are carried over and reindexed in the next block.
    """
    carryover = []
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch["piece"], BLOCK_BYTES):
            block = pa.concat_batches([*carryover, batch[chunk_slice]])
            doc_ids = block["doc_id"].to_numpy()
            routing_keys = block["route"].to_numpy()
            distinct_fragments, indexes, min_doc_ids = _deduplicate_fragments(
                block["piece"], doc_ids
            )
            first_rows = np.unique(indexes, return_index=True)[1]
            window_min_doc_ids, offsets = _min_doc_id_per_window(
                distinct_fragments, min_doc_ids, routing_keys[first_rows], window_length
            )

            window_counts = np.diff(offsets)[indexes]
            row_indexes = np.repeat(np.arange(len(block)), window_counts)
            is_duplicate = (
                window_min_doc_ids[concat_ranges(offsets[indexes], window_counts)]
                < doc_ids[row_indexes]
            )
            yield _windows_to_spans(
                block,
                row_indexes[is_duplicate],
                concat_ranges(block["start"].to_numpy(), window_counts)[is_duplicate],
                window_length,
            )
            carryover = [
                block.take(first_rows[routing_keys[first_rows] == routing_keys[-1]])
            ]


def _min_doc_id_per_window(
    fragments: pa.Array,
    holders: np.ndarray,
    routing_keys: np.ndarray,
    window_length: int,
) -> tuple[np.ndarray, ...]:
    """Given distinct fragments, return the minimum document id per window and each fragment's offset into that array."""
    sizes = pc.binary_length(fragments).to_numpy()
    window_counts = sizes - window_length + 1
    min_doc_ids = np.repeat(holders, window_counts)
    is_run_start = run_start_mask(routing_keys)
    # Skip fragments with a unique routing key: they cannot share a window with another fragment.
    needs_index = ~(is_run_start & np.roll(is_run_start, -1))
    if needs_index.any():
        block = np.frombuffer(
            b"".join(as_bytes(fragments.filter(needs_index))), np.uint8
        )
        positions = concat_ranges(
            sizes_to_offsets(sizes[needs_index])[:-1], window_counts[needs_index]
        )
        window_mask = np.repeat(needs_index, window_counts)
        doc_id_by_position = np.full(len(block), _DOC_ID_SENTINEL)
        doc_id_by_position[positions] = min_doc_ids[window_mask]
        min_doc_ids[window_mask] = min_value_per_substring(
            block, doc_id_by_position, window_length
        )[positions]
    return min_doc_ids, sizes_to_offsets(window_counts)


def _windows_to_spans(
    fragments: pa.RecordBatch,
    row_indexes: np.ndarray,
    starts: np.ndarray,
    window_length: int,
) -> pa.RecordBatch:
    """Merge each run of consecutive windows within a fragment into one span."""
    is_span_start = run_start_mask(row_indexes) | run_start_mask(
        starts - np.arange(len(starts))
    )
    spans = fragments.select(["doc_id", "version"]).take(row_indexes[is_span_start])
    spans = spans.append_column("start", pa.array(starts[is_span_start], pa.int32()))
    return spans.append_column(
        "end", pa.array(starts[np.roll(is_span_start, -1)] + window_length, pa.int32())
    )
