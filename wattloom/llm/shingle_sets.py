"""Executor-side code for the Jaccard join: shingle sets, bitmap filters and comparisons within one cell of a tile."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa

from wattloom.llm.batches import (
    WordSpans,
    iter_chunk_slices,
    to_list_array,
    mix,
    sizes_to_offsets,
    run_start_mask,
)

# A bitmap has two to four bits per shingle, within these bounds. A narrow one prunes less, but never drops a match.
MIN_BITMAP_BITS = 1 << 6
MAX_BITMAP_BITS = 1 << 16

PROFILE_SCHEMA = "doc_id long, version long, size long, digest binary"
SET = "doc_id long, size long, shingles array<long>, bitmap binary"
EDGE_SCHEMA = "node long, component long"


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    multipliers = mix(np.arange(1, shingle_words + 1, dtype=np.uint64)) | 1
    for chunk in iter_chunk_slices(texts, 1 << 18):
        words = WordSpans(texts[chunk])
        for hashes in words.by_text(words.hashes()):
            shingles = (
                np.correlate(hashes, multipliers[: len(hashes)])
                if len(hashes)
                else hashes
            )
            shingles = np.sort(shingles.view(np.int64))
            yield shingles[run_start_mask(shingles)]


def bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    n_bits = min(max(MIN_BITMAP_BITS, 2 << len(shingles).bit_length()), MAX_BITMAP_BITS)
    return np.packbits(
        np.bincount(shingles & (n_bits - 1), minlength=n_bits) & 1
    ).tobytes()


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the values common to two non-empty sorted arrays."""
    return int(
        np.count_nonzero(left.take(np.searchsorted(left, right), mode="clip") == right)
    )


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over shingles of ``shingle_words`` words, with a match threshold of ``min_percent``."""

    shingle_words: int
    min_percent: int

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "a shingle needs a word, and min_percent must lie between 1 and 100"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingles of all texts, and the text index of each shingle."""
        sets = list(shingle_sets(texts, self.shingle_words))
        return np.concatenate(sets).view(np.uint64), np.repeat(
            np.arange(len(sets)), [len(values) for values in sets]
        )

    def profiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each text with the ``size`` and ``digest`` of its shingle set."""
        for batch in batches:
            sets = list(shingle_sets(batch["text"], self.shingle_words))
            sizes = [len(values) for values in sets]
            digests = [sha256(values).digest()[:16] for values in sets]
            yield batch.select(["doc_id", "version"]).append_column(
                "size", sizes
            ).append_column("digest", digests)

    def sets(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace each text with the ``size``, ``shingles`` and ``bitmap`` of its shingle set."""
        for batch in batches:
            sets = list(shingle_sets(batch["text"], self.shingle_words))
            sizes = [len(values) for values in sets]
            shingles = to_list_array(sizes_to_offsets(sizes), np.concatenate(sets))
            bitmaps = list(map(bitmap, sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "size": sizes,
                    "shingles": shingles,
                    "bitmap": bitmaps,
                }
            )

    def candidates(self, cell: pa.Table) -> pa.Table:
        """Return the rows of a cell that are in at least one candidate pair after pruning."""
        is_candidate = np.zeros(len(cell), dtype=bool)
        for row, candidates in self._possible_partners(cell, cell["label"].to_numpy()):
            is_candidate[row] = is_candidate[candidates] = True
            if is_candidate.all():
                break
        return cell.filter(is_candidate)

    def links(self, cell: pa.Table) -> pa.Table:
        """Verify a cell's candidate pairs exactly, and link each label to the smallest in its connected component."""
        original_labels = cell["label"].to_numpy()
        labels = original_labels.copy()
        sets = [shingles.values.to_numpy() for shingles in cell["shingles"]]
        for row, candidates in self._possible_partners(cell, labels):
            for candidate in candidates:
                min_label, max_label = sorted((labels[row], labels[candidate]))
                left, right = sets[row], sets[candidate]
                if min_label != max_label and self._suffices(
                    intersection_size(left, right), len(left) + len(right)
                ):
                    labels[labels == max_label] = min_label
        return pa.table({"node": original_labels, "component": labels}).filter(
            labels != original_labels
        )

    def _suffices(self, overlap, sum_of_sizes):
        return 100 * overlap >= self.min_percent * (sum_of_sizes - overlap)

    def _possible_partners(
        self, cell: pa.Table, labels: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield row indices with their candidates: later rows that currently have another label and pass all bounds."""
        sizes, max_overlap, cross_band = (
            cell[name].to_numpy() for name in ("size", "reach", "visiting")
        )
        bitmaps = [
            np.frombuffer(bits, np.uint64) for bits in cell["bitmap"].to_pylist()
        ]
        width = min(map(len, bitmaps))
        folded_bitmaps = np.stack(
            [np.bitwise_xor.reduce(bits.reshape(-1, width)) for bits in bitmaps]
        )
        for row in range(len(cell) - 1):
            later_rows = slice(row + 1, None)
            # Skip pairs where both rows come from another band; they are compared in their own band's tile.
            needs_comparison = (labels[later_rows] != labels[row]) & (
                cross_band[later_rows] + cross_band[row] < 2
            )
            if not needs_comparison.any():
                continue
            passes_overlap_bound = self._suffices(
                np.minimum(max_overlap[later_rows], max_overlap[row]),
                sizes[later_rows] + sizes[row],
            )
            eligible_rows = (
                row + 1 + np.flatnonzero(needs_comparison & passes_overlap_bound)
            )
            sum_of_sizes = sizes[eligible_rows] + sizes[row]
            hamming_distances = np.bitwise_count(
                folded_bitmaps[eligible_rows] ^ folded_bitmaps[row]
            ).sum(axis=1, dtype=np.int64)
            candidates = eligible_rows[
                self._suffices((sum_of_sizes - hamming_distances) // 2, sum_of_sizes)
            ]
            if len(candidates):
                yield row, candidates
