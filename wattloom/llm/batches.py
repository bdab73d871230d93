"""Array helpers for tasks that process text in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"

# Target number of text bytes a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 4 << 20


def iter_chunk_slices(
    values: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of at most ``chunk_bytes`` bytes, excluding each slice's last value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(run_start_mask((np.cumsum(sizes) - sizes) // chunk_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def as_bytes(values: pa.Array) -> list[bytes]:
    """Convert a string or binary array to a list of bytes. Strings use UTF-8 and nulls become empty."""
    return (
        values.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span. Spans must be non-empty."""
    block_counts = (sizes + 7) // 8
    block_offsets = 8 * concat_ranges(np.zeros_like(block_counts), block_counts)
    bytes_left = (np.repeat(sizes, block_counts) - block_offsets).astype(np.uint64)
    blocks = sliding_uint64(data)[np.repeat(starts, block_counts) + block_offsets] << (
        64 - 8 * np.minimum(bytes_left, 8)
    )
    return np.add.reduceat(
        mix(blocks ^ mix(bytes_left)), sizes_to_offsets(block_counts)[:-1]
    )


class WordSpans:
    """ASCII-lowercased words from a batch of texts, stored as spans of a single buffer."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE_BYTES):
        encoded = as_bytes(texts)
        to_spaces = bytes.maketrans(separators, b" " * len(separators))
        self._data = b" ".join([b"", *encoded, b""]).lower().translate(to_spaces)
        boundaries = np.flatnonzero(
            run_start_mask(np.frombuffer(self._data, np.uint8) == ord(" "))
        )
        self._starts = boundaries[1::2]
        self._sizes = boundaries[2::2] - boundaries[1::2]
        self._first_words = np.searchsorted(
            self._starts, sizes_to_offsets([len(text) + 1 for text in encoded])
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, truncated to ``max_bytes`` before hashing if given."""
        sizes = self._sizes if max_bytes is None else np.minimum(self._sizes, max_bytes)
        return hash_spans(self._data, self._starts, sizes)

    def by_text(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Split per-word values into one array per text."""
        return (
            values[start:end] for start, end in pairwise(self._first_words.tolist())
        )
