"""Find hash keys shared by multiple documents, for workloads with hundreds of keys per text.

Keys are packed into one block per bucket instead of one row per key, which is several times cheaper to
shuffle and sort. Within a bucket, only the low 32 bits of each key are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.llm.batches import iter_chunk_slices, to_list_array, run_start_mask

KEYS_PER_BUCKET = 1 << 20
MIN_BUCKETS = 512

# Maps texts to their 64-bit keys and the index of each key's source text.
KeyFunction = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_shared_keys(
    texts: DataFrame, key_func: KeyFunction, expected_keys: int
) -> DataFrame:
    """Return a ``doc_id`` and ``key`` (see ``truncate_keys``) row for each document containing a shared key.

    There are no false negatives, but up to 1 in 4,000 unshared keys is a false positive, so use this as a
    prefilter for an exact check. ``expected_keys`` only sets the bucket count. ``doc_id`` must not be null.
    """
    num_buckets = max(MIN_BUCKETS, expected_keys // KEYS_PER_BUCKET)

    def bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                keys, text_indexes = key_func(batch["text"][chunk_slice])
                chunk_doc_ids = batch["doc_id"][chunk_slice].to_numpy()
                packed_keys = ((keys >> 32) % num_buckets << 32) | (keys & 0xFFFFFFFF)
                order = np.argsort(packed_keys, kind="stable")
                packed_keys = packed_keys[order]
                doc_ids = chunk_doc_ids[text_indexes[order]]
                is_distinct = run_start_mask(packed_keys) | run_start_mask(doc_ids)
                packed_keys = packed_keys[is_distinct]
                doc_ids = doc_ids[is_distinct]
                # Salt hot keys to reduce skew. Excess copies stay together, so they are detected as duplicates in any bucket.
                is_excess = _excess_duplicate_mask(packed_keys)
                yield _build_bucket_blocks(
                    packed_keys[~is_excess], doc_ids[~is_excess], num_buckets, salt=0
                )
                yield _build_bucket_blocks(
                    packed_keys[is_excess],
                    doc_ids[is_excess],
                    num_buckets,
                    salt=hash((int(chunk_doc_ids[0]),)) % num_buckets,
                )

    # Sort to make chunking deterministic, so a retried task assigns every key to the same bucket.
    sorted_texts = texts.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    blocks = sorted_texts.mapInArrow(
        bucket_keys, "bucket long, keys array<int>, holders array<long>"
    )
    return blocks.groupBy("bucket").applyInArrow(
        _find_bucket_duplicates, "doc_id long, key int"
    )


def truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Truncate keys to their low 32 bits, matching the output of ``find_shared_keys``."""
    return keys.astype(np.int32)


def _excess_duplicate_mask(keys: np.ndarray) -> np.ndarray:
    """Return a mask selecting all but the first two entries in each run of four or more equal keys."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_lengths = np.diff(run_starts, append=len(keys))
    is_excess = np.repeat(run_lengths >= 4, run_lengths)
    is_excess[run_starts] = is_excess[run_starts[run_lengths >= 4] + 1] = False
    return is_excess


def _build_bucket_blocks(
    packed_keys: np.ndarray, doc_ids: np.ndarray, num_buckets: int, salt: int
) -> pa.RecordBatch:
    bucket_ids = (packed_keys >> 32).astype(np.int64)
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(starts, len(bucket_ids))
    return pa.record_batch(
        {
            "bucket": (bucket_ids[starts] + salt) % num_buckets,
            "keys": to_list_array(offsets, truncate_keys(packed_keys)),
            "holders": to_list_array(offsets, doc_ids),
        }
    )


def _find_bucket_duplicates(
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate keys incrementally, buffering at most three copies of each key between batches."""
    keys = np.empty(0, np.int32)
    doc_ids = np.empty(0, np.int64)
    for batch in blocks:
        keys = np.concatenate([keys, batch["keys"].flatten()])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        doc_ids = np.concatenate([doc_ids, batch["holders"].flatten()])[order]
        is_excess = _excess_duplicate_mask(keys)
        yield pa.record_batch({"doc_id": doc_ids[is_excess], "key": keys[is_excess]})
        keys = keys[~is_excess]
        doc_ids = doc_ids[~is_excess]
    is_run_start = run_start_mask(keys)
    is_duplicate = ~(is_run_start & np.roll(is_run_start, -1))
    yield pa.record_batch({"doc_id": doc_ids[is_duplicate], "key": keys[is_duplicate]})
