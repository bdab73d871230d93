"""Balanced, stable assignment of documents to shards, using consistent hashing with a small lookup table.

The table follows Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer"
(NSDI 2016). Slot counts per shard differ by at most one, and when a shard is added or removed, few
documents move between the other shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.rows import to_result_df, to_working_df

# Must be prime. With at least 100 slots per shard, slot counts differ by at most 1%.
DEFAULT_TABLE_SIZE = 65_537
# Capped because the table is broadcast.
MAX_TABLE_SIZE = 1 << 22


def _iter_slot_preferences(shard: int, size: int) -> Iterator[int]:
    """Iterate over the shard's deterministic permutation of slots. The size is prime, so any step visits them all."""
    step, offset = divmod(
        int.from_bytes(sha256(str(shard).encode()).digest(), "big"), size
    )
    step = step % (size - 1) + 1
    return ((offset + index * step) % size for index in range(size))


def build_lookup_table(
    shards: Iterable[int], size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Map each slot to a shard. Shards take their most preferred free slot round-robin, in ascending order."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(shards) <= size:
        raise ValueError("there must be at least one shard, and a slot for each")
    preferences = {shard: _iter_slot_preferences(shard, size) for shard in shards}
    slot_to_shard: dict[int, int] = {}
    for index in range(size):
        shard = shards[index % len(shards)]
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    docs: DataFrame, shards: Iterable[int], table_size: int = DEFAULT_TABLE_SIZE
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, without a shuffle.

    The slot is a hash of ``doc_id``, so skewed sources and duplicate texts are spread out, an edited document
    keeps its shard, and rows with the same id are co-located. A row with a null id is assigned by its text
    (null as empty). Other columns pass through, unless an output column has the same name.
    """
    lookup_table = pa.table(
        {
            "owners": pa.array(
                [build_lookup_table(shards, table_size)], pa.list_(pa.int32())
            )
        }
    )
    lookup_df = docs.sparkSession.createDataFrame(lookup_table).select(
        F.posexplode("owners").alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(F.coalesce("doc_id", "version")), F.lit(table_size)).cast(
        "int"
    )
    sharded = (
        to_working_df(docs)
        .withColumn("slot", slot)
        .join(F.broadcast(lookup_df), "slot", "left")
    )
    return to_result_df(sharded, docs, "slot", "shard")


def write_shards(
    docs: DataFrame,
    path: str,
    shards: Iterable[int],
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Write the documents to a new path as Parquet partitioned by ``shard``, and return the written rows.

    A large shard is written by several tasks.
    """
    sharded = assign_shards(docs, shards, table_size)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)
