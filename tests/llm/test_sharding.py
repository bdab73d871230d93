"""Test lookup table balance and stability, and the write/read round trip through shard directories."""

from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    read_input_rows,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, get_query_plan
from wattloom.llm.corpus import read_table
from wattloom.llm.queries import NUM_SHARDS, shard_placement
from wattloom.llm.sharding import (
    DEFAULT_TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)


@pytest.mark.parametrize("count", [1, 7, 1000])
def test_slots_are_balanced_across_shards(count):
    slots_per_shard = Counter(build_lookup_table(range(count)))
    assert (
        len(slots_per_shard) == count
        and max(slots_per_shard.values()) - min(slots_per_shard.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_slots_between_remaining_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table(shard for shard in reversed(range(50)) if shard != 17)
    assert (
        sum(
            old_shard not in (17, new_shard)
            for old_shard, new_shard in zip(before, after)
        )
        < 0.02 * DEFAULT_TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([], 7), (range(8), 7), ([0], 9), ([0], 1), ([0], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_edge_cases_and_duplicates_round_trip_through_balanced_shards(spark, tmp_path):
    rows = [(doc_id, "the same text", "old") for doc_id in range(2000)] + [
        (*row, "old") for row in make_edge_case_documents()
    ]
    sharded_df = write_shards(
        documents(spark, rows, "Shard string"),
        str(tmp_path / "shards"),
        [3, 5, 8, 13],
        401,
    )
    result_rows = sharded_df.collect()
    lookup_table = build_lookup_table([3, 5, 8, 13], 401)
    assert_extra_columns_preserved(sharded_df, result_rows)
    assert_same_rows(
        [(row.doc_id, row.text) for row in result_rows], [row[:2] for row in rows]
    )
    assert all(row.shard == lookup_table[row.slot] for row in result_rows)
    assert all(
        430 < count < 580
        for count in Counter(row.shard for row in result_rows).values()
    )
    assert len({row.shard for row in result_rows if row.doc_id == 9008}) == 1


def test_shard_assignment_avoids_shuffle(spark, small_extract):
    plan = get_query_plan(
        assign_shards(read_table(spark, small_extract, "documents"), range(4))
    )
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_query_returns_every_document_in_its_assigned_shard(spark, small_extract):
    result_rows = shard_placement(spark, small_extract).collect()
    lookup_table = build_lookup_table(range(NUM_SHARDS))
    expected_sizes = [
        (doc_id, len(text.encode()))
        for doc_id, text in read_input_rows(
            small_extract, "documents", "doc_id", "text"
        )
    ]
    assert_same_rows(
        [
            (row.doc_id, row.n_bytes)
            for row in result_rows
            if row.shard == lookup_table[row.slot]
        ],
        expected_sizes,
    )
