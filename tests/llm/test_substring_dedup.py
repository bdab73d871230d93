"""Test substring deduplication against a brute-force window index, and LCP interval expansion against direct comparison."""

import os
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    modify_words,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows
from wattloom.llm import fragments, substring_dedup
from wattloom.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from wattloom.llm.queries import repeated_substrings
from wattloom.llm.substring_dedup import remove_repeated_substrings


def deduplicate_substrings_naive(rows, min_length):
    """Yield the document id, removed byte spans and remaining bytes for each row."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_id_by_window.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in encoded_rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_id_by_window[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        removed_spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, removed_spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_reference(spark, rows, min_length):
    result_df = remove_repeated_substrings(documents(spark, rows), min_length)
    result_rows = result_df.collect()
    assert_extra_columns_preserved(result_df, result_rows)
    assert_same_rows([(row.doc_id, row.text) for row in result_rows], rows)
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in result_rows
    ]
    assert_same_rows(actual, deduplicate_substrings_naive(rows, min_length))


@examples(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"abab" * 5]), min_size=1),
    st.integers(1, 60),
)
def test_interval_expansion_computes_lcp_array(chunks, limit):
    data = b"".join(chunks)
    block = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(block, limit)
    suffixes = [(data * (limit + 1))[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])),
    ]
    assert build_lcp_array(block[suffix_array - 1], limit).tolist() == expected


def test_handles_boundaries_and_edge_cases(spark):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    rows = [
        (1, text),
        (2, f"[{text[10:59]}]"),
        (3, f"({text[100:150]})"),
        (4, text),
        (5, f"{text[:60]}{text[200:260]}|{text[300:350]}"),
        (6, other_text + other_text),
        (7, text[-30:] + other_text[:30]),
        (8, "é" + "x" * 60 + "é"),
        (9, "ũ" + "x" * 60 + "è"),
        (10, "z" * 50),
        (11, modify_words(text, 20)),
        (None, text),
        (9900, generate_text(9005, 20_000)[1000:150_000]),
    ]
    assert_matches_reference(spark, rows + make_edge_case_documents(), 50)


def test_handles_skewed_routes_and_routes_spanning_blocks(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "ROUTE_BYTES", 1500)
    monkeypatch.setattr(fragments, "BLOCK_BYTES", 300)
    rows = [
        (
            seed,
            f"{generate_text(seed, 8, 20)} a very common line {generate_text(seed + 999, 8, 20)}",
        )
        for seed in range(400)
    ]
    assert_matches_reference(spark, rows, 11)


def test_rejects_invalid_min_length(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_repeated_substrings(documents(spark, []), 0)


def test_query_matches_brute_force(spark, small_extract):
    expected = []
    for doc_id, removed_spans, remaining_bytes in deduplicate_substrings_naive(
        read_input_rows(small_extract, "documents", "doc_id", "text"), 50
    ):
        num_removed = sum(end - start for start, end in removed_spans)
        expected.append(
            (
                doc_id,
                num_removed + len(remaining_bytes),
                num_removed,
                len(removed_spans),
                sha256(remaining_bytes).hexdigest(),
            )
        )
    assert_same_rows(repeated_substrings(spark, small_extract), expected)
