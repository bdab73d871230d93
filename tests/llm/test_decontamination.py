"""Test spaced-seed overlap detection against a brute-force comparison at every alignment."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    modify_words,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, create_df
from wattloom.llm import rows as row_helpers
from wattloom.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from wattloom.llm.queries import benchmark_contamination


def benchmark(spark, *items):
    return create_df(spark, items, "item_id long, text string")


def extract_ngrams(text):
    tokens = re.findall(r"[^\W_]+", text.lower())
    return [tuple(tokens[start : start + 13]) for start in range(len(tokens) - 12)]


def overlaps(doc_text, item_text):
    return any(
        sum(map(str.__ne__, doc_ngram, item_ngram)) <= 2
        for doc_ngram in extract_ngrams(doc_text)
        for item_ngram in extract_ngrams(item_text)
    )


def test_detects_overlaps_with_two_substitutions_but_not_three(spark):
    item_text = generate_text(1, 13)
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            doc_id,
            f"{generate_text(2, 4)} {modify_words(item_text, *positions)} {generate_text(3, 4)}",
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    overlaps_df = find_benchmark_overlaps(
        documents(spark, rows), benchmark(spark, (7, item_text))
    )
    assert_same_rows(
        overlaps_df,
        [
            (doc_id, 7, 4, 13)
            for doc_id, positions in enumerate(substitutions)
            if len(positions) == 2
        ],
    )


def test_shuffle_join_matches_brute_force_on_repetitive_text(spark, monkeypatch):
    monkeypatch.setattr(row_helpers, "BROADCAST_ROWS", 0)
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, rng.randint(13, 30), 3))
        for item_id in range(5)
    ]
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(5, 60), 3))
        for doc_id in range(100, 200)
    ]
    clean_rows = [
        row
        for row in rows
        if not any(overlaps(row[1], item_text) for _, item_text in items)
    ]
    assert 10 < len(clean_rows) < 90
    result_df = drop_contaminated(documents(spark, rows), benchmark(spark, *items))
    assert_same_rows(result_df.select("doc_id", "text"), clean_rows)


def test_handles_short_items_case_punctuation_and_edge_cases(spark):
    long_text = generate_text(1, 40)
    short_text = generate_text(2, 9)
    too_short_text = generate_text(3, 5)
    null_id_text = generate_text(4, 20)
    items = [
        (1, long_text),
        (1, long_text),
        (5, long_text),
        (2, short_text),
        (3, too_short_text),
        (4, None),
        (6, ""),
        (None, null_id_text),
    ]
    expected = [
        (1, long_text.upper().replace(" ", ",\n"), True, [1, 5], 40),
        (2, " ".join(long_text.split()[25:]), True, [1, 5], 15),
        (3, " ".join(long_text.split()[:12]), False, [], 0),
        (4, f"so {short_text} then", True, [2], 9),
        (4, modify_words(short_text, 8), False, [], 0),
        (5, too_short_text, False, [], 0),
        (None, null_id_text, True, [], 20),
        *((*row, False, [], 0) for row in make_edge_case_documents()),
    ]
    result_df = flag_contaminated(
        documents(spark, [row[:2] for row in expected]), benchmark(spark, *items)
    )
    result_rows = result_df.collect()
    assert_extra_columns_preserved(result_df, result_rows)
    assert_same_rows(
        [
            (*row[:2], row.contaminated, row.item_ids, row.longest_overlap)
            for row in result_rows
        ],
        expected,
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("111111",))


def test_query_flags_exactly_the_contaminated_documents(spark, medium_extract):
    benchmark_ngrams = {
        ngram
        for (text,) in read_input_rows(medium_extract, "benchmark", "text")
        for ngram in extract_ngrams(text)
    }
    rows = read_input_rows(medium_extract, "documents", "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in rows
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_same_rows(
        benchmark_contamination(spark, medium_extract).select("doc_id", "contaminated"),
        expected,
    )
