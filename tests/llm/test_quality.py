"""Test quality statistics against a naive implementation, and filtering decisions against labels."""

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    read_input_rows,
    make_edge_case_documents,
    generate_text,
    words,
)
from tests.support import assert_same_rows, create_df, get_query_plan
from wattloom.llm.quality import STATISTIC_COLUMNS, drop_low_quality, score_quality
from wattloom.llm.queries import quality_verdicts


def compute_statistics_naive(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    num_repeated_tokens = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 10 or 100 * num_repeated_tokens > 20 * len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_tokens,
        base_failed,
    )


def extract_base_statistics(rows):
    return [
        (row.doc_id, *(row[name] for name in STATISTIC_COLUMNS), row.base_failed)
        for row in rows
    ]


def create_trusted_df(spark, *doc_ids):
    return create_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_statistics_on_boundaries_and_edge_cases(spark):
    repeated_ngram = generate_text(1, 5)
    rows = [
        (1, generate_text(2, 9)),
        (2, generate_text(2, 10)),
        (3, f"{repeated_ngram} {generate_text(3, 40)} {repeated_ngram}"),
        (4, f"{repeated_ngram} {generate_text(3, 39)} {repeated_ngram}"),
        (5, "a a a a a a"),
        (6, "a a a a a"),
        (7, "x\n\n \nx\nx \n\nx\r\nx\n<#*$%&|>!"),
        (8, generate_text(4, 500, vocabulary=3)),
        *make_edge_case_documents(),
    ]
    result_df = score_quality(documents(spark, rows), create_trusted_df(spark))
    result_rows = result_df.collect()
    assert_extra_columns_preserved(result_df, result_rows)
    assert_same_rows(
        extract_base_statistics(result_rows),
        [compute_statistics_naive(*row) for row in rows],
    )
    assert all(
        row.log_ratio == 0 and row.kept != row.base_failed for row in result_rows
    )
    assert not re.search("Python|Arrow(?!Table)", get_query_plan(result_df))


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a c"), (2, "a c"), (None, "b")])
    result_rows = (
        score_quality(docs_df, create_trusted_df(spark, 1, 1, None, 77))
        .select("doc_id", "log_ratio")
        .collect()
    )

    def log_ratio(trusted_count, raw_count):
        return math.log((trusted_count * 10 / 3 + 20) / (raw_count + 20))

    expected = {
        1: (log_ratio(1, 3) + log_ratio(1, 2) + log_ratio(1, 1)) / 3,
        2: (log_ratio(1, 3) + 2 * log_ratio(0, 2)) / 3,
    }
    assert len(result_rows) == 4
    assert dict(result_rows) == pytest.approx(
        expected | {None: log_ratio(1, 2)}, abs=1e-6
    )


def test_drops_out_of_distribution_text_that_passes_base_rules(spark):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200, 300), "mine") for doc_id in range(40)
    ]
    # Synthetic garbled copies of the clean documents.
    garbled_rows = [
        (100 + doc_id, text.replace(" ", "$$$ "), "mine")
        for doc_id, text, _ in clean_rows[:4]
    ]
    result_df = drop_low_quality(
        documents(spark, clean_rows + garbled_rows, "kept string"),
        create_trusted_df(spark, *range(15)),
    )
    assert_same_rows(result_df.select("doc_id", "text", "kept"), clean_rows)


def test_query_computes_exact_statistics_and_agrees_with_labels(spark, medium_extract):
    result_rows = quality_verdicts(spark, medium_extract).collect()
    rows = read_input_rows(medium_extract, "documents", "doc_id", "text")
    assert_same_rows(
        extract_base_statistics(result_rows),
        [compute_statistics_naive(*row) for row in rows],
    )
    labels = dict(read_input_rows(medium_extract, "labels", "doc_id", "quality"))
    label_matches = [
        row.kept == labels[row.doc_id]
        for row in result_rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(label_matches) >= 0.98 * len(label_matches)
