"""Tests for casting, filtering and deduplicating bronze rows."""

from itertools import combinations

from tests.support import assert_same_rows, parse_datetime, day, create_df, collect_rows
from wattloom.market_data import Extract
from wattloom.operators.conform import (
    clean_intervals,
    rejection_reason,
    get_valid_intervals,
)
from wattloom.operators.dedupe import merge_and_classify
from wattloom.schemas import DISPATCH
from wattloom.session import settings


def bronze(spark, *rows):
    bronze_rows = [
        (*fields, day("2025-01-02"), "a.csv", parse_datetime(ingested_at))
        for *fields, ingested_at in rows
    ]
    return create_df(spark, bronze_rows, DISPATCH.bronze_schema)


def test_correction_replaces_entire_row_including_nulls(spark):
    bronze_df = bronze(
        spark,
        ("2025-01-01 00:00:00", "U1", "R1", 50.0, 60.0, "WIND", "2025-01-02 04:00"),
        ("2025-01-01T00:00:00", "U1", None, None, 5.0, None, "2025-01-02 05:00"),
    )
    assert collect_rows(clean_intervals(bronze_df, DISPATCH)) == [
        (
            parse_datetime("2025-01-01"),
            day("2025-01-01"),
            "U1",
            None,
            None,
            5.0,
            None,
            parse_datetime("2025-01-02 05:00"),
        )
    ]


def test_deduplication_breaks_ties_within_a_load_by_greatest_values(spark):
    bronze_df = bronze(
        spark,
        ("2025-01-01 00:00:00", "U1", "R9", None, 99.0, "WIND", "2025-01-02"),
        ("2025-01-01 00:00:00", "U1", "R1", -5.0, 1.0, None, "2025-01-02"),
        ("2025-01-01 00:00:00", "U1", "R1", -5.0, 1.0, "HYDRO", "2025-01-02"),
    )
    assert collect_rows(
        clean_intervals(bronze_df, DISPATCH).select(*DISPATCH.values)
    ) == [("R1", -5.0, 1.0, "HYDRO")]


def test_column_pruning_does_not_change_deduplicated_rows(spark, awkward_extract):
    extract = Extract(spark, awkward_extract)
    for value_columns in combinations(DISPATCH.values, 2):
        projected_df = extract.dispatch(*value_columns)
        assert_same_rows(projected_df, extract.dispatch().select(*projected_df.columns))


def test_every_row_is_valid_or_has_rejection_reason(spark, awkward_extract):
    bronze_df = Extract(spark, awkward_extract).bronze(DISPATCH)
    rejected_count = bronze_df.filter(rejection_reason(DISPATCH).isNotNull()).count()
    assert (
        0
        < rejected_count
        == bronze_df.count() - get_valid_intervals(bronze_df, DISPATCH).count()
    )


def test_results_are_independent_of_initial_session_timezone(spark, awkward_extract):
    expected = collect_rows(Extract(spark, awkward_extract).dispatch())
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_same_rows(Extract(spark, awkward_extract).dispatch(), expected)


def test_merge_classifies_change_type_for_each_incoming_key(spark):
    schema = "key string, load int, value double"
    existing_df = create_df(
        spark,
        [("alone", 1, 1.0), ("resent", 1, None), ("fixed", 1, 1.0), ("stale", 5, 1.0)],
        schema,
    )
    incoming_df = create_df(
        spark,
        [("new", 2, None), ("resent", 2, None), ("fixed", 2, None), ("stale", 2, 9.0)],
        schema,
    )
    assert_same_rows(
        merge_and_classify(
            existing_df, incoming_df, ["key"], ["load", "value"], ["value"]
        ),
        [
            ("alone", 1, 1.0, None),
            ("new", 2, None, "insert"),
            ("resent", 2, None, "unchanged"),
            ("fixed", 2, None, "update"),
            ("stale", 5, 1.0, "unchanged"),
        ],
    )
