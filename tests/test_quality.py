"""Tests for the data quality checks, using small synthetic tables with hand-computed expected results."""

from datetime import timedelta
from random import Random

from tests.support import (
    OPEN_END_TIMESTAMP,
    assert_same_rows,
    parse_datetime,
    day,
    create_df,
    collect_rows,
)
from wattloom.operators.conform import clean_intervals
from wattloom.quality import deliveries, history
from wattloom.schemas import DISPATCH, HISTORY_SCHEMA


def hour(number):
    return parse_datetime("2025-01-01") + timedelta(hours=number)


def versions(spark, *rows):
    """Build a history DataFrame from (duid, owner, start hour, end hour) tuples. An end of None is open-ended."""
    history_rows = [
        (
            duid,
            "S",
            "R1",
            "WIND",
            owner,
            1.0,
            hour(start),
            OPEN_END_TIMESTAMP if end is None else hour(end),
        )
        for duid, owner, start, end in rows
    ]
    return create_df(spark, history_rows, HISTORY_SCHEMA)


def bronze(spark, *rows):
    """Build a bronze dispatch DataFrame from (duid, timestamp, dispatch_mw, ingestion_date) tuples."""
    bronze_rows = [
        (
            timestamp,
            duid,
            "R1",
            dispatch_mw,
            99.0,
            "WIND",
            day(ingestion_date),
            "a.csv",
            parse_datetime(ingestion_date),
        )
        for duid, timestamp, dispatch_mw, ingestion_date in rows
    ]
    return create_df(spark, bronze_rows, DISPATCH.bronze_schema)


def test_flags_both_overlapping_versions_but_not_adjacent_versions(spark):
    history_df = versions(
        spark,
        *[
            ("A", "long", 0, 10),
            ("A", "inside", 1, 2),
            ("A", "later", 8, 12),
            ("A", "touching", 12, 13),
        ],
        *[("B", "copy", 0, 1)] * 2,
        *[("C", "fine", 0, 9), ("C", "reversed", 5, 4), (None, "nameless", 0, 1)],
    )
    assert_same_rows(
        history.find_invalid_versions(history_df).drop("effective_to"),
        [
            *[("A", hour(start), "overlap", 1) for start in (0, 1, 8)],
            ("B", hour(0), "overlap", 2),
            ("C", hour(5), "empty_window", 1),
            (None, hour(0), "null_duid", 1),
        ],
    )


def test_resolve_overlaps_splits_version_around_nested_version(spark):
    resolved_df = history.resolve_overlaps(
        versions(spark, ("A", "Acme", 0, None), *[("A", "Bolt", 2, 3)] * 2)
    )
    assert_same_rows(
        resolved_df.select("owner", "effective_from", "effective_to"),
        [
            ("Acme", hour(0), hour(2)),
            ("Bolt", hour(2), hour(3)),
            ("Acme", hour(3), OPEN_END_TIMESTAMP),
        ],
    )


def test_resolve_overlaps_keeps_one_original_version_per_covered_timestamp(spark):
    rng = Random(8)
    starts = [rng.randrange(200) for _ in range(120)]
    history_df = versions(
        spark,
        *(
            (
                rng.choice("AAB"),
                str(index),
                start,
                start + rng.choice([-1, 0, 1, 1, 2, 3, 5, 30]),
            )
            for index, start in enumerate(starts)
        ),
    )
    original_rows = collect_rows(history_df)
    resolved_rows = collect_rows(history.resolve_overlaps(history_df))

    def get_owners_as_of(rows, duid, timestamp):
        return [
            owner
            for row_duid, _, _, _, owner, _, start, end in rows
            if row_duid == duid and start <= timestamp < end
        ]

    for duid in "AB":
        for timestamp in map(hour, range(-1, 240)):
            original_owners = get_owners_as_of(original_rows, duid, timestamp)
            resolved_owners = get_owners_as_of(resolved_rows, duid, timestamp)
            assert len(resolved_owners) == min(len(original_owners), 1)
            assert set(resolved_owners) <= set(original_owners)


def test_reports_unmatched_dispatch_reasons_and_suggests_matches_for_misspelled_ids(
    spark,
):
    unit_hours = [("U1", 0), ("U1", 1), ("U1", 2), ("u1 ", 1), ("u1 ", 2), ("U9", 1)]
    dispatch_df = clean_intervals(
        bronze(
            spark, *((duid, str(hour(n)), 12.0, "2025-01-02") for duid, n in unit_hours)
        ),
        DISPATCH,
    )
    history_df = versions(spark, *[("U1", "Acme", 1, 2)] * 2)
    assert_same_rows(
        history.find_unmatched_dispatch(dispatch_df, history_df).select(
            "duid", "reason", "dispatch_mwh"
        ),
        [
            ("U1", "before_first_version", 1.0),
            ("U1", "not_listed_then", 1.0),
            ("u1 ", "unknown_unit", 2.0),
            ("U9", "unknown_unit", 1.0),
        ],
    )
    assert_same_rows(
        history.find_misspelled_unit_ids(dispatch_df, history_df),
        [("u1 ", 2, hour(1), hour(2), 2.0, "U1", 1)],
    )


def test_corrections_are_compared_with_previously_ingested_values(spark):
    first_interval = "2025-01-01 12:00:00"
    second_interval = "2025-01-01 12:05:00"
    bronze_df = bronze(
        spark,
        *[
            ("U1", first_interval, 24.0, "2025-01-02"),
            ("U1", first_interval, 36.0, "2025-01-03"),
            ("U1", first_interval, 36.0, "2025-01-04"),
        ],
        *[
            ("U1", second_interval, 48.0, "2025-01-02"),
            ("U1", second_interval, None, "2025-01-03"),
        ],
        ("U2", first_interval, 12.0, "2025-01-04"),
    )
    assert_same_rows(
        deliveries.summarize_dispatch_corrections(bronze_df).drop("dispatch_date"),
        [(day("2025-01-03"), 2, 2, -3.0, 5.0), (day("2025-01-04"), 1, 0, 0.0, 0.0)],
    )


def test_gap_detection_spans_days_and_ignores_unaligned_timestamps(spark):
    timestamps = [
        "2024-12-31 23:40:00",
        "2024-12-31T23:50:00",
        "2025-01-01 12:00:07",
        "2025-01-02 00:00:00",
    ]
    bronze_df = bronze(
        spark, *(("U1", timestamp, None, "2025-01-03") for timestamp in timestamps * 2)
    )
    assert_same_rows(
        deliveries.missing_intervals(bronze_df, DISPATCH),
        [
            (
                "U1",
                parse_datetime("2024-12-31 23:45"),
                parse_datetime("2024-12-31 23:45"),
                1,
            ),
            (
                "U1",
                parse_datetime("2024-12-31 23:55"),
                parse_datetime("2025-01-01 23:55"),
                289,
            ),
        ],
    )
