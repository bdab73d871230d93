"""Tests for the strict string parsers. The malformed values are synthetic."""

from pyspark.sql import functions as F

from tests.support import parse_datetime, day, create_df, collect_rows
from wattloom.functions.parsing import (
    folder_date,
    is_blank,
    parse_number,
    parse_time,
    split_fields,
)
from wattloom.functions.rounding import round_half_up


def apply_parser(spark, parser, inputs, data_type="string"):
    input_df = create_df(spark, [(value,) for value in inputs], f"given {data_type}")
    return dict(collect_rows(input_df.select("given", parser(F.col("given")))))


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid_values = [
        None,
        "",
        "2025",
        "2025-01-01",
        "2025-02-29 00:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 00:00:60",
        "0000-01-01 00:00:00",
        "2025-01-01t00:00:00",
        "2025-01-01 00:00:00Z",
        "2025-01-01 00:00:00\n",
        " 2025-01-01 00:00:00",
    ]
    expected = {
        "2024-02-29 23:59:59": parse_datetime("2024-02-29 23:59:59"),
        "2025-01-01T00:05:17": parse_datetime("2025-01-01 00:05:17"),
        **dict.fromkeys(invalid_values),
    }
    assert apply_parser(spark, parse_time, expected) == expected


def test_parse_number_accepts_only_decimal_and_scientific_notation(spark):
    invalid_values = [
        None,
        "",
        " 1",
        "1 ",
        "1.",
        ".5",
        "1,204.5",
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "0x10",
        "1e",
        "-",
        "٣",
    ]
    expected = {
        "0": 0.0,
        "-12.5": -12.5,
        "+007": 7.0,
        "1.5E-2": 0.015,
        "3e2": 300.0,
        **dict.fromkeys(invalid_values),
    }
    assert apply_parser(spark, parse_number, expected) == expected


def test_fields_split_at_commas_outside_quotes(spark):
    expected = {
        "a, b ,": ["a", " b ", ""],
        ',"x,y",': ["", "x,y", ""],
        '"say ""hi""",""': ['say "hi"', ""],
        '"a\\",b': ["a\\", "b"],
        'a,"never closed,b': ["a", '"never closed,b'],
        '"q",' * 50_000: ["q"] * 50_000 + [""],
    }
    assert apply_parser(spark, split_fields, expected) == expected


def test_is_blank_matches_only_empty_or_all_space_strings(spark):
    expected = {"": True, "   ": True, "\t": False, " , ": False}
    assert apply_parser(spark, is_blank, expected) == expected


def test_folder_date_requires_valid_date_in_immediate_parent_directories(spark):
    expected = {
        "raw/2025/01/06/a.csv": day("2025-01-06"),
        "2024/02/29/a.csv": day("2024-02-29"),
        **dict.fromkeys(
            [
                "raw/2025/02/30/a.csv",
                "2025/01/06/more/a.csv",
                "x2025/01/06/a.csv",
                "a.csv",
            ]
        ),
    }
    assert apply_parser(spark, folder_date, expected) == expected


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        8.2 / 32 * 100: 25.63,
        -0.125: -0.13,
        0.124999: 0.12,
        1e15: 1e15,
        None: None,
    }
    assert apply_parser(spark, round_half_up, expected, "double") == expected
