"""Tests for the three reports and the CLI, using small synthetic files with hand-computed expected results."""

import re
from pathlib import Path

import pytest

from tests.support import assert_same_rows, create_df, collect_rows, write_file
from wattloom.cli import main, discover_queries
from wattloom.plans import gold, queries

DEMAND = [
    "2024-07-01 00:05:00,R1,17500",
    "2024-07-01 00:10:00,R1,15000",
    "2024-07-01 00:15:00,R1,-5.5",
    "2024-07-02 00:00:00,R1,0",
    "2024-07-01 00:05:00,R2,",
    "2024-07-01 00:10:00,R2,100",
    "2024-07-01 00:10:00,R3,n.a.",
    "2024-07-01 00:15:00,,50",
    "not-a-time,R1,60",
]
DISPATCH = [
    "2024-07-01 00:05:00,D1,R1,12,,WIND",
    "2024-07-01 00:10:00,D1,R1,12,,WIND",
    "2024-07-01 00:05:00,D3,R1,6,,HYDRO",
    "2024-07-01 00:05:00,D2,R1,6,,OTHER",
    "2024-07-01 00:05:00,D4,R2,10,,",
    "2024-07-01 00:05:00,D5,R3,0,,WIND",
    "not-a-time,D1,R2,1.2,,",
]
GENERATORS = [
    "D1,S1,WIND,R9,24,O1",
    "D2,S2,OTHER,R9,0,O1",
    "D3,S3,HYDRO,R9,6,O2",
    "D5,S5,WIND,R9,10,O3",
]


@pytest.fixture(scope="module")
def paths(tmp_path_factory):
    folder = tmp_path_factory.mktemp("feeds")
    for name, lines in {
        "dispatch": DISPATCH,
        "demand": DEMAND,
        "generators": GENERATORS,
    }.items():
        write_file(folder / name / "feed.csv", "header", *lines)
    return {
        "dispatch": f"{folder}/dispatch",
        "demand": f"{folder}/demand",
        "generators": f"{folder}/generators/feed.csv",
    }


def test_generation_shares_are_null_when_total_is_zero_within_rounding_error(spark):
    rows = [("R1", "WIND", 0.1), ("R1", "HYDRO", 0.2), ("R1", "BATTERY", -0.3)]
    totals_df = gold.fuel_totals(
        create_df(spark, rows, "region_id string, fuel_type string, dispatch_mw double")
    )
    assert collect_rows(gold.generation_mix(totals_df)) == [
        ("R1", "BATTERY", None),
        ("R1", "RENEWABLES", None),
    ]


@pytest.mark.parametrize(
    ("query", "report"),
    [
        (queries.region_price_summary, gold.PRICE_SUMMARY),
        (queries.generation_mix_by_fuel_type, gold.GENERATION_MIX),
        (queries.top_10_generators, gold.TOP_GENERATORS),
    ],
)
def test_reports_are_ordered_and_registered_as_views(
    spark, small_extract, query, report
):
    result = collect_rows(query(spark, small_extract))
    assert result == collect_rows(spark.sql(f"SELECT * FROM {report.view_name}"))


@pytest.mark.parametrize(
    ("command", "feeds", "shown"),
    [
        ("price-report", ["demand"], "8123.63"),
        ("mix-report", ["dispatch"], "83.33"),
        ("top-report", ["dispatch", "generators"], "0.83"),
        ("flow", ["dispatch", "demand", "generators"], "effective_to: timestamp"),
    ],
)
def test_commands_print_results(spark, paths, capsys, command, feeds, shown):
    main([command, *(f"--{feed}={paths[feed]}" for feed in feeds)])
    assert shown in capsys.readouterr().out


def test_cli_lists_named_query_and_writes_result_to_parquet(
    spark, small_extract, tmp_path, capsys
):
    main(["list"])
    assert "scd2_current: " in capsys.readouterr().out
    main(
        [
            "query",
            "scd2_current",
            f"--data={small_extract}",
            f"--output={tmp_path}/result",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        queries.scd2_current(spark, small_extract),
    )


def test_audit_command_validates_landing_zone_files(spark, tmp_path):
    write_file(tmp_path / "raw/market/region_demand/a.csv", "header", "", *DEMAND)
    main(["audit", f"--landing={tmp_path}", f"--output={tmp_path}/audit"])
    assert collect_rows(spark.read.parquet(f"{tmp_path}/audit")) == [
        ("region_demand", "raw/market/region_demand/a.csv", False, 9, 1, 9, 0, 1)
    ]


def test_documented_queries_match_discovered_queries():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == sorted(
        discover_queries()
    )
