"""Tests against hand-computed results for ties, nulls, division by zero and day boundaries. All rows are synthetic.

Power values are multiples of 12 MW, which equals 1 MWh per interval.
"""

import pytest

from tests.expected import QUERIES
from tests.support import (
    OPEN_END_TIMESTAMP,
    assert_same_rows,
    parse_datetime,
    day,
    write_extract,
)

EVE = day("2024-12-31")
NEW_YEAR = day("2025-01-01")
SECOND = day("2025-01-02")
LAST = parse_datetime("2024-12-31 23:55")
MIDNIGHT = parse_datetime("2025-01-01 00:00")
NEXT = parse_datetime("2025-01-01 00:05")
CAP = 17500.0


def sent(interval_datetime, *values, on=NEW_YEAR):
    return str(interval_datetime), *values, on, "a.csv", parse_datetime(str(on))


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("by-hand"),
        unit_dispatch_raw=[
            sent(LAST, "W", "A", 0.0, 24.0, "WIND"),
            sent(MIDNIGHT, "W", "A", 99.0, 36.0, "WIND"),
            sent(MIDNIGHT, "W", "A", 36.0, 24.0, "WIND", on=SECOND),
            sent(NEXT, "W", "A", 12.0, 36.0, "WIND"),
            sent(LAST, "G", "A", 24.0, 48.0, None),
            sent(MIDNIGHT, "G", "A", 36.0, 48.0, None),
            sent(NEXT, "G", "A", -12.0, 36.0, None),
            sent(NEXT, "X", "B", None, None, "DIESEL"),
            sent("soon", "X", "B", 12.0, 12.0, "DIESEL"),
        ],
        region_demand_raw=[
            sent(LAST, "A", -10.0, 48.0, 25.0),
            sent(MIDNIGHT, "A", CAP, 84.0, 73.5),
            sent(NEXT, "A", CAP + 1, 84.0, None),
            sent(NEXT, "A", None, 84.0, None, on=SECOND),
            sent(MIDNIGHT, "B", CAP, 12.0, 5.0),
            sent(NEXT, "B", -CAP, -12.0, None),
        ],
        reference_generators_scd2=[
            (
                "W",
                "Hill",
                "A",
                "WIND",
                "Old",
                10.0,
                parse_datetime("2024-12-01"),
                MIDNIGHT,
            ),
            ("W", "Hill", "A", "WIND", "Acme", 40.0, MIDNIGHT, OPEN_END_TIMESTAMP),
            (
                "G",
                "Creek",
                "A",
                "GAS_OCGT",
                None,
                None,
                parse_datetime("2024-12-01 00:05"),
                OPEN_END_TIMESTAMP,
            ),
            ("X", "Shed", "B", "DIESEL", "Acme", 5.0, MIDNIGHT, OPEN_END_TIMESTAMP),
            ("X", "Shed", "B", "DIESEL", "Acme", 7.0, NEXT, OPEN_END_TIMESTAMP),
            ("Y", "Plan", "B", "DIESEL", "Acme", None, NEXT, OPEN_END_TIMESTAMP),
        ],
    )


DECEMBER = day("2024-12-01")
EXPECTED = {
    "unit_spot_revenue": [
        ("W", EVE, 1, 0, 0.0, 0.0),
        ("W", NEW_YEAR, 2, 1, 4.0, 3 * CAP),
        ("G", EVE, 1, 0, 2.0, -20.0),
        ("G", NEW_YEAR, 2, 1, 2.0, 3 * CAP),
        ("X", NEW_YEAR, 1, 0, None, None),
    ],
    "fuel_capture_price": [
        ("A", "WIND", 3.0, CAP, 8745.0, CAP / 8745),
        ("A", None, 5.0, 10496.0, 8745.0, 10496 / 8745),
    ],
    "price_by_renewable_share": [("A", 0, 1, -10.0, 1, 0), ("A", 50, 1, CAP, 0, 1)],
    "regional_supply_reconciliation": [
        ("A", EVE, 1, 0, 0, 0, 2.0, 25 / 12),
        ("A", NEW_YEAR, 1, 1, 0, 1, 6.0, 6.125),
        ("B", NEW_YEAR, 0, 0, 1, 0, None, None),
    ],
    "daily_reserve_margin": [
        ("A", EVE, LAST, 72.0, 48.0, 24.0, -10.0, 0),
        ("A", NEW_YEAR, MIDNIGHT, 72.0, 84.0, -12.0, CAP, 2),
    ],
    "renewable_curtailment": [
        ("A", "WIND", EVE, 2.0, 2.0, 2.0, 100.0),
        ("A", "WIND", NEW_YEAR, 5.0, 2.0, 0.0, 40.0),
    ],
    "pivotal_owners": [("A", "Old", 1, 0, 0, 1.0), ("A", "Acme", 2, 2, 1, 36 / 84)],
    "daily_price_and_demand": [
        ("A", EVE, 1, -10.0, -10.0, 4.0, 48.0, LAST),
        ("A", NEW_YEAR, 2, CAP, CAP, 14.0, 84.0, MIDNIGHT),
        ("B", NEW_YEAR, 2, 0.0, None, 0.0, 12.0, MIDNIGHT),
    ],
    "half_hour_prices": [
        (
            "A",
            parse_datetime("2024-12-31 23:30"),
            1,
            1,
            -10.0,
            -10.0,
            -10.0,
            -10.0,
            -10.0,
            48.0,
        ),
        ("A", MIDNIGHT, 2, 1, CAP, CAP, CAP, CAP, CAP, 84.0),
        ("B", MIDNIGHT, 2, 2, CAP, -CAP, -CAP, CAP, 0.0, 0.0),
    ],
    "interregional_price_spread": [
        (LAST, 1, -10.0, -10.0, "A", "A", 0.0, 0, 1),
        (MIDNIGHT, 2, CAP, CAP, "A", "A", 0.0, 2, 0),
        (NEXT, 1, -CAP, -CAP, "B", "B", 0.0, 0, 1),
    ],
    "price_summary_restatements": [
        (NEW_YEAR, "A", 3, 34991 / 3, -10.0, CAP + 1, 2, 1),
        (SECOND, "A", 3, 8745.0, -10.0, CAP, 1, 1),
        (NEW_YEAR, "B", 2, 0.0, -CAP, CAP, 1, 1),
        (SECOND, "B", 2, 0.0, -CAP, CAP, 1, 1),
    ],
    "owner_market_share": [
        ("A", "Acme", 1, 4.0, 400 / 9, (400 / 9) ** 2),
        ("A", None, 1, 5.0, 500 / 9, (400 / 9) ** 2),
    ],
    "top_stations_per_region": [("A", 1, "Creek", 1, 4.0), ("A", 2, "Hill", 1, 4.0)],
    "monthly_energy_rollup": [
        ("category", DECEMBER, "A", "RENEWABLES", 1, 1, 0.0),
        ("category", DECEMBER, "A", None, 1, 1, 2.0),
        ("category", NEW_YEAR, "A", "RENEWABLES", 2, 1, 4.0),
        ("category", NEW_YEAR, "A", None, 2, 1, 2.0),
        ("category", NEW_YEAR, "B", "DIESEL", 1, 1, None),
        ("region", DECEMBER, "A", None, 2, 2, 2.0),
        ("region", NEW_YEAR, "A", None, 4, 2, 6.0),
        ("region", NEW_YEAR, "B", None, 1, 1, None),
        ("month", DECEMBER, None, None, 2, 2, 2.0),
        ("month", NEW_YEAR, None, None, 5, 3, 6.0),
        ("total", None, None, None, 7, 3, 8.0),
    ],
    "time_of_day_fuel_profile": [
        ("A", "WIND", 23, 1, 0.0, 0.0, 0.0),
        ("A", "WIND", 0, 2, 24.0, 12.0, 36.0),
        ("A", None, 23, 1, 24.0, 24.0, 24.0),
        ("A", None, 0, 2, 12.0, -12.0, 36.0),
    ],
    "unit_ramp_rates": [
        ("W", 2, 36.0, -24.0, 30.0, 1, 0),
        ("G", 2, 12.0, -48.0, 30.0, 0, 1),
    ],
    "dispatch_limit_breaches": [("W", MIDNIGHT, 36.0, 24.0, 40.0, True, False)],
    "idle_generators": [("X", 7.0, None, True), ("Y", None, None, False)],
    "fleet_capacity_by_month": [
        (DECEMBER, "A", "WIND", 1, 10.0),
        (NEW_YEAR, "A", "WIND", 1, 40.0),
        (NEW_YEAR, "A", "GAS_OCGT", 1, None),
        (NEW_YEAR, "B", "DIESEL", 1, 5.0),
    ],
    "delivery_profile": [
        ("unit_dispatch_raw", NEW_YEAR, 1, 2, 1, 0, 2, 0),
        ("unit_dispatch_raw", NEW_YEAR, 0, 5, 1, 1, 5, 0),
        ("unit_dispatch_raw", NEW_YEAR, None, 1, 1, 0, 0, 0),
        ("unit_dispatch_raw", SECOND, 1, 1, 1, 0, 0, 1),
        ("region_demand_raw", NEW_YEAR, 1, 1, 1, 0, 1, 0),
        ("region_demand_raw", NEW_YEAR, 0, 4, 1, 0, 4, 0),
        ("region_demand_raw", SECOND, 1, 1, 1, 1, 0, 1),
    ],
    "layer_reconciliation": [
        (EVE, 2, 0, 0, 2, 0, 2, True),
        (NEW_YEAR, 6, 0, 1, 5, 0, 6, False),
        (None, 1, 1, 0, 0, 0, 0, True),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_results(spark, extract, name):
    assert_same_rows(QUERIES[name](spark, extract), EXPECTED[name])


def test_interpolates_gaps_up_to_limit_and_across_midnight(spark, tmp_path):
    readings = {
        "2024-12-31 23:52:30": 10.0,
        "2025-01-01 00:00:00": None,
        "2025-01-01 00:02:30": 50.0,
    }
    readings |= {
        "2025-01-01 00:12:31": 0.0,
        "2025-01-01 00:30:00": 7.0,
        "2025-01-01 00:40:00": 9.0,
    }
    rows = [
        sent(timestamp, "A", 1.0, demand_mw, 1.0)
        for timestamp, demand_mw in readings.items()
    ]
    filled_df = QUERIES["gap_filled_demand"](
        spark, write_extract(tmp_path, region_demand_raw=rows), max_gap_minutes=10
    )
    assert_same_rows(
        filled_df.drop("region_id"),
        [
            (LAST, 20.0, True),
            (MIDNIGHT, 40.0, True),
            (parse_datetime("2025-01-01 00:30"), 7.0, False),
            (parse_datetime("2025-01-01 00:35"), 8.0, True),
            (parse_datetime("2025-01-01 00:40"), 9.0, False),
        ],
    )
