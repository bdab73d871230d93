"""Generators for small tables dominated by edge cases. All rows, including corrupt ones, are synthetic.

Duplicate keys are common, timestamps cluster around midnight and may not align with interval boundaries,
load timestamps may disagree with ingestion dates, and any source column may be null.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from tests.support import OPEN_END_TIMESTAMP
from wattloom.schemas import DEMAND, DISPATCH, GENERATORS, HISTORY_NAME, Feed

# The last two values of UNITS and REGIONS sort in opposite orders by code point and by UTF-16 code unit.
UNITS = ["U1", "U1", "U1", "U2", "U3", "U4", "u1", " U1", "", None, "Ｕ", "\U0001d414"]
REGIONS = ["R1", "R1", "R1", "R2", "r1", "", None, "Ｒ", "\U0001d411"]
FUELS = [
    "WIND",
    "WIND",
    "SOLAR_UTILITY",
    "HYDRO",
    "BLACK_COAL",
    "wind",
    "RENEWABLES",
    None,
]
STATIONS = ["North", "North", "South", "East", "", None]
OWNERS = ["Acme", "Acme", 'Bolt, "Green" Ltd', "Énergie 電力", None]
POWERS = [0.0, 0.0, 10.0, 10.0, 20.25, 30.0, 31.0, 70.0, -5.5, None]
PRICES = [
    -1000.0,
    -0.5,
    -0.5,
    -20.0,
    0.0,
    45.25,
    45.5,
    90.0,
    17499.75,
    17500.0,
    17500.0,
    17600.0,
    None,
]
CAPACITIES = [25.0, 25.0, 60.0, 0.0, -3.0, None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "pending",
    "2025-02-30 00:00:00",
    "2025-01-01 24:00:00",
    "2025-01-01 00:00:60",
    "2025-01-01 00:05",
    "2025-01-01 00:05:00.0",
    "2025-01-01 00:05:00 ",
    "2025-1-1 0:5:0",
    "01/01/2025 00:05",
]
INVALID_NUMBERS = [
    "N/A",
    '"1,204.5"',
    " 7",
    "NaN",
    "Infinity",
    "5.",
    ".5",
    "1d",
    "0x10",
    "1e",
    "+1.5e2",
    "٣",
]
BASE_TIMESTAMPS = [
    datetime(2024, 1, 1),
    datetime(2024, 12, 26),
    *(datetime(2025, 1, day) for day in (1, 2, 2, 3, 5)),
]
LOAD_DATES = [
    date(2024, 12, 30),
    date(2024, 12, 31),
    *(date(2025, 1, day) for day in (1, 2, 2, 4, 5)),
]


def _random_timestamp_string(rng: Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(INVALID_TIMESTAMPS)
    offset_seconds = 300 * rng.randint(-5, 5) + rng.choice(
        [0] * 14 + [17, 35 * 60, 8 * 3600, 14 * 3600]
    )
    return (rng.choice(BASE_TIMESTAMPS) + timedelta(seconds=offset_seconds)).isoformat(
        rng.choice("  T")
    )


def _random_record(rng: Random, feed: Feed) -> tuple:
    choice = rng.choice
    if feed is DISPATCH:
        return (
            _random_timestamp_string(rng),
            choice(UNITS),
            choice(REGIONS),
            choice(POWERS),
            choice(POWERS),
            choice(FUELS),
        )
    if feed is DEMAND:
        return (
            _random_timestamp_string(rng),
            choice(REGIONS),
            choice(PRICES),
            choice(POWERS),
            choice(POWERS),
        )
    return (
        choice(UNITS),
        choice(STATIONS),
        choice(FUELS),
        choice(REGIONS),
        choice(CAPACITIES),
        choice(OWNERS),
    )


def _random_lineage(rng: Random, ingestion_date: date) -> tuple:
    ingested_at = datetime.combine(ingestion_date, time(4)) + timedelta(
        hours=rng.choice([0, 0, 0, 1, -60])
    )
    return (
        ingestion_date,
        f"{ingestion_date:%Y/%m/%d}/{rng.choice('ab')}.csv",
        ingested_at,
    )


def _generate_bronze_rows(rng: Random, feed: Feed, num_rows: int) -> list[tuple]:
    rows = [
        (*_random_record(rng, feed), *_random_lineage(rng, rng.choice(LOAD_DATES)))
        for _ in range(num_rows)
    ]
    return rows + rng.sample(rows, num_rows // 10)


def _generate_snapshots_and_history(rng: Random) -> tuple[list[tuple], list[tuple]]:
    """Generate snapshots that mostly match the current versions, and an SCD2 history with data quality issues."""
    units = [*dict.fromkeys(UNITS), *(f"G{index}" for index in range(25))]
    base_records = {
        unit: (unit, *_random_record(rng, GENERATORS)[1:])
        for unit in units
        if unit != "U4"
    }
    snapshots = [
        (
            None,
            "North",
            "WIND",
            "R1",
            1.0,
            "Acme",
            *_random_lineage(rng, date(2025, 1, 3)),
        )
    ]
    for day in (1, 2, 4, 5):
        for unit, record in base_records.items():
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                source_record = (
                    record
                    if rng.random() < 0.75
                    else (unit, *_random_record(rng, GENERATORS)[1:])
                )
                snapshots.append(
                    (*source_record, *_random_lineage(rng, date(2025, 1, day)))
                )

    def random_timestamp() -> datetime:
        return rng.choice([*BASE_TIMESTAMPS, datetime(2024, 6, 1)]) + timedelta(
            minutes=5 * rng.randint(-2, 2)
        )

    def make_history_row(
        record: tuple, valid_from: datetime, valid_to: datetime
    ) -> tuple:
        unit, station, fuel, region, capacity, owner = record
        return unit, station, region, fuel, owner, capacity, valid_from, valid_to

    history = [
        make_history_row(record, random_timestamp(), OPEN_END_TIMESTAMP)
        for record in base_records.values()
        if rng.random() < 0.85
    ]
    history += [
        make_history_row(
            _random_record(rng, GENERATORS), random_timestamp(), random_timestamp()
        )
        for _ in range(25)
    ]
    history = [row for row in history if row[0] != "U4"]
    return snapshots, history + rng.sample(history, 5)


def _generate_raw_lines(
    rng: Random, feed: Feed, paths: list[str], lines_per_file: int
) -> list[tuple]:
    def format_csv_field(value) -> str:
        if isinstance(value, float) and rng.random() < 0.1:
            return rng.choice(INVALID_NUMBERS)
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or rng.random() < 0.1
            else text
        )

    def random_csv_line() -> str:
        if rng.random() < 0.05:
            return rng.choice(
                ["", "   ", "# end of file", ",,,,,,,,", "x" * 20_000, 'a,"b",' * 5_000]
            )
        fields = [*map(format_csv_field, _random_record(rng, feed)), "extra"]
        return ",".join(
            fields[: rng.choice([2, 4, len(fields), *[len(fields) - 1] * 12])]
        )

    header = ",".join(feed.fields)
    rows = [(f"{feed.landing_folder}/only_header.csv", 1, header, datetime(2025, 1, 6))]
    for path in paths:
        lines = [
            rng.choice([header, header, header.upper(), "junk"]),
            *(random_csv_line() for _ in range(lines_per_file)),
        ]
        landed_at = datetime(2025, 1, rng.choice([2, 6, 7]), 4)
        rows += [
            (path, line_number, line, landed_at + timedelta(microseconds=line_number))
            for line_number, line in enumerate(lines, 1)
        ]
    rng.shuffle(rows)
    return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate rows for every table in an extract, keyed by table name."""
    rng = Random(seed)
    snapshots, history = _generate_snapshots_and_history(rng)
    tables = {GENERATORS.bronze_name: snapshots, HISTORY_NAME: history}
    relative_paths = [
        "2025/01/06/a.csv",
        "2025/01/06/b c+%41é.csv",
        "2025/01/07/a.csv",
        "2025/02/30/a.csv",
        "odd [1]/a.csv",
    ]
    for feed in (DISPATCH, DEMAND):
        tables[feed.bronze_name] = _generate_bronze_rows(rng, feed, 1500)
        tables[feed.lines_name] = _generate_raw_lines(
            rng, feed, [f"{feed.landing_folder}/{path}" for path in relative_paths], 120
        )
    tables[GENERATORS.lines_name] = _generate_raw_lines(
        rng, GENERATORS, ["raw/reference/a.csv", "raw/reference/b.csv"], 12
    )
    return tables
