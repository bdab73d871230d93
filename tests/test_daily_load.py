"""End-to-end warehouse tests over two days of synthetic deliveries, including crash recovery."""

import json
import os
from datetime import timezone
from uuid import uuid4

import pytest

from tests.support import (
    OPEN_END_TIMESTAMP,
    SimulatedCrash,
    assert_same_rows,
    parse_datetime,
    list_data_files,
    day,
    create_df,
    get_query_plan,
    collect_rows,
    stopping,
    write_file,
)
from wattloom.cli import main
from wattloom.market_data import Extract
from wattloom.plans import daily_load, queries
from wattloom.plans.bronze import get_latest_delivery
from wattloom.plans.daily_load import (
    bootstrap_warehouse,
    refresh_layers,
    run_daily_load,
)
from wattloom.plans.gold import PRICE_SUMMARY
from wattloom.plans.register import StaleSnapshotError
from wattloom.plans.warehouse import Warehouse
from wattloom.schemas import DEMAND, DISPATCH, GENERATORS
from wattloom.session import settings
from wattloom.sources.files import Folder, ProgressStore
from wattloom.sources.tables import DatePartitionedTable


def write_landing_file(landing, feed, file_name, landed_at, *records):
    path = landing / feed.landing_folder / file_name
    write_file(path, ",".join(feed.fields), *records)
    os.utime(
        path, (parse_datetime(landed_at).replace(tzinfo=timezone.utc).timestamp(),) * 2
    )


def land_first_day(landing):
    landed_at = "2025-01-06 04:00"
    dispatch_lines = [
        "2025-01-05 12:00:00,U1,R1,120,120,WIND",
        "2025-01-05 12:00:00,U2,R1,360,400,BLACK_COAL",
        "bad,U1",
    ]
    write_landing_file(
        landing, DISPATCH, "2025/01/06/a.csv", landed_at, *dispatch_lines
    )
    write_landing_file(
        landing,
        DEMAND,
        "2025/01/06/a.csv",
        landed_at,
        "2025-01-05 12:00:00,R1,17500,1,1",
    )
    write_landing_file(
        landing,
        GENERATORS,
        "g.csv",
        landed_at,
        "U1,Hill,WIND,R1,120,Acme",
        *["U2,Pit,BLACK_COAL,R1,720,Bolt"] * 2,
    )


def land_second_day(landing):
    """Write the second day's files: new rows, first-day corrections, a late-arriving file and an owner change."""
    landed_at = "2025-01-07 04:00"
    write_landing_file(
        landing,
        DISPATCH,
        "2025/01/07/a.csv",
        landed_at,
        "2025-01-07 00:00:00,U1,R1,24,120,WIND",
    )
    write_landing_file(
        landing,
        DISPATCH,
        "2025/01/06/late.csv",
        landed_at,
        "2025-01-05T12:00:00,U1,R1,96,120,WIND",
    )
    write_landing_file(
        landing,
        DEMAND,
        "2025/01/07/a.csv",
        landed_at,
        "2025-01-05 12:00:00,R1,50,1,1",
        "2025-01-06 12:00:00,R1,-10,1,1",
    )
    write_landing_file(
        landing,
        GENERATORS,
        "g.csv",
        landed_at,
        "U1,Hill,WIND,R1,120,Cell",
        "U2,Pit,BLACK_COAL,R1,720,Bolt",
    )


def assert_both_days_loaded(warehouse):
    def read_table(name):
        return warehouse.spark.table(warehouse.prefix + name)

    assert read_table("bronze.unit_dispatch_raw").count() == 5
    assert read_table("bronze.region_demand_raw").count() == 3
    assert_same_rows(
        read_table("silver.reference_generators_scd2").select(
            "owner", "effective_from", "effective_to"
        ),
        [
            ("Acme", parse_datetime("2024-01-01"), parse_datetime("2025-01-07")),
            ("Cell", parse_datetime("2025-01-07"), OPEN_END_TIMESTAMP),
            ("Bolt", parse_datetime("2024-01-01"), OPEN_END_TIMESTAMP),
        ],
    )
    assert collect_rows(read_table("gold.region_price_summary_v")) == [
        ("R1", 20.0, -10.0, 50.0, 0, 1)
    ]
    assert collect_rows(read_table("gold.generation_mix_by_fuel_type_v")) == [
        ("R1", "BLACK_COAL", 75.0),
        ("R1", "RENEWABLES", 25.0),
    ]
    assert collect_rows(read_table("gold.top_10_generators_by_dispatch_volume_v")) == [
        ("Pit", "Bolt", "BLACK_COAL", "R1", 30.0, 50.0),
        ("Hill", "Acme", "WIND", "R1", 8.0, 80.0),
        ("Hill", "Cell", "WIND", "R1", 2.0, 20.0),
    ]


@pytest.fixture
def prefix():
    return f"test_{uuid4().hex}_"


@pytest.fixture
def landing(tmp_path):
    land_first_day(tmp_path / "landing")
    return tmp_path / "landing"


@pytest.fixture
def run(spark, tmp_path, landing, prefix):
    return lambda: run_daily_load(spark, str(landing), f"{tmp_path}/warehouse", prefix)


def test_loads_two_days_and_rerun_without_new_files_is_noop(run, landing):
    initial_warehouse = run()
    assert (
        dict(collect_rows(initial_warehouse.row_counts()))[
            "silver.unit_dispatch_enriched_mv"
        ]
        == 2
    )
    land_second_day(landing)
    warehouse = run()
    assert_both_days_loaded(warehouse)
    assert collect_rows(
        warehouse.gold[PRICE_SUMMARY].between(date_to=day("2025-01-05"))
    ) == [("R1", 50.0, 50.0, 50.0, 0, 0)]

    files_before = list_data_files(warehouse.root)
    assert list_data_files(run().root) == files_before


def test_recovers_from_crash_before_each_checkpoint_write(
    spark, run, landing, monkeypatch
):
    run()
    land_second_day(landing)
    original_write = Folder.write_new_text
    attempted_steps = set()
    crash_count = 0

    def crash_on_first_attempt(folder, name, text):
        previous_state = ProgressStore(spark, folder.path).load()
        step = (
            folder.path,
            *sorted(
                key
                for key, value in json.loads(text).items()
                if previous_state.get(key) != value
            ),
        )
        if step not in attempted_steps:
            attempted_steps.add(step)
            raise SimulatedCrash(step)
        return original_write(folder, name, text)

    monkeypatch.setattr(Folder, "write_new_text", crash_on_first_attempt)
    while True:
        try:
            warehouse = run()
            break
        except SimulatedCrash:
            crash_count += 1
    assert crash_count > 10
    assert_both_days_loaded(warehouse)


def test_unmerged_snapshot_is_not_skipped_when_next_snapshot_arrives(run, landing):
    run()
    land_second_day(landing)
    with stopping(daily_load, "load_new_snapshot", after=True):
        run()
    write_landing_file(
        landing, GENERATORS, "g.csv", "2025-01-08 04:00", "U1,Hill,WIND,R1,120,Dyne"
    )
    owners = (
        run()
        .history.read()
        .filter("duid = 'U1'")
        .orderBy("effective_from")
        .select("owner")
    )
    assert collect_rows(owners) == [("Acme",), ("Cell",), ("Dyne",)]


def test_stale_snapshot_fails_run_without_blocking_next_run(run, landing):
    run()
    write_landing_file(
        landing, GENERATORS, "g.csv", "2025-01-01 04:00", "U1,Hill,WIND,R1,120,Stale"
    )
    with pytest.raises(StaleSnapshotError):
        run()
    write_landing_file(
        landing, GENERATORS, "g.csv", "2025-01-08 04:00", "U1,Hill,WIND,R1,120,Dyne"
    )
    assert_same_rows(
        run().history.read().filter("duid = 'U1'").select("owner"),
        [("Acme",), ("Dyne",)],
    )


def test_bootstrap_registers_partition_columns_and_is_idempotent(
    spark, small_extract, tmp_path, prefix
):
    extract = Extract(spark, small_extract)

    def build_warehouse():
        warehouse = Warehouse(spark, tmp_path, prefix)
        snapshot = get_latest_delivery(extract.bronze(GENERATORS))
        bootstrap_warehouse(
            warehouse, extract.bronze(DISPATCH), extract.bronze(DEMAND), snapshot
        )
        refresh_layers(warehouse)
        return warehouse

    table_names = build_warehouse().tables()
    files_before = list_data_files(str(tmp_path))
    assert list_data_files(build_warehouse().root) == files_before
    partition_columns = {
        name: [
            column.name
            for column in spark.catalog.listColumns(prefix + name)
            if column.isPartition
        ]
        for name in table_names
    }
    assert partition_columns == {
        "bronze.unit_dispatch_raw": ["ingestion_date"],
        "bronze.region_demand_raw": ["ingestion_date"],
        "bronze.reference_generators_raw": [],
        "silver.unit_dispatch_interval": ["dispatch_date"],
        "silver.region_demand_interval": ["dispatch_date"],
        "silver.reference_generators_scd2": [],
        "silver.unit_dispatch_enriched_mv": ["dispatch_date"],
    }
    stored_mix = spark.table(f"{prefix}gold.generation_mix_by_fuel_type_v")
    assert collect_rows(stored_mix) == collect_rows(
        queries.generation_mix_by_fuel_type(spark, small_extract)
    )


def test_reprocess_removes_partial_load_from_reports_after_crash(
    spark, tmp_path, prefix
):
    def make_row(region, price, ingestion_time):
        return (
            "2025-01-01 12:00:00",
            region,
            price,
            1.0,
            1.0,
            day("2025-01-02"),
            "a.csv",
            parse_datetime(f"2025-01-02 {ingestion_time}"),
        )

    warehouse = Warehouse(spark, tmp_path, prefix)
    demand = create_df(
        spark,
        [make_row("cut off", 9.0, "04:00"), make_row("R1", 50.0, "05:00")],
        DEMAND.bronze_schema,
    )
    bootstrap_warehouse(warehouse, create_df(spark, [], DISPATCH.bronze_schema), demand)
    refresh_layers(warehouse)
    assert warehouse.gold[PRICE_SUMMARY].read().count() == 2
    with stopping(daily_load, "refresh_layers"):
        daily_load.reprocess(warehouse, day("2025-01-02"))
    daily_load.reprocess(warehouse, day("2025-01-02"))
    assert collect_rows(warehouse.gold[PRICE_SUMMARY].read()) == [
        ("R1", 50.0, 50.0, 50.0, 0, 0)
    ]


def test_streaming_and_batch_loads_can_alternate_on_same_warehouse(
    spark, run, landing, prefix
):
    warehouse = run()
    land_second_day(landing)
    command = [
        "stream-load",
        f"--landing={landing}",
        f"--warehouse={warehouse.root}",
        f"--prefix={prefix}",
    ]
    with stopping(
        DatePartitionedTable,
        "patch",
        after=True,
        when=lambda table, *_, **__: "dispatch_interval" in table.path,
    ):
        main(command)
    main(command)
    assert collect_rows(spark.table(f"{prefix}gold.region_price_summary_v")) == [
        ("R1", 20.0, -10.0, 50.0, 0, 1)
    ]
    assert collect_rows(spark.table(f"{prefix}gold.generation_mix_by_fuel_type_v"))[
        1
    ] == ("R1", "RENEWABLES", 25.0)
    assert collect_rows(
        spark.table(f"{prefix}gold.top_10_generators_by_dispatch_volume_v")
    )[1][4:] == (10.0, 50.0)
    run()
    main(["compact", "2025-01-05", *command[2:]])
    assert_both_days_loaded(warehouse)
    assert (
        len(list_data_files(f"{warehouse.enriched.path}/dispatch_date=2025-01-05")) == 1
    )


def test_completed_file_replaces_rows_from_partially_written_file(
    spark, run, landing, prefix, monkeypatch
):
    write_landing_file(
        landing,
        DEMAND,
        "2025/01/06/b.csv",
        "2025-01-06 04:00",
        "2025-01-03 12:00:00,KO",
    )
    run()
    write_landing_file(
        landing,
        DEMAND,
        "2025/01/06/b.csv",
        "2025-01-06 04:01",
        "2025-01-04 12:00:00,KOR1,5,1,1",
    )
    with stopping(daily_load, "refresh_layers"):
        run()
    plans = []
    original_replace = DatePartitionedTable.replace
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace",
        lambda *args: plans.append(get_query_plan(args[1])) or original_replace(*args),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        warehouse = run()
    assert [
        row.region_id
        for row in spark.table(f"{prefix}gold.region_price_summary_v").collect()
    ] == ["KOR1", "R1"]
    assert warehouse.silver[DEMAND].dates() == [day("2025-01-04"), day("2025-01-05")]
    assert (
        spark.sql(f"SHOW PARTITIONS {prefix}silver.region_demand_interval").count() == 2
    )
    assert any(
        "GreaterThanOrEqual(interval_datetime,2025-01-03)" in plan for plan in plans
    )


def test_withdraw_restores_overwritten_rows_and_prevents_reingestion(
    spark, run, landing, prefix
):
    def collect_published_tables():
        table_names = [
            *warehouse.tables(),
            *(f"gold.{report.view_name}" for report in warehouse.gold),
        ]
        return {
            name: sorted(collect_rows(spark.table(prefix + name)), key=str)
            for name in table_names
        }

    warehouse = run()
    expected = collect_published_tables()
    landed_at = "2025-01-07 04:00"
    write_landing_file(
        landing,
        DISPATCH,
        "2025/01/07/a.csv",
        landed_at,
        "2025-01-05 12:00:00,U1,R9,1",
        "2025-01-06 12:00:00,U2,R1,1",
    )
    write_landing_file(
        landing,
        DEMAND,
        "2025/01/07/a.csv",
        landed_at,
        "2025-01-05 12:00:00,R1,1",
        "2025-01-06 12:00:00,R9,1",
    )
    run()
    with stopping(daily_load, "refresh_enriched"):
        daily_load.withdraw(warehouse, [day("2025-01-07")])
    main(
        [
            "withdraw",
            "2025-01-07",
            f"--warehouse={warehouse.root}",
            f"--prefix={prefix}",
        ]
    )
    assert run().enriched.dates() == [day("2025-01-05")]
    assert collect_published_tables() == expected


def test_top_generators_view_breaks_ties_by_duid(spark, run, landing, prefix):
    station_by_duid = {f"T{i}": f"Station {9 - i}" for i in range(8)}
    landed_at = "2025-01-06 04:00"
    write_landing_file(
        landing,
        DISPATCH,
        "2025/01/06/a.csv",
        landed_at,
        *(f"2025-01-05 12:00:00,{duid},R1,12" for duid in station_by_duid),
    )
    write_landing_file(
        landing,
        GENERATORS,
        "g.csv",
        landed_at,
        *(f"{duid},{station}" for duid, station in station_by_duid.items()),
    )
    run()
    view = spark.table(f"{prefix}gold.top_10_generators_by_dispatch_volume_v")
    assert [row.station for row in view.collect()] == list(station_by_duid.values())
    assert "Sort [report_position" in get_query_plan(view)


def test_warehouse_cli_commands(
    spark, small_extract, tmp_path, landing, prefix, capsys
):
    warehouse_args = [f"--warehouse={tmp_path}/warehouse", f"--prefix={prefix}"]
    main(["adopt", f"--extract={small_extract}", *warehouse_args])
    main(["daily-load", f"--landing={landing}", *warehouse_args])
    main(["reprocess", "2025-01-02", *warehouse_args])
    capsys.readouterr()
    main(["report", "prices", "--date-from=2025-01-05", *warehouse_args])
    assert "|R1       |17500.0|" in capsys.readouterr().out
    bronze_table = f"{prefix}bronze.unit_dispatch_raw"
    load_counts_sql = f"SELECT count(DISTINCT ingested_at) AS loads FROM {bronze_table} GROUP BY source_file_name"
    main(
        [
            "sql",
            f"SELECT concat('most loads: ', max(loads)) FROM ({load_counts_sql})",
            *warehouse_args,
        ]
    )
    assert "most loads: 1" in capsys.readouterr().out
