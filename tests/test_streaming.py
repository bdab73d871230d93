"""Tests for the streaming jobs with multiple micro-batches, out-of-order data and batch replay after a failure."""

import os
from random import Random
from time import monotonic, sleep

import pytest
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    parse_datetime,
    list_data_files,
    day,
    create_df,
    collect_rows,
    count_rows_written_since,
    stopping,
    write_file,
    write_rows,
)
from wattloom.cli import main
from wattloom.market_data import Extract
from wattloom.operators.conform import get_valid_intervals
from wattloom.schemas import DEMAND, DISPATCH, HISTORY_SCHEMA
from wattloom.sources import tables
from wattloom.sql import statement
from wattloom.streaming.first_arrivals import FirstArrivals
from wattloom.streaming.landing_zone import stream_landing_zone
from wattloom.streaming.late_rows import LateRowRouter
from wattloom.streaming.price_alerts import PriceCapIncidents
from wattloom.streaming.queries import stream_dedupe
from wattloom.streaming.upserts import LiveEnriched, LivePriceSummary, LiveSilver

EDGE_CASE_TABLES = generate_edge_case_tables()


class MicroBatchSource:
    """A directory of bronze files that is streamed one file per micro-batch."""

    def __init__(self, spark, folder, feed):
        self.folder = folder / feed.name
        self.feed = feed
        self.sent = 0
        self.folder.mkdir()
        reader = spark.readStream.schema(feed.bronze_schema).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(self.folder))

    def send(self, rows):
        self.sent += 1
        write_rows(self.folder / f"{self.sent}.parquet", rows, self.feed.bronze_schema)


def split_into_thirds(rows):
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def shuffled(feed):
    rows = EDGE_CASE_TABLES[feed.bronze_name]
    return Random(4).sample(rows, len(rows))


def run_with_batch_replay(spark, tmp_path, job_factory, rows_by_feed):
    """Stream the rows in three batches, failing after the second is written but before Spark commits it."""
    sources = [MicroBatchSource(spark, tmp_path, feed) for feed in rows_by_feed]
    streams = [source.stream for source in sources]

    def send_batch(batch_index):
        for source in sources:
            source.send(split_into_thirds(rows_by_feed[source.feed])[batch_index])

    send_batch(0)
    job_factory().catch_up(*streams)
    send_batch(1)
    with stopping(type(job_factory()), "apply", after=True):
        job_factory().catch_up(*streams)
    send_batch(2)
    job_factory().catch_up(*streams)
    return job_factory().catch_up(*streams)


def test_row_made_late_by_earlier_delivery_is_moved_exactly_once_after_failure(
    spark, tmp_path
):
    source = MicroBatchSource(spark, tmp_path, DISPATCH)
    job = LateRowRouter(spark, f"{tmp_path}/job", DISPATCH)
    source.send(
        [
            make_dispatch_row("2024-12-01 00:00:00", 1.0),
            make_dispatch_row("2024-12-30 00:00:00", 2.0),
        ]
    )
    job.catch_up(source.stream)
    source.send(
        [
            (
                *make_dispatch_row("2024-12-31 00:00:00", 3.0)[:6],
                day("2025-01-01"),
                "a.csv",
                parse_datetime("2025-01-01"),
            )
        ]
    )
    with stopping(tables.DatePartitionedTable, "patch", after=True):
        job.catch_up(source.stream)
    job.catch_up(source.stream)
    assert_same_rows(job.set_aside.read().select("dispatch_mw"), [(1.0,)])
    assert_same_rows(job.on_time.read().select("dispatch_mw"), [(2.0,), (3.0,)])


@pytest.mark.parametrize("units", [100, 600])
def test_single_row_write_amplification_does_not_grow_with_partition_size(
    spark, tmp_path, monkeypatch, units
):
    monkeypatch.setattr(tables, "ROWS_PER_FILE", 50)
    source = MicroBatchSource(spark, tmp_path, DISPATCH)
    job = LiveEnriched(spark, f"{tmp_path}/job", create_df(spark, [], HISTORY_SCHEMA))

    def upsert_and_count_written_rows(dispatch_mw, *unit_numbers):
        files_before, (time, _, *rest) = list_data_files(job.folder), make_dispatch_row(
            "2025-01-01 12:00:00", dispatch_mw
        )
        source.send([(time, f"U{unit_number}", *rest) for unit_number in unit_numbers])
        job.catch_up(source.stream)
        return count_rows_written_since(job.folder, files_before)

    assert upsert_and_count_written_rows(1.0, *range(units)) == 2 * units
    assert upsert_and_count_written_rows(1.0, units) == 2
    assert upsert_and_count_written_rows(5.0, 7) <= 2 * 50
    assert collect_rows(job.read().agg(F.count("*"), F.sum("dispatch_mw"))) == [
        (units + 1, units + 5.0)
    ]


def test_multi_file_table_is_streamed_in_bounded_batches(
    spark, tmp_path, awkward_extract
):
    for index, rows in enumerate(split_into_thirds(shuffled(DEMAND))):
        write_rows(
            tmp_path / f"{DEMAND.bronze_name}.parquet/{index}.parquet",
            rows,
            DEMAND.bronze_schema,
        )
    job = LiveSilver(spark, f"{tmp_path}/job", DEMAND)
    result = job.catch_up(
        Extract(spark, str(tmp_path)).bronze_stream(DEMAND, batch_bytes=1)
    )
    assert job.silver.revision() == 3
    assert_same_rows(result, Extract(spark, awkward_extract).demand())


def make_dispatch_row(time, dispatch_mw):
    return (
        time,
        "U1",
        "R1",
        dispatch_mw,
        dispatch_mw,
        "WIND",
        day("2025-01-02"),
        "a.csv",
        parse_datetime("2025-01-02"),
    )


def test_deduplication_keeps_first_arrival_regardless_of_duplicate_lateness(
    spark, tmp_path
):
    rows = [
        *(
            make_dispatch_row("2024-01-01 00:00:00", 1.0),
            make_dispatch_row("2025-01-01 00:00:00", 2.0),
        ),
        *(
            make_dispatch_row("2024-01-01T00:00:00", 3.0),
            make_dispatch_row("2020-01-01 00:00:00", 4.0),
        ),
        *(
            make_dispatch_row("2020-01-01 00:00:00", 0.5),
            make_dispatch_row("pending", 6.0),
        ),
    ]
    result = run_with_batch_replay(
        spark,
        tmp_path,
        lambda: FirstArrivals(spark, f"{tmp_path}/job", DISPATCH),
        {DISPATCH: rows},
    )
    assert_same_rows(result.select("dispatch_mw"), [(1.0,), (2.0,), (4.0,)])


def test_deduplication_emits_one_input_row_per_key(spark, awkward_extract):
    result = stream_dedupe(spark, awkward_extract)
    valid_input = get_valid_intervals(
        Extract(spark, awkward_extract).bronze(DISPATCH), DISPATCH
    ).select(*result.columns)
    assert_same_rows(
        result.select(*DISPATCH.grain), valid_input.select(*DISPATCH.grain).distinct()
    )
    assert set(collect_rows(result)) <= set(collect_rows(valid_input))


def test_late_reading_merges_two_incidents(spark, tmp_path):
    source = MicroBatchSource(spark, tmp_path, DEMAND)
    job = PriceCapIncidents(spark, f"{tmp_path}/job")

    def process_prices(*prices):
        lineage = day("2025-01-03"), "a.csv", parse_datetime("2025-01-03")
        source.send([(time, "R1", price, 1.0, 1.0, *lineage) for time, price in prices])
        return collect_rows(job.catch_up(source.stream))

    assert (
        len(
            process_prices(
                ("2025-01-01 23:30:00", 17500.0), ("2025-01-02 00:30:00", 17600.0)
            )
        )
        == 2
    )
    assert process_prices(
        ("2025-01-02 00:00:00", 17500.0), ("2025-01-02 00:30:00", 40.0)
    ) == [
        (
            "R1",
            parse_datetime("2025-01-01 23:30"),
            parse_datetime("2025-01-02 00:30"),
            3,
            17600.0,
        )
    ]


def land_interval(landing_dir, minute, price):
    time = f"2025-01-05 00:{minute}:00"
    write_file(
        landing_dir / DISPATCH.landing_folder / f"2025/01/06/{minute}.csv",
        "header",
        f"{time},U1,R1,12,12,WIND",
    )
    write_file(
        landing_dir / DEMAND.landing_folder / f"2025/01/06/{minute}.csv",
        "header",
        f"{time},R1,{price}",
    )


def test_stream_command_runs_multiple_jobs_from_one_landing_zone(
    spark, tmp_path, empty_extract, capsys
):
    land_interval(tmp_path / "landing", "05", -7.25)
    command = [
        "stream",
        "price-alerts",
        "enriched",
        f"--landing={tmp_path}/landing",
        f"--state={tmp_path}/state",
    ]
    with pytest.raises(SystemExit, match="--data"):
        main(command)
    main([*command, f"--data={empty_extract}"])
    alerts_output, enriched_output = capsys.readouterr().out.split("enriched")
    assert "|-7.25|negative" in alerts_output
    assert "|U1  |12.0" in enriched_output


def test_running_jobs_ingest_newly_landed_files(spark, tmp_path):
    land_interval(tmp_path / "landing", "05", 10)
    land_interval(tmp_path / "upload", "10", 30)
    job = LivePriceSummary(spark, f"{tmp_path}/job")
    queries = stream_landing_zone(
        spark, f"{tmp_path}/landing", f"{tmp_path}/bronze", [job], every="1 second"
    )
    try:
        relative_path = f"{DEMAND.landing_folder}/2025/01/06/10.csv"
        (tmp_path / "upload" / relative_path).rename(
            tmp_path / "landing" / relative_path
        )
        deadline = monotonic() + 120
        while job.read().first().avg_rrp != 20.0:
            assert monotonic() < deadline and all(query.isActive for query in queries)
            sleep(0.5)
    finally:
        for query in queries:
            query.processAllAvailable()
            query.stop()
