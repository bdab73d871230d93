"""Tests for ingesting landing files into bronze. All files, including malformed lines, are synthetic."""

import csv
import os
import re
from random import Random

import pytest

from tests.support import parse_datetime, list_data_files, day, create_df
from wattloom.plans import bronze
from wattloom.plans.warehouse import Warehouse
from wattloom.quality.landed_files import audit_files
from wattloom.schemas import DEMAND
from wattloom.session import settings

HEADER = ",".join(DEMAND.fields)


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing zone+é[1]"


@pytest.fixture
def table(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse").bronze[DEMAND]


def read_region_ids(table):
    return sorted(row.region_id for row in table.read().collect())


def create_bronze_df(spark, *rows):
    bronze_rows = [
        (
            "t",
            region,
            1.0,
            1.0,
            1.0,
            parse_datetime(ingested_at).date(),
            file_name,
            parse_datetime(ingested_at),
        )
        for region, file_name, ingested_at in rows
    ]
    return create_df(spark, bronze_rows, DEMAND.bronze_schema)


def test_reprocess_keeps_latest_load_per_file_and_only_rewrites_target_partition(
    spark, table
):
    bronze_df = create_bronze_df(
        spark,
        ("half", "a.csv", "2025-01-02 04:00"),
        *[("whole", "a.csv", "2025-01-02 05:00")] * 2,
        ("once", "b.csv", "2025-01-02 03:00"),
        ("kept 1", "a.csv", "2025-01-03 04:00"),
        ("kept 2", "a.csv", "2025-01-03 05:00"),
    )
    bronze.adopt_rows(table, bronze_df)
    other_partition_files = list_data_files(f"{table.path}/ingestion_date=2025-01-03")
    for ingestion_date in ("2025-01-02", "2025-01-02", "2030-01-01"):
        bronze.reprocess_date(table, day(ingestion_date))
        assert read_region_ids(table) == ["kept 1", "kept 2", "once", "whole", "whole"]
    assert (
        list_data_files(f"{table.path}/ingestion_date=2025-01-03")
        == other_partition_files
    )


def test_adopt_rows_only_adds_missing_partitions(spark, table):
    bronze.adopt_rows(table, create_bronze_df(spark, ("A", "a.csv", "2025-01-02")))
    bronze.adopt_rows(
        table,
        create_bronze_df(
            spark, ("ignored", "a.csv", "2025-01-02"), ("B", "b.csv", "2025-01-03")
        ),
    )
    assert read_region_ids(table) == ["A", "B"]
