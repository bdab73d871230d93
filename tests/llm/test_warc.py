"""Byte-exact round-trip tests for the archive and WARC files. All pages and records are synthetic."""

import gzip
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import read_input_rows, write_corpus
from tests.support import assert_same_rows, create_df, stopping
from wattloom.llm.corpus import SCHEMAS
from wattloom.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from wattloom.llm.warc import (
    WarcArchive,
    header_field,
    build_page_records,
    serialize_record,
)
from wattloom.llm.warc_files import read_warc_files, write_warc_files

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
PAGES = [
    (1, "http://example.com/a", "é" * 500),
    (3, "http://example.com/b c", "é" * 500),
    (3, "http://example.com/b c", "é" * 500),
    (2, None, "é" * 500),
    (None, "http://example.com/d", "é" * 500),
    (4, "http://example.com/e", "x" * 999),
    (5, "http://example.com/e", "x" * 999),
    (6, "http://example.com/\r\nWARC-Type: forged\r\nRefers-To-Page-ID: 1", None),
    (7, "", ""),
    (8, "http://example.com/f", "\r\n\r\nWARC/1.1\r\nPage-ID: 99\r\n\r\n\0"),
    (9, "http://example.com/g", "<p>long</p>" * 200_000),
]


def create_warc_records(spark, pages):
    extra_columns = dict.fromkeys(
        ("digest", "payload", "size", "head", "original"), F.lit("extra")
    )
    return build_page_records(
        create_df(spark, pages, SCHEMAS["pages"]).withColumns(extra_columns),
        CAPTURED_AT,
    )


def test_query_matches_reference_sql(spark, small_extract, tmp_path):
    input_pages = read_input_rows(small_extract, "pages", "page_id", "url", "html")
    corpus_dir = write_corpus(
        tmp_path,
        pages=PAGES + [(100 + page_id, *rest) for page_id, *rest in input_pages],
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        expected = connection.sql(ARCHIVED_PAGES_SQL).fetchall()
    assert {(row[0], row[4]) for row in expected if row[3] == "revisit"} == {
        (1, 3),
        (2, 3),
        (None, 3),
    }
    assert_same_rows(archived_pages(spark, corpus_dir), expected)


def test_records_round_trip_through_archive_and_files_after_crash(spark, tmp_path):
    records = create_warc_records(spark, PAGES)
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    with stopping(WarcArchive, "_append", after=True):
        archive.add(records)
    archive.add(records)
    archive.add(records)
    assert archive.payloads().count() == len({html or "" for _, _, html in PAGES})

    expected = (
        records.select(serialize_record(), "digest", "revisit").distinct().collect()
    )
    assert_same_rows(archive.records().select("record", "digest", "revisit"), expected)
    write_warc_files(archive.records(), str(tmp_path / "files"), records_per_file=4)
    parsed_df = read_warc_files(spark, str(tmp_path / "files"))
    assert_same_rows(
        parsed_df.select(serialize_record(), "digest", "revisit"), expected
    )


def test_revisit_record_references_original_response(spark):
    header_names = (
        "Page-ID",
        "warc-record-id",
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Date",
    )
    revisit, response = sorted(
        map(
            tuple,
            create_warc_records(spark, PAGES[:2])
            .select(*map(header_field, header_names))
            .collect(),
        )
    )
    assert revisit[2:] == (
        response[1],
        "http://example.com/b%20c",
        "2025-01-02T03:04:05Z",
    )
    assert response[2] is None


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    block = b"HTTP/1.0 200 \xff\r\n\r\n\x89PNG\x00\xfe\r\n\r\n"
    header = b"WARC/1.0\r\nwarc-type:response\r\nContent-Type: application/http\r\ncontent-length:  %d\r\n\r\n"
    record = header % len(block) + block + b"\r\n\r\n"
    (tmp_path / "in.warc").write_bytes(record)
    archive = WarcArchive(spark, str(tmp_path / "archive"))
    archive.add(read_warc_files(spark, str(tmp_path / "in.warc")))
    write_warc_files(archive.records(), str(tmp_path / "out"))
    assert (
        b"".join(
            gzip.decompress(file.read_bytes())
            for file in (tmp_path / "out").glob("part-*")
        )
        == record
    )

    (tmp_path / "cut.warc").write_bytes(record[:-6])
    with pytest.raises(Exception, match="cut short"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_rejects_payload_with_digest_mismatch(spark, tmp_path):
    # Simulate corruption twice: first in the input, then in storage.
    corrupted_df = create_warc_records(spark, PAGES[:1]).withColumn(
        "payload", F.lit(b"other")
    )
    archive = WarcArchive(spark, str(tmp_path))
    with pytest.raises(Exception, match="wrong payload"):
        archive.add(corrupted_df)
    corrupted_df.select("digest", "payload").write.parquet(
        str(tmp_path / "payloads"), mode="append"
    )
    with pytest.raises(Exception, match="wrong payload"):
        archive.payloads().collect()
