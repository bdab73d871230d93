"""Reads and writes WARC files for exchange with other tools. See ``wattloom.llm.warc`` for the record schema."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.batches import CHUNK_BYTES
from wattloom.llm.rows import apply_text_conf_defaults
from wattloom.llm.warc import RECORD_END, serialize_record

_RECORD_SCHEMA = pa.schema(
    {
        "head": pa.binary(),
        "digest": pa.string(),
        "revisit": pa.bool_(),
        "payload": pa.binary(),
    }
)


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records to gzipped WARC files in a new folder. Spark names the files and commits them together."""
    # The text writer passes bytes through unchanged and appends the line feed that ends each record.
    lines = records.select(serialize_record().alias("record"))
    lines = lines.select(
        F.substring("record", 1, F.length("record") - 1).cast("string")
    )
    lines.write.option("maxRecordsPerFile", records_per_file).text(
        path, compression="gzip", lineSep="\n"
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of under 2 GB each. A task holds one file's raw bytes in memory at a time.

    Revisits have no payload, and a digest only if the header declares a SHA-256. Malformed records fail the read.
    """
    apply_text_conf_defaults(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(
        _parse_files, "head binary, digest string, revisit boolean, payload binary"
    )


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for record in _parse(path.as_py(), content.as_py()):
                records.append(record)
                buffered_bytes += len(record["head"]) + len(record["payload"] or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse(path: str, content: bytes) -> Iterator[dict]:
    stream = (
        gzip.open(io.BytesIO(content))
        if content.startswith(b"\x1f\x8b")
        else io.BytesIO(content)
    )
    while header := stream.readline():
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.lower().partition(b":")
            header, fields[name] = header + line, value.strip()
        header = header + line
        length = fields.get(b"content-length", b"")
        if not header.startswith(b"WARC/") or not length.isdigit():
            raise ValueError(f"{path}: no WARC header before byte {stream.tell()}")
        block = stream.read(int(length))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"{path}: the record before byte {stream.tell()} is cut short"
            )

        if fields.get(b"warc-type") == b"revisit":
            digest_match = re.fullmatch(
                rb"sha256:([0-9a-f]{64})", fields.get(b"warc-payload-digest", b"")
            )
            yield {
                "head": header + block,
                "digest": digest_match and digest_match[1].decode(),
                "revisit": True,
                "payload": None,
            }
        else:
            is_http = fields.get(b"content-type", b"").startswith(b"application/http")
            http_header, blank_line, payload = (
                block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
            )
            head = header + http_header + blank_line
            yield {
                "head": head,
                "digest": sha256(payload).hexdigest(),
                "revisit": False,
                "payload": payload,
            }
