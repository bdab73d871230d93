"""Web pages as WARC 1.1 records, in an archive that deduplicates payloads.

A record is a row of ``head`` (the exact bytes of its WARC and HTTP headers), ``payload``, the payload's
SHA-256 ``digest`` and ``revisit``. A revisit record keeps the payload in its row but omits it when serialized.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.rows import apply_text_conf_defaults
from wattloom.sources.files import Folder
from wattloom.sources.scratch import materialize, shuffle_cleanup

MIN_REVISIT_BYTES = 1000
RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADS_SCHEMA = "head binary, digest string, revisit boolean"
_PAYLOADS_SCHEMA = "digest string, payload binary"


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one record per row of ``pages`` (``page_id``, ``url``, ``html``), with the UTF-8 HTML as its payload.

    Among duplicate payloads of at least ``min_revisit_bytes``, the largest ``page_id`` becomes the response and
    the others become revisits of it. A null id sorts first and is omitted from the header; ties are broken by
    record id. Null HTML is treated as empty and a null URL as ``about:blank``. Control characters are stripped
    from URLs to prevent header injection. Duplicate rows produce identical records. Other columns are ignored.
    """
    apply_text_conf_defaults(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    uri = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\p{Cntrl}", "")
    records = pages.select(
        "page_id",
        F.replace(uri, F.lit(" "), F.lit("%20")).alias("uri"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
    ).withColumn(
        "record_id", _name_based_uuid(F.concat_ws(" ", "digest", "uri", "page_id"))
    )

    by_digest = records.filter(F.col("size") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max(F.struct("page_id", "record_id", "uri")).alias("original"),
        F.count("*").alias("copies"),
    )
    records = records.join(
        materialize(originals.filter(F.col("copies") > 1), "originals"),
        "digest",
        "left",
    )
    is_revisit = F.coalesce(
        F.col("record_id") != F.col("original.record_id"), F.lit(False)
    )

    warc_date = F.lit(
        captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    content_type = F.lit("text/html; charset=utf-8")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": F.col("size")},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    head = F.concat(_format_header("WARC/1.1", fields), http_header).cast("binary")
    return records.select(
        head.alias("head"), "digest", is_revisit.alias("revisit"), "payload"
    )


def serialize_record() -> Column:
    """Serialize a record to its bytes in a WARC file."""
    return F.concat(
        "head",
        F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")),
        F.lit(RECORD_END),
    )


def header_field(name: str) -> Column:
    """Return the value of a field in a record's WARC header, or null if it is missing."""
    header = F.substring_index(F.col("head").cast("string"), "\r\n\r\n", 1)
    return F.get(
        F.regexp_extract_all(header, F.lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"), 1),
        0,
    )


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting fields with a null value."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _name_based_uuid(name: Column) -> Column:
    """Return a deterministic version 3 UUID, so that record ids are stable across task retries."""
    return F.regexp_replace(
        F.md5(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _validate_payload(condition: Column, error_message: str) -> Column:
    """Return the payload column, failing the job if a row does not satisfy the condition."""
    error = F.raise_error(F.concat_ws(" ", F.lit(error_message), "digest"))
    return F.when(condition, F.col("payload")).otherwise(error).alias("payload")


def _verify_payload_digests(payloads: DataFrame) -> DataFrame:
    return payloads.select(
        "digest",
        _validate_payload(
            F.sha2("payload", 256) == F.col("digest"), "wrong payload for"
        ),
    )


class WarcArchive:
    """Two Parquet tables in one folder: ``payloads`` keyed by digest, and the ``heads`` that reference them.

    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        apply_text_conf_defaults(spark)
        self._spark, self._path = spark, path.rstrip("/")

    def add(self, records: DataFrame) -> None:
        """Append new records and payloads, skipping duplicates. Idempotent, so rerun it after an interruption.

        Fails if a new payload does not match its digest. Payloads are written first to avoid dangling references.
        """
        incoming_df = (
            records.filter(F.col("payload").isNotNull())
            .select("digest", "payload")
            .distinct()
        )
        self._append(
            "payloads",
            _verify_payload_digests(
                incoming_df.join(
                    self._read("payloads", _PAYLOADS_SCHEMA), "digest", "left_anti"
                )
            ),
        )
        self._append(
            "heads",
            records.select("head", "digest", "revisit").subtract(
                self._read("heads", _HEADS_SCHEMA)
            ),
        )

    def payloads(self) -> DataFrame:
        """Return each ``digest`` with its ``payload``. The read fails if stored bytes do not match their digest."""
        return _verify_payload_digests(self._read("payloads", _PAYLOADS_SCHEMA))

    def records(self) -> DataFrame:
        """Return all records, with their original bytes as ``record``.

        A revisit of content outside the archive has a null payload. Any other missing payload fails the read.
        """
        joined_df = self._read("heads", _HEADS_SCHEMA).join(
            self.payloads(), "digest", "left"
        )
        payload = _validate_payload(
            F.col("revisit") | F.col("payload").isNotNull(), "no payload for"
        )
        return joined_df.select("head", "digest", "revisit", payload).withColumn(
            "record", serialize_record()
        )

    def _read(self, table: str, schema: str) -> DataFrame:
        path = f"{self._path}/{table}"
        if not Folder(self._spark, path).exists():
            return self._spark.createDataFrame([], schema).limit(0)
        return self._spark.read.schema(schema).parquet(path)

    def _append(self, table: str, df: DataFrame) -> None:
        with shuffle_cleanup(self._spark):
            df.write.parquet(f"{self._path}/{table}", mode="append", compression="zstd")
