"""Queries that apply each operator to a full table in a corpus folder and return a compact report."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.bpe import round_trip
from wattloom.llm.chat import format_conversations
from wattloom.llm.corpus import read_table, read_trusted_doc_ids
from wattloom.llm.decontamination import flag_contaminated
from wattloom.llm.jaccard import cluster_near_duplicates
from wattloom.llm.line_dedup import remove_template_lines
from wattloom.llm.quality import STATISTIC_COLUMNS, score_quality
from wattloom.llm.sharding import write_shards
from wattloom.llm.substring_dedup import remove_repeated_substrings
from wattloom.llm.toxicity import score_toxicity
from wattloom.llm.warc import WarcArchive, header_field, build_page_records
from wattloom.sources.scratch import scratch_folder

NUM_SHARDS = 64

# DuckDB SQL equivalent of ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
           max(page_id) OVER (PARTITION BY html) AS last_page
    FROM (SELECT DISTINCT page_id, url, coalesce(html, '') AS html FROM pages)
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id IS DISTINCT FROM last_page THEN last_page END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM linked
"""


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels in the 20% ``held_out`` split are reserved for measuring accuracy."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").filter(~is_held_out)
    scored = score_toxicity(read_table(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "flagged",
    )


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates 50-byte substrings of earlier ones, with a digest of the rest."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeated_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's statistics and filter result, using documents labelled as good as the trusted set."""
    scored = score_quality(
        read_table(spark, folder, "documents"), read_trusted_doc_ids(spark, folder)
    )
    return scored.select(
        "doc_id", *STATISTIC_COLUMNS, "base_failed", "kept", "log_ratio"
    )


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to shards in scratch space and return their slot and shard assignments."""
    sharded = write_shards(
        read_table(spark, folder, "documents"),
        scratch_folder(spark, "shards"),
        range(NUM_SHARDS),
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return sharded.select("doc_id", "slot", "shard", n_bytes.alias("n_bytes"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, using five-word shingles and a Jaccard similarity of at least 0.75."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def texts_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    cleaned = remove_template_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_removed_lines", "text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages in scratch space, then read the records back and return their metadata."""
    archive = WarcArchive(spark, scratch_folder(spark, "archive"))
    archive.add(
        build_page_records(
            read_table(spark, folder, "pages"), datetime.now(timezone.utc)
        )
    )
    return archive.records().select(
        header_field("Page-ID").cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any that is a prefix of another."""
    return format_conversations(read_table(spark, folder, "conversations"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, and return digests of its token ids and decoded text."""
    return round_trip(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's contamination flag, number of matched benchmark items and longest overlap in words."""
    flagged = flag_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", F.size("item_ids").alias("n_items"), "longest_overlap"
    )
