"""Exact substring deduplication: remove passages that already appear in an earlier document.

A suffix array of the whole corpus would not fit on one machine. Texts are instead split into overlapping
fragments, such that equal substrings of the minimum length always fall in fragments with the same partition
key, ``route`` (see ``wattloom.llm.fragments``). Fragments with a unique route are skipped. The rest are sorted
by route and packed into small independent blocks, and interval expansion on each block's Burrows-Wheeler
transform finds the equal substrings. Routes only control partitioning; matching compares the actual bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.census import find_shared_keys
from wattloom.llm.fragments import (
    FRAGMENT_SCHEMA,
    SPAN_SCHEMA,
    get_anchor_length,
    cut,
    find_duplicate_spans,
    extract_candidate_fragments,
)
from wattloom.llm.rows import (
    DOC_KEY,
    join_results,
    evaluate_once,
    to_result_df,
    to_working_df,
)
from wattloom.sources.scratch import Materializer, materialize, workspace

# Routes larger than this are treated as skewed and split into individual windows.
ROUTE_BYTES = 1 << 20
MAX_MIN_LENGTH = 1 << 16


def remove_repeated_substrings(docs: DataFrame, min_length: int = 50) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also appears in a document with a smaller ``doc_id``.

    Adds ``removed``, the maximal removed spans as (start, end) offsets into the UTF-8 text, and ``kept``,
    the remaining bytes; a span boundary may split a multi-byte character. Matching uses the original input,
    and repeats within one document are kept.

    Every row is returned. Null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Other columns pass through, unless an
    output column has the same name.
    """
    if not 1 <= min_length <= MAX_MIN_LENGTH:
        raise ValueError(f"min_length must lie between 1 and {MAX_MIN_LENGTH}")
    df = to_working_df(docs)
    texts = df.filter(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= min_length)
    ).select(*DOC_KEY, "text")
    with workspace(docs.sparkSession, "substrings") as store:
        removed_spans = materialize(
            store(_merge_spans(_find_repeated_spans(texts, min_length, store))),
            "removed",
        )
    df = join_results(df, removed_spans).withColumn(
        "removed", F.coalesce("removed", F.array())
    )
    return to_result_df(
        df,
        docs,
        "removed",
        kept=_remove_spans(F.col("text").cast("binary"), F.col("removed")),
    )


def _find_repeated_spans(
    texts: DataFrame, min_length: int, store: Materializer
) -> DataFrame:
    """Find overlapping spans that cover the duplicate windows. Only the first copy of a text or fragment is indexed."""
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    digests = store(
        texts.select(*DOC_KEY, digest, F.octet_length("text").alias("end")), bulky=True
    )
    duplicate_docs = _with_min_doc_id(digests, "digest", store).filter(
        F.col("doc_id") > F.col("first_holder")
    )
    duplicate_doc_spans = store(
        duplicate_docs.select(*DOC_KEY, F.lit(0).alias("start"), "end")
    )

    total_bytes = digests.agg(F.sum("end")).first()[0] or 0
    expected_fragments = (
        2 * total_bytes // (min_length - get_anchor_length(min_length) + 2)
    )
    shared_routes = find_shared_keys(
        texts.join(duplicate_doc_spans, DOC_KEY, "left_anti"),
        lambda chunk: cut(chunk, min_length)[:2],
        expected_fragments,
    )
    candidate_docs = texts.join(
        store(
            shared_routes.groupBy("doc_id").agg(F.collect_set("key").alias("routes"))
        ),
        "doc_id",
    )
    fragments = store(
        candidate_docs.mapInArrow(
            lambda batches: extract_candidate_fragments(batches, min_length),
            FRAGMENT_SCHEMA,
        ),
        bulky=True,
    )
    fragments = _split_skewed_routes(fragments, min_length, store)

    partitioned = (
        fragments.filter(F.col("piece").isNotNull())
        .repartition("route")
        .sortWithinPartitions("route", "doc_id")
    )
    matched_spans = partitioned.mapInArrow(
        lambda batches: find_duplicate_spans(batches, min_length), SPAN_SCHEMA
    )
    return matched_spans.union(
        fragments.filter(F.col("piece").isNull()).select(matched_spans.columns)
    ).union(duplicate_doc_spans)


def _with_min_doc_id(rows: DataFrame, join_key: str, store: Materializer) -> DataFrame:
    # Spark's skew join optimization only applies if neither side comes directly from an aggregation.
    return rows.join(
        store(rows.groupBy(join_key).agg(F.min("doc_id").alias("first_holder"))),
        join_key,
    )


def _split_skewed_routes(
    fragments: DataFrame, min_length: int, store: Materializer
) -> DataFrame:
    """Give each window of a crowded route, as at the edge of a very common line, a route of its own."""
    unresolved = fragments.filter(F.col("piece").isNotNull())
    route_sizes = unresolved.groupBy("route").agg(
        F.sum(F.col("end") - F.col("start")).alias("bytes")
    )
    skewed_routes = store(
        route_sizes.filter(F.col("bytes") > ROUTE_BYTES).select("route")
    )
    if skewed_routes.isEmpty():
        return fragments
    offsets = F.sequence(F.lit(1), F.length("piece") - min_length + 1)
    exploded_windows = F.posexplode(
        F.transform(offsets, lambda offset: F.substring("piece", offset, min_length))
    )
    windows = unresolved.join(skewed_routes, "route").select(
        *DOC_KEY, "start", exploded_windows.alias("offset", "window")
    )
    start = F.col("start") + F.col("offset")
    windows = _with_min_doc_id(windows, "window", store).select(
        *DOC_KEY,
        start.alias("start"),
        (start + min_length).alias("end"),
        F.xxhash64("window").alias("route"),
        F.when(F.col("doc_id") == F.col("first_holder"), F.col("window")).alias(
            "piece"
        ),
    )
    non_skewed = unresolved.join(skewed_routes, "route", "left_anti")
    return (
        store(windows)
        .unionByName(non_skewed)
        .unionByName(fragments.filter(F.col("piece").isNull()))
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """
    grouped = spans.groupBy(*DOC_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    boundaries = grouped.select(
        *DOC_KEY,
        F.sort_array("spans.start").alias("starts"),
        F.sort_array("spans.end").alias("ends"),
    )
    merged_starts = F.filter(
        "starts",
        lambda start, index: F.coalesce(start > F.get("ends", index - 1), F.lit(True)),
    )
    merged_ends = F.filter(
        "ends",
        lambda end, index: F.coalesce(end < F.get("starts", index + 1), F.lit(True)),
    )
    merged_spans = F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return boundaries.select(*DOC_KEY, merged_spans.alias("removed"))


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes outside the sorted spans. Slices are cast to string as ``array_join`` does not take binary."""

    def extract_remaining_slices(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.array_join(evaluate_once(data, extract_remaining_slices), "").cast(
        "binary"
    )
