"""Cluster near-duplicate documents by the exact Jaccard similarity of their word shingles.

The first three steps only prune pairs that provably cannot meet the threshold:

1. Skip documents with too many unshared shingles, and keep one representative of identical shingle sets.
2. Group the rest into tiles by size band and rarest shared shingles. Similar sets always share a tile.
3. Within a tile, compute an upper bound on each overlap from bit counts of hashed bitmaps, as in Sandes, Teodoro
   and Melo, "Bitmap filter: Speeding up exact set similarity joins with bitwise operations" (2020).
4. Verify the remaining candidates by fetching and intersecting their sorted shingle arrays.

Pairs that are already connected are never compared, so the cost of a large cluster is linear in its size.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattloom.llm.census import find_shared_keys
from wattloom.llm.rows import DOC_KEY, broadcast_if_small, to_result_df, to_working_df
from wattloom.llm.shingle_sets import (
    EDGE_SCHEMA,
    PROFILE_SCHEMA,
    SET,
    JaccardSimilarity,
)
from wattloom.operators.components import connected_components
from wattloom.sources.scratch import (
    Materializer,
    coalesce_partitions,
    materialize,
    workspace,
)

# Approximate limits on sets and shingles per block when splitting a tile. A task holds two blocks at a time.
BLOCK_SETS = 256
BLOCK_SHINGLES = 1 << 20

_TILE_KEYS = ["anchor", "band"]
_CELL_KEYS = [*_TILE_KEYS, "low_block", "high_block"]


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the smallest id in its connected component) for each ``doc_id``.

    Two documents are connected if their Jaccard similarity is at least ``min_percent`` percent. Words are split
    on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``shingle_words`` words forms one shingle;
    null texts and texts without words have no shingles and never match. Rows with the same id count as one
    document, represented by the text with the most shingles. Rows with a null id and extra columns are ignored.
    """
    return _build_clusters(
        to_working_df(docs), JaccardSimilarity(shingle_words, min_percent)
    ).drop("version")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep one row for the smallest id in each cluster (see ``cluster_near_duplicates``), plus all rows with a null id."""
    working_df = to_working_df(docs)
    representatives = _build_clusters(
        working_df, JaccardSimilarity(shingle_words, min_percent)
    ).filter(F.col("doc_id") == F.col("component_id"))
    return to_result_df(
        _filter_and_deduplicate(working_df, representatives).unionByName(
            working_df.filter(F.col("doc_id").isNull())
        ),
        docs,
    )


def _filter_and_deduplicate(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    return df.join(keys_df, DOC_KEY, "left_semi").dropDuplicates(DOC_KEY)


def _build_clusters(working_df: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    texts = working_df.filter(F.col("doc_id").isNotNull()).select(*DOC_KEY, "text")
    with workspace(working_df.sparkSession, "jaccard") as store:
        largest_version = F.max(F.struct("size", "version", "digest")).alias("standing")
        version_profiles = texts.mapInArrow(similarity.profiles, PROFILE_SCHEMA)
        profiles = store(
            version_profiles.groupBy("doc_id")
            .agg(largest_version)
            .select("doc_id", "standing.*")
        )
        by_digest = profiles.filter(F.col("size") > 0).groupBy("digest")
        duplicate_groups = by_digest.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("copies")
        ).filter(F.col("copies") > 1)
        node = F.coalesce("first", "doc_id").alias("node")
        doc_nodes = store(
            profiles.join(store(duplicate_groups), "digest", "left").select(
                *DOC_KEY, "size", node
            )
        )

        total_shingles = profiles.agg(F.sum("size")).first()[0] or 0
        shared_counts = (
            find_shared_keys(texts, similarity.shingles, total_shingles)
            .groupBy("doc_id")
            .agg(F.count("*").alias("reach"))
        )
        candidates = (
            doc_nodes.filter(F.col("doc_id") == F.col("node"))
            .join(shared_counts, "doc_id")
            .filter(_can_meet_threshold(similarity))
        )
        candidate_keys = broadcast_if_small(store(candidates.select(*DOC_KEY)))
        shingle_sets = store(
            _filter_and_deduplicate(texts, candidate_keys).mapInArrow(
                similarity.sets, SET
            ),
            bulky=True,
        )

        clusters = doc_nodes.join(
            _find_connected_components(shingle_sets, similarity, store), "node", "left"
        )
        component = F.coalesce("component", "node").alias("component_id")
        clusters = clusters.select(
            *DOC_KEY, F.col("size").alias("n_shingles"), component
        )
        return materialize(coalesce_partitions(clusters), "near-duplicates")


def _can_meet_threshold(similarity: JaccardSimilarity) -> Column:
    return 100 * F.col("reach") >= similarity.min_percent * F.col("size")


def _assign_tiles(
    shingle_sets: DataFrame, similarity: JaccardSimilarity, store: Materializer
) -> DataFrame:
    """Assign each shingle set to tiles using prefix filtering.

    Shared shingles are ordered by rarity and then by anchor (the smallest ``doc_id`` containing them), so an
    entire shared passage maps to one tile. If two sets first match at a given anchor, their overlap is at most
    ``reach``, the number of shingles from that point onwards. Sets close enough in size to match are at most
    one band apart, so each set is also replicated to the band below its own.
    """
    postings = shingle_sets.select(
        "doc_id", "size", F.explode("shingles").alias("shingle")
    )
    log_frequency = F.floor(F.log2(F.count("*"))).alias("spread")
    shingle_stats = postings.groupBy("shingle").agg(
        log_frequency, F.min("doc_id").alias("anchor")
    )
    shared_postings = postings.join(
        store(shingle_stats.filter(F.col("spread") > 0)), "shingle"
    )
    passages = shared_postings.groupBy("doc_id", "size", "spread", "anchor").count()
    suffix_window = Window.partitionBy("doc_id").orderBy(
        F.desc("spread"), F.desc("anchor")
    )
    prefixes = passages.withColumn("reach", F.sum("count").over(suffix_window)).filter(
        _can_meet_threshold(similarity)
    )
    entries = prefixes.groupBy("doc_id", "size", "anchor").agg(
        F.max("reach").alias("reach")
    )
    # Bands are slightly wider than necessary so that rounding errors cannot separate a matching pair.
    band = F.floor(F.log("size") / log(100.1 / similarity.min_percent))
    return entries.select(
        "*", F.posexplode(F.array(band, band - 1)).alias("visiting", "band")
    )


def _find_connected_components(
    shingle_sets: DataFrame, similarity: JaccardSimilarity, store: Materializer
) -> DataFrame:
    """Return the ``component`` of each connected ``node``, excluding the smallest node in each component.

    Each pass compares a tile's leading (pivot) blocks with all of its blocks, then removes the pivots. The first
    pass uses one pivot, which resolves small tiles and connects most of a large one. Later passes use increasingly
    many pivots, chosen only from blocks that contain sets outside the tile's largest component.
    """
    entries = store(_assign_tiles(shingle_sets, similarity, store))
    components = entries.select(
        F.col("doc_id").alias("node"), F.col("doc_id").alias("component")
    ).limit(0)
    max_pivots = 1
    while not entries.isEmpty():
        labelled = entries.join(components, F.col("doc_id") == F.col("node"), "left")
        labelled = labelled.select(
            *entries.columns, F.coalesce("component", "doc_id").alias("label")
        )
        tiles = store(_find_unresolved_tiles(labelled))
        if tiles.isEmpty():
            break
        num_eligible_blocks = F.when(
            F.col("label") == F.col("main_label"), F.col("blocks")
        ).otherwise(F.col("open_blocks"))
        block_id = F.pmod(F.hash("doc_id", F.lit(max_pivots)), num_eligible_blocks)
        blocks = store(labelled.join(tiles, _TILE_KEYS).withColumn("block", block_id))
        edges = _find_similarity_edges(blocks, shingle_sets, similarity, max_pivots)
        components = connected_components(
            edges.union(components), "node", "component", store
        )
        entries = blocks.filter(
            (F.col("open_blocks") > max_pivots) & (F.col("block") >= max_pivots)
        ).select(entries.columns)
        max_pivots *= 16
    return components


def _find_unresolved_tiles(entries: DataFrame) -> DataFrame:
    """Return tiles with multiple labels. The first ``open_blocks`` of their ``blocks`` hold all sets outside the largest component."""
    common_aggs = F.min("visiting").alias("visiting"), F.max("size").alias("size")
    by_label = entries.groupBy(*_TILE_KEYS, "label").agg(
        F.count("*").alias("sets"), *common_aggs
    )
    largest_component = F.max(F.struct("sets", "label")).alias("main")
    tiles = by_label.groupBy(*_TILE_KEYS).agg(
        F.sum("sets").alias("sets"), largest_component, *common_aggs
    )
    num_unresolved = F.col("sets") - F.col("main.sets")
    sets_per_block = F.least(F.lit(BLOCK_SETS), F.ceil(BLOCK_SHINGLES / F.col("size")))
    return tiles.filter((num_unresolved > 0) & (F.col("visiting") == 0)).select(
        *_TILE_KEYS,
        F.col("main.label").alias("main_label"),
        F.ceil(F.col("sets") / sets_per_block).alias("blocks"),
        F.ceil(num_unresolved / sets_per_block).alias("open_blocks"),
    )


def _find_similarity_edges(
    blocks: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    max_pivots: int,
) -> DataFrame:
    """Return edges connecting similar sets within each cell (a pivot block paired with a block of the same tile)."""
    num_pivots = F.least("open_blocks", F.lit(max_pivots))
    num_pairs = F.when(F.col("block") < num_pivots, F.col("blocks")).otherwise(
        num_pivots
    )
    with_bitmaps = blocks.join(shingle_sets.select("doc_id", "bitmap"), "doc_id")
    cells = with_bitmaps.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_pairs - 1))
    ).select(
        *_TILE_KEYS,
        F.least("block", "other").alias("low_block"),
        F.greatest("block", "other").alias("high_block"),
        *("doc_id", "label", "size", "reach", "visiting", "bitmap"),
    )
    candidates = cells.groupBy(*_CELL_KEYS).applyInArrow(
        lambda cell: similarity.candidates(cell), cells.schema
    )
    with_shingles = candidates.join(shingle_sets.select("doc_id", "shingles"), "doc_id")
    return with_shingles.groupBy(*_CELL_KEYS).applyInArrow(
        lambda cell: similarity.links(cell), EDGE_SCHEMA
    )
