"""Detect training documents that overlap benchmark items, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions (Burkhardt and
Kärkkäinen, "Better filtering with gapped q-grams", 2003). Documents and items are joined on their seeds.
Each seed match gives a candidate alignment of an item with a document, which is then verified word by word.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.rows import (
    DOC_KEY,
    is_broadcastable,
    join_results,
    evaluate_once,
    broadcast_if_small,
    to_result_df,
    to_working_df,
)
from wattloom.sources.scratch import coalesce_partitions, materialize, workspace

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class OverlapRule:
    """Overlap criteria: a span of ``min_words`` aligned words with at most ``max_substitutions`` mismatches.

    To avoid false negatives, at least one of the ``masks`` must match wherever the substitutions occur.
    Items shorter than ``min_words`` require a full, exact match. Items shorter than the masks never match.
    """

    min_words: int = 13
    max_substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")

    def __post_init__(self):
        if len({len(mask) for mask in self.masks}) != 1 or not all(self.offsets):
            raise ValueError("the masks must be equally long, and each needs a one")
        placements = [
            {start + offset for offset in offsets}
            for offsets in self.offsets
            for start in range(self.min_words - self.span + 1)
        ]
        for substitutions in combinations(
            range(self.min_words), min(self.max_substitutions, self.min_words)
        ):
            if not any(placement.isdisjoint(substitutions) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substitutions}"
                )

    @property
    def span(self) -> int:
        """The length of the masks."""
        return len(self.masks[0])

    @property
    def offsets(self) -> list[list[int]]:
        """The offsets of the 1 bits in each mask."""
        return [
            [offset for offset, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]


DEFAULT_RULE = OverlapRule()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per alignment at which a document overlaps a ``benchmark`` row (``item_id``, ``text``).

    Each row has ``doc_id``, ``item_id`` and the longest matching span, given as ``first_word`` (zero-based index
    in the document) and ``n_words``. Words are lowercased runs of letters and digits, compared by 64-bit hash.
    Null texts and texts without words never match, null ids are preserved, and duplicate rows count once.
    """
    return _find_overlaps(to_working_df(docs), benchmark, rule).drop("version")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` and the ``longest_overlap`` in words to every row.

    See ``find_benchmark_overlaps``. Input columns are preserved unless an output column has the same name.
    """
    working_df = to_working_df(docs)
    overlaps = _find_overlaps(working_df, benchmark, rule)
    overlaps_by_doc = overlaps.groupBy(*DOC_KEY)
    overlap_stats = overlaps_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.max("n_words").alias("longest"),
    )
    return to_result_df(
        join_results(working_df, overlap_stats, few=is_broadcastable(overlaps)),
        docs,
        contaminated=F.col("longest").isNotNull(),
        item_ids=F.coalesce("items", F.array()),
        longest_overlap=F.coalesce("longest", F.lit(0)),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop rows that overlap the benchmark (see ``find_benchmark_overlaps``), leaving the columns unchanged."""
    working_df = to_working_df(docs)
    overlaps = _find_overlaps(working_df, benchmark, rule)
    contaminated_docs = overlaps.select(
        *DOC_KEY, F.lit(True).alias("contaminated")
    ).distinct()
    return to_result_df(
        join_results(
            working_df, contaminated_docs, few=is_broadcastable(overlaps)
        ).filter(F.col("contaminated").isNull()),
        docs,
    )


def _find_overlaps(
    working_df: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    texts = working_df.select(*DOC_KEY, "text")
    with workspace(working_df.sparkSession, "overlaps") as store:
        tokenized = benchmark.select("item_id", _hash_words().alias("words")).distinct()
        items = store(tokenized.withColumn("item", F.xxhash64("words")))
        distinct_items = store(items.select("item", "words").distinct())
        alignments = store(_find_candidate_alignments(texts, distinct_items, rule))
        alignments_agg = F.collect_list(F.struct("item", "item_size", "shift")).alias(
            "alignments"
        )
        candidates = join_results(
            texts,
            alignments.groupBy(*DOC_KEY).agg(alignments_agg),
            few=is_broadcastable(alignments),
        )
        candidates = candidates.filter(F.col("alignments").isNotNull())
        aligned = candidates.select(
            *DOC_KEY, F.inline(evaluate_once(_hash_words(), _extract_passages))
        ).join(distinct_items, "item")
        verified = store(_verify_alignments(aligned, rule), bulky=True).join(
            items.select("item", "item_id"), "item"
        )
        overlaps = verified.select(
            *DOC_KEY, "item_id", "first_word", "n_words"
        ).distinct()
        return materialize(coalesce_partitions(overlaps), "overlaps")


def _hash_words() -> Column:
    return F.transform(
        F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0),
        lambda word: F.xxhash64(word),
    )


def _generate_seeds(df: DataFrame, rule: OverlapRule, position_col: str) -> DataFrame:
    """Explode ``words`` into one ``seed`` row per mask and position."""
    words = F.col("words")
    last_start = F.size("words") - rule.span
    positions_df = df.select(
        "*",
        F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start))).alias(
            position_col
        ),
    )
    seeds = [
        F.xxhash64(
            F.lit(mask_index),
            *(words[F.col(position_col) + offset] for offset in offsets),
        )
        for mask_index, offsets in enumerate(rule.offsets)
    ]
    return positions_df.select("*", F.explode(F.array(*seeds)).alias("seed")).drop(
        "words"
    )


def _find_candidate_alignments(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join texts to items on their seeds. ``shift`` is the word offset in the text at which the item would start."""
    item_seeds = broadcast_if_small(
        _generate_seeds(
            items.withColumn("item_size", F.size("words")), rule, "item_position"
        )
    )
    seed_matches = _generate_seeds(
        texts.select(*DOC_KEY, _hash_words().alias("words")), rule, "position"
    ).join(item_seeds, "seed")
    alignments = seed_matches.select(
        *DOC_KEY,
        "item",
        "item_size",
        (F.col("position") - F.col("item_position")).alias("shift"),
    )
    return alignments.distinct()


def _extract_passages(words: Column) -> Column:
    """Add ``passage`` (the document words aligned with the item) and its start index ``first`` to each alignment."""

    def with_passage(alignment: Column) -> Column:
        start = F.greatest(alignment["shift"], F.lit(0))
        size = alignment["shift"] + alignment["item_size"] - start
        return alignment.withField("first", start).withField(
            "passage", F.slice(words, start + 1, size)
        )

    return F.transform("alignments", with_passage)


def _verify_alignments(aligned: DataFrame, rule: OverlapRule) -> DataFrame:
    """Compare each ``passage`` with the item's aligned ``words``, and keep the longest span if it satisfies ``rule``."""
    passage = F.col("passage")
    size = F.size("passage")
    item_offset = F.col("first") - F.col("shift")
    mismatches = F.filter(
        F.sequence(F.lit(0), size - 1),
        lambda i: passage[i] != F.col("words")[i + item_offset],
    )

    def find_longest_span(boundaries: Column) -> Column:
        def get_span_after(boundary: Column, index: Column) -> Column:
            end = F.coalesce(
                F.get(boundaries, index + rule.max_substitutions + 1), size
            )
            return F.struct(
                (boundary + 1 - end).alias("minus_words"), (boundary + 1).alias("start")
            )

        longest_span = F.array_min(F.transform(boundaries, get_span_after))
        return longest_span.withField(
            "whole", (F.size(boundaries) == 1) & (size == F.col("item_size"))
        )

    spans = aligned.select(
        "*",
        F.inline(
            F.transform(F.array(F.array_prepend(mismatches, -1)), find_longest_span)
        ),
    )
    n_words = -F.col("minus_words")
    return spans.filter((n_words >= rule.min_words) | F.col("whole")).select(
        *DOC_KEY,
        "item",
        (F.col("first") + F.col("start")).alias("first_word"),
        n_words.alias("n_words"),
    )
