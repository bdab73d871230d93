"""Quality filtering based on simple text statistics and similarity to trusted documents.

The similarity score is the importance weight of Xie et al., "Data Selection for Language Models via
Importance Resampling" (2023), averaged per feature and thresholded instead of used for resampling.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattloom.llm.rows import (
    DOC_KEY,
    join_results,
    evaluate_once,
    broadcast_if_small,
    to_result_df,
    split_words,
    to_working_df,
)
from wattloom.sources.scratch import coalesce_partitions, materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# In nats per feature: a text is rejected if its typical feature is 22% rarer in trusted documents than in the corpus.
MIN_LOG_RATIO = -0.25
NUM_BUCKETS = 1 << 16

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOL_PATTERN = "[#*$%&|<>]"
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"
# Additive smoothing for both counts of a bucket, so that rare features have little effect on the score.
_PRIOR_COUNT = 20
# Log-ratios are summed as fixed-point integers, so results do not depend on summation order.
_SCALE = 1_000_000


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_log_ratio: float = MIN_LOG_RATIO,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Add the ``STATISTIC_COLUMNS``, ``base_failed``, ``log_ratio`` and the ``kept`` flag to every row.

    A text fails the base rules if it has under 10 words, or if over 20% of them are in repeated 5-grams.
    Otherwise it is kept if ``log_ratio`` is at least ``min_log_ratio``. ``log_ratio`` is the mean, over the
    text's hashed unigrams and bigrams, of the log-likelihood under the documents whose ``doc_id`` is in
    ``trusted_ids`` minus that under all documents. Both distributions are computed without sampling.

    Null text is treated as empty and fails. ``log_ratio`` is 0 for a text without tokens, and for all texts
    if none is trusted. Duplicate rows and rows with a null id are scored like any other. Other columns pass
    through, unless an output column has the same name.
    """
    scored = _with_quality_scores(
        to_working_df(docs), trusted_ids, min_log_ratio, num_buckets
    )
    return to_result_df(
        scored, docs, *STATISTIC_COLUMNS, "base_failed", "log_ratio", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    min_log_ratio: float = MIN_LOG_RATIO,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    return to_result_df(
        _with_quality_scores(
            to_working_df(docs), trusted_ids, min_log_ratio, num_buckets
        ).filter("kept"),
        docs,
    )


def _with_quality_scores(
    df: DataFrame, trusted_ids: DataFrame, min_log_ratio: float, num_buckets: int
) -> DataFrame:
    weights = broadcast_if_small(_compute_log_ratios(df, trusted_ids, num_buckets))
    weighted_features = _extract_hashed_features(df, num_buckets, *DOC_KEY).join(
        weights, "bucket"
    )
    scores = weighted_features.groupBy(*DOC_KEY).agg(
        (F.sum("weight") / F.count("*") / _SCALE).alias("log_ratio")
    )
    # Use a generator so that the statistics are computed once, however many filters reference them.
    stats_df = df.select(
        "*", F.inline(F.transform(F.array(split_words("text")), _compute_statistics))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    log_ratio = F.coalesce("log_ratio", F.lit(0.0))
    return join_results(stats_df, scores).withColumns(
        {
            "base_failed": base_failed,
            "log_ratio": log_ratio,
            "kept": ~base_failed & (log_ratio >= min_log_ratio),
        }
    )


def _extract_hashed_features(
    df: DataFrame, num_buckets: int, *passthrough_cols: str
) -> DataFrame:
    """Return one row per unigram and bigram, with its hash ``bucket``."""
    tokenized = df.select(
        *passthrough_cols,
        F.regexp_extract_all("text", F.lit(_TOKEN_PATTERN), 0).alias("tokens"),
    )
    # With a non-outer explode, Spark would infer a filter on the array size and tokenize every text twice.
    tokens = tokenized.select(
        "*", F.posexplode_outer("tokens").alias("position", "token")
    )
    unigram = F.xxhash64("token")
    bigram = F.when(
        F.col("position") > 0,
        F.xxhash64(F.get("tokens", F.col("position") - 1), "token"),
    )
    features = tokens.filter(F.col("token").isNotNull()).select(
        *passthrough_cols, F.explode(F.array(unigram, bigram)).alias("hash")
    )
    return features.filter(F.col("hash").isNotNull()).select(
        *passthrough_cols, F.pmod("hash", F.lit(num_buckets)).alias("bucket")
    )


def _compute_log_ratios(
    df: DataFrame, trusted_ids: DataFrame, num_buckets: int
) -> DataFrame:
    """Compute each non-empty bucket's ``weight``. Trusted counts are scaled to the corpus total before smoothing."""
    trusted_flags = materialize(
        coalesce_partitions(
            trusted_ids.select("doc_id", F.lit(True).alias("is_trusted")).distinct()
        ),
        "trusted",
    )
    features = _extract_hashed_features(
        df.join(broadcast_if_small(trusted_flags), "doc_id", "left"),
        num_buckets,
        "is_trusted",
    )
    counts = features.groupBy("bucket").agg(
        F.count("*").alias("raw"), F.count("is_trusted").alias("target")
    )
    counts = materialize(coalesce_partitions(counts), "feature-counts")
    raw_total, target_total = counts.agg(F.sum("raw"), F.sum("target")).first()
    scaled_target = (
        F.col("target") * (raw_total / target_total) if target_total else F.col("raw")
    )
    weight = F.log((scaled_target + _PRIOR_COUNT) / (F.col("raw") + _PRIOR_COUNT))
    return counts.select("bucket", F.rint(weight * _SCALE).cast("long").alias("weight"))


def _compute_statistics(words: Column) -> Column:
    non_blank_lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"\S"))
    values = (
        F.size(words),
        F.length(F.concat_ws("", words)),
        F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        evaluate_once(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        F.when(
            F.size(words) > REPEAT_WINDOW,
            evaluate_once(_hash_ngrams(words), _count_repeated_ngram_words),
        ).otherwise(0),
    )
    return F.struct(
        *(
            value.cast("long").alias(name)
            for name, value in zip(STATISTIC_COLUMNS, values)
        )
    )


def _hash_ngrams(words: Column) -> Column:
    """Return a 64-bit hash of each word n-gram. The hashes are only compared within one text."""

    def combine_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(hashes[start + offset] for offset in range(REPEAT_WINDOW))
            ),
        )

    return evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), combine_hashes
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Most texts have none and skip the sort."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    indexed_windows = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    n_repeat_words = evaluate_once(
        evaluate_once(F.sort_array(indexed_windows), find_duplicate_starts),
        count_covered_words,
    )
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        n_repeat_words
    )
