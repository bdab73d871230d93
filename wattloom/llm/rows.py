"""Shared helpers for preparing operator input and building operator output.

An operator computes narrow per-document results and joins them to the input rows at the end, to
minimize shuffling of the text. Results are keyed by ``doc_id`` and ``version``, a hash of the text,
so rows with the same id but different text get separate results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DOC_KEY = ["doc_id", "version"]

# About 100 MB of executor memory for rows with a few numeric columns.
BROADCAST_ROWS = 1_000_000

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DEFAULT_SPARK_CONF = {
    # Texts are far larger than the rows that Spark's default batch size is tuned for.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def apply_text_conf_defaults(spark: SparkSession) -> None:
    """Apply config defaults for large texts and skewed keys, unless already set on the session."""
    for name, value in _DEFAULT_SPARK_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def to_working_df(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` (null as empty), ``version`` and the input columns, renamed to avoid collisions."""
    apply_text_conf_defaults(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    df = docs.select(
        F.col("doc_id").cast("long"),
        text,
        F.xxhash64(text),
        F.col("text").isNotNull(),
        "*",
    )
    return df.toDF(
        "doc_id",
        "text",
        "version",
        "_has_text",
        *(f"_input_{index}" for index in range(len(docs.columns))),
    )


def _restore_column(name: str, index: int) -> Column:
    # Restore the text from its working copy, so that only one copy is shuffled.
    return (
        F.when(F.col("_has_text"), F.col("text"))
        if name == "text"
        else F.col(f"_input_{index}")
    )


def get_input_column(docs: DataFrame, name: str) -> Column:
    """Return an expression that reads an original input column from the output of ``to_working_df``."""
    return _restore_column(
        name, [column.lower() for column in docs.columns].index(name)
    )


def to_result_df(
    rows: DataFrame, docs: DataFrame, *result_names: str, **result_exprs: Column
) -> DataFrame:
    """Select the original input columns, then the results. A result replaces input columns of the same name."""
    results = {name: F.col(name) for name in result_names} | result_exprs
    input_names = [name.lower() for name in docs.columns]
    columns = [
        (
            results[name].alias(name)
            if name in results
            else _restore_column(name, index).alias(docs.columns[index])
        )
        for index, name in enumerate(input_names)
        if name not in results or name not in input_names[:index]
    ]
    return rows.select(
        *columns,
        *(
            value.alias(name)
            for name, value in results.items()
            if name not in input_names
        ),
    )


def join_results(
    rows: DataFrame, results: DataFrame, *, few: bool = False
) -> DataFrame:
    """Left join results to the working rows on ``DOC_KEY``, with null-safe equality on ``doc_id``.

    Results are broadcast only if the caller has checked the row count and set ``few``. Spark would rely on
    their size on disk, which greatly underestimates the in-memory size of offset arrays.
    """
    renamed = results.withColumnsRenamed(
        {"doc_id": "_found_id", "version": "_found_version"}
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("_found_id")) & (
        F.col("version") == F.col("_found_version")
    )
    return rows.join(
        renamed.hint("broadcast" if few else "merge"), join_condition, "left"
    ).drop("_found_id", "_found_version")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a narrow DataFrame is within the broadcast row limit."""
    return rows.count() <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small enough; otherwise leave it for a shuffle join."""
    return F.broadcast(rows) if is_broadcastable(rows) else rows


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element evaluation inside array functions."""
    return F.transform(F.array(value), func)[0]
