"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import create_df, write_rows
from wattloom.llm.corpus import SCHEMAS

# Names that collide with the operators' intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "version",
    "_input_0",
    "_has_text",
    "_found_id",
    "size",
    "tokens",
    "words",
    "bucket",
    "language",
    "a.b",
)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocabulary: int = 10**9) -> str:
    """Generate random alphabetic words. The default vocabulary makes overlap between seeds very unlikely."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmr")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def modify_words(text: str, *positions: int, suffix: str = "x") -> str:
    return " ".join(
        word + suffix if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, non-Latin scripts, very long texts and words, and duplicate rows and ids."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "one"),
        (9004, "ÄÖÜ İstanbul ΟΔΟΣ 漢字かな 🙂🙂 é no\xa0break nul\x00byte " * 3),
        (9005, generate_text(9005, 20_000)),
        (9006, "z" * 70_000),
        (9007, generate_text(9007, 30)),
        (9007, generate_text(9007, 30)),
        (9008, generate_text(9008, 30)),
        (9008, generate_text(9009, 40)),
        (None, generate_text(9010, 30)),
        (None, None),
        (-(2**63), generate_text(9011, 30)),
        (2**63 - 1, generate_text(9011, 30)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with id, text, the ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    df = create_df(
        spark, rows, f"doc_id long, text string{extra_schema and ', ' + extra_schema}"
    ).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def assert_extra_columns_preserved(result_df: DataFrame, rows: Sequence) -> None:
    assert all(result_df.columns.count(name) == 1 for name in CONFLICTING_COLUMNS)
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def read_input_rows(corpus_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{corpus_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write a corpus with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_rows(
            corpus_dir / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema),
        )
    return str(corpus_dir)
