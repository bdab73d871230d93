"""Schemas and readers for corpus tables, each stored as a ``<table name>.parquet`` file or directory under one root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{str(corpus_dir).rstrip('/')}/{table_name}.parquet"
    )


def read_trusted_doc_ids(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the ``doc_id`` of every document labelled as high quality."""
    return (
        read_table(spark, corpus_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
