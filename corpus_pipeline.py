"""Pipeline from raw documents to token ids: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory containing
the labels and benchmark. Stage output is materialized to shared scratch storage, so losing an executor
requires recomputing at most one stage. All stages except the last preserve their input columns,
regardless of column names, and every stage handles empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattloom.llm.bpe import round_trip
from wattloom.llm.corpus import read_table, read_trusted_doc_ids
from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.jaccard import drop_near_duplicates
from wattloom.llm.line_dedup import drop_boilerplate
from wattloom.llm.quality import drop_low_quality
from wattloom.session import build_session
from wattloom.sources.scratch import materialize, workspace


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or dissimilar to the trusted documents."""
    return drop_low_quality(docs, read_trusted_doc_ids(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents, and recompute ``n_chars``."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text overlaps a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def bpe_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids and decoded text for each row. Null text produces no tokens."""
    encoded_df = round_trip(docs.select("doc_id", "text"))
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        "decoded",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("bpe_encoding", bpe_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents. Only the final output is retained in scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with workspace(spark, "pipeline") as checkpoint:
        for _, stage in filter_stages:
            docs = checkpoint(stage(spark, docs, sf_dir), bulky=True)
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline with the input and output directories given on the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokenized documents")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
