"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattloom.session import settings
from wattloom.sources.files import Folder


class Materializer(Protocol):
    """Writes a DataFrame to scratch storage and reads it back. Applies ``coalesce_partitions`` unless ``bulky``."""

    def __call__(self, rows: DataFrame, *, bulky: bool = False) -> DataFrame: ...


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wattloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``. A checkpoint directory is optional only in local mode."""
    return f"{_get_scratch_root(spark)}/wattloom-{label}-{uuid4().hex}"


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Temporarily make Spark delete shuffle files when a write finishes instead of at a later garbage collection."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def coalesce_partitions(rows: DataFrame) -> DataFrame:
    """Coalesce a narrow DataFrame, such as keys and counts, keeping enough partitions to use every core.

    Shuffle partitions are sized for full records, so writing one file per partition would produce tiny files.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.coalesce(
        max(shuffle_partitions // 8, 2 * spark.sparkContext.defaultParallelism)
    )


def _materialize(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This truncates lineage and gives a stable snapshot for reuse. Unlike a checkpoint, the copy is
    columnar and has a known size, which Spark needs in order to choose a join strategy.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a ``Materializer`` for a job's intermediate results, and delete them all on exit."""
    folder = Folder(spark, _get_scratch_root(spark)).draft(f"wattloom-{label}")

    def materialize_in_workspace(rows: DataFrame, *, bulky: bool = False) -> DataFrame:
        with shuffle_cleanup(rows.sparkSession):
            return _materialize(
                rows if bulky else coalesce_partitions(rows),
                f"{folder.path}/{uuid4().hex}",
                "zstd",
            )

    try:
        yield materialize_in_workspace
    finally:
        folder.discard()
