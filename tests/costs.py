"""Helpers for collecting stage metrics from the Spark jobs run in a block of code."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass
class StageMetrics:
    """Shuffle and output totals across all stages, and the highest per-task averages of any stage."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    writer_memory: int = 0
    rows_per_scan_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[StageMetrics]:
    """Collect metrics for the stages run inside the block. The yielded object is populated on exit."""
    metrics = StageMetrics()
    baseline_stage_id = max(
        (stage.stageId() for stage in _iter_stage_metrics(spark, 1)), default=-1
    )
    yield metrics
    for stage in _iter_stage_metrics(spark):
        if stage.stageId() <= baseline_stage_id:
            break
        num_tasks = max(stage.numCompleteTasks(), 1)
        metrics.shuffled_rows += stage.shuffleWriteRecords()
        metrics.shuffled_bytes += stage.shuffleWriteBytes()
        metrics.written_rows += stage.outputRecords()
        metrics.rows_per_scan_task = max(
            metrics.rows_per_scan_task, stage.inputRecords() // num_tasks
        )
        if stage.outputRecords():
            metrics.writer_memory = max(
                metrics.writer_memory, stage.peakExecutionMemory() // num_tasks
            )


def _iter_stage_metrics(spark: SparkSession, max_stages: int = 1000) -> Iterator:
    """Iterate over the metrics of the most recent stages, newest first."""
    scala_context = spark.sparkContext._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = scala_context.statusStore().stageList(
        None, False, False, empty_quantiles, spark._jvm.java.util.ArrayList()
    )
    return (stages.apply(index) for index in range(min(stages.size(), max_stages)))


def generate_dispatch_rows(
    spark: SparkSession, num_rows: int, days: int = 4, num_partitions: int = 2
) -> DataFrame:
    """Generate bronze rows with unique keys, spread round-robin over days from 2025-01-01 and ingested a day later."""
    df = spark.range(0, num_rows, 1, num_partitions).selectExpr(
        "id", f"DATE'2025-01-01' + int(id % {days}) AS day"
    )
    return df.selectExpr(
        "concat(day, ' 12:00:00') AS interval_datetime",
        "concat('U', id) AS duid",
        "concat('R', id % 101) AS region_id",
        "double(id + 1) AS dispatch_mw",
        "double(id + 2) AS availability_mw",
        "'WIND' AS fuel_type",
        "day + 1 AS ingestion_date",
        "concat(day, '.csv') AS source_file_name",
        "timestamp(day + 1) AS ingested_at",
    )
