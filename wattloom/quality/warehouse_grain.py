"""Check that each warehouse table and report is unique at its expected grain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.operators.stack import union_with_label
from wattloom.plans.gold import (
    GENERATION_MIX,
    PRICE_SUMMARY,
    TOP_GENERATORS,
    top_units_by_energy,
)
from wattloom.plans.warehouse import Warehouse
from wattloom.schemas import (
    DISPATCH,
    ENRICHED_NAME,
    GENERATORS,
    HISTORY_NAME,
    INTERVAL_FEEDS,
)
from wattloom.session import bounded_tasks
from wattloom.sources.scratch import materialize

GRAINS = {
    **{f"bronze.{feed.bronze_name}": feed.grain for feed in INTERVAL_FEEDS},
    f"bronze.{GENERATORS.bronze_name}": ["duid"],
    **{f"silver.{feed.silver_name}": feed.grain for feed in INTERVAL_FEEDS},
    f"silver.{HISTORY_NAME}": ["duid", "effective_from"],
    f"silver.{ENRICHED_NAME}": DISPATCH.grain,
    f"gold.{PRICE_SUMMARY.view_name}": ["region_id"],
    f"gold.{GENERATION_MIX.view_name}": ["region_id", "fuel_type_category"],
    f"gold.{TOP_GENERATORS.view_name}": ["duid"],
}


def summarize_grain(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct keys (as stored, including nulls) and duplicate keys in each table and report.

    Duplicates are expected in bronze. In the enriched view they come from overlapping versions, and
    in the top generators report from units whose attributes changed.
    """
    datasets = {name: table.read() for name, table in warehouse.tables().items()}
    for report, materialized in warehouse.gold.items():
        # The final top generators report drops duid, so recompute it from the daily totals.
        df = (
            top_units_by_energy(materialized.daily.read())
            if report is TOP_GENERATORS
            else materialized.finished.read()
        )
        datasets[f"gold.{report.view_name}"] = df
    summary = union_with_label(
        {name: _count_keys(datasets[name], grain) for name, grain in GRAINS.items()},
        "object_name",
    )
    position = F.array_position(F.lit(list(GRAINS)), F.col("object_name"))
    # Keys are nearly unique, so a task's aggregation state grows with the number of rows it reads.
    with bounded_tasks(warehouse.spark):
        return materialize(
            summary.repartition(1).sortWithinPartitions(position), "grains"
        )


def _count_keys(df: DataFrame, grain: Sequence[str]) -> DataFrame:
    key_counts = df.groupBy(*grain).agg(F.count("*").alias("copies"))
    return key_counts.agg(
        F.lit(",".join(grain)).alias("grain"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("row_count"),
        F.count("*").alias("key_count"),
        F.count_if(F.col("copies") > 1).alias("repeated_keys"),
    )
