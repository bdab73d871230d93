"""Bronze layer: raw landed records with source file and ingestion metadata."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattloom.functions.times import in_date_list
from wattloom.operators.stack import union_with_label
from wattloom.operators.touched import split_by_keys
from wattloom.sources.inbox import Inbox
from wattloom.sources.tables import (
    DatePartitionedTable,
    Day,
    VersionedTable,
    distinct_dates,
)

# A file counts as already loaded if these columns match a ledger entry.
_FILE_KEY_COLUMNS = ["file_uri", "file_size", "landed_at"]
# Identifies one load of a file, distinguishing its rows from imported rows with the same file name.
_LOAD_KEY_COLUMNS = ["source_file_name", "ingested_at"]
# Broadcast size of one load key, excluding the file name.
_LOAD_KEY_BYTES = 64
_LEDGER = "_ledger"

# Each batch commits independently. This caps its file list, which is collected and broadcast.
FILES_PER_BATCH = 20_000


def load_new_files(table: DatePartitionedTable, inbox: Inbox, **options) -> list[Day]:
    """Run ``load_files`` on all files in the inbox."""
    table.recover()
    return (
        load_files(table, inbox, inbox.list_files(), **options)
        if inbox.exists()
        else []
    )


def load_files(
    table: DatePartitionedTable,
    inbox: Inbox,
    files: DataFrame,
    *,
    stamp_arrival: bool = False,
    before_removing: Callable[[DataFrame], None] = lambda rows: None,
) -> list[Day]:
    """Append the listed files that are new or have changed, and return their ingestion dates.

    Records and the ledger of loaded files are committed together, so each file is loaded exactly once
    even if a run is interrupted and retried. A changed file replaces only the rows previously loaded
    from it; ``before_removing`` is called with those rows first.

    ``ingested_at`` is the load time or, with ``stamp_arrival``, the time the file landed.
    The latter orders corrections by arrival even if one run loads several days of files.
    """
    table.recover()
    ingested_at = (
        F.col("landed_at") if stamp_arrival else F.lit(datetime.now(timezone.utc))
    )
    files = files.withColumn("ingested_at", ingested_at)
    dates = set()
    while True:
        ledger_df = _ledger(table, files)
        pending_df = files.join(ledger_df, _FILE_KEY_COLUMNS, "left_anti").select(
            *files.columns
        )
        batch = (
            pending_df.orderBy("landed_at", "file_uri").limit(FILES_PER_BATCH).toArrow()
        )
        is_last_batch = batch.num_rows < FILES_PER_BATCH
        previous_loads = None
        if batch.num_rows and table.folder.has(_LEDGER):
            changed_df = ledger_df.join(
                F.broadcast(table.spark.createDataFrame(batch)), "file_uri", "left_semi"
            )
            if not changed_df.isEmpty():
                # Parts of the same source file are indistinguishable in the table, so reload all of them.
                parts_df = (
                    inbox.list_files()
                    .withColumn("ingested_at", ingested_at)
                    .join(changed_df, _LOAD_KEY_COLUMNS[0], "left_semi")
                )
                batch = (
                    table.spark.createDataFrame(batch)
                    .unionByName(parts_df)
                    .dropDuplicates(["file_uri"])
                    .toArrow()
                )
                previous_loads = (
                    ledger_df.join(changed_df, _LOAD_KEY_COLUMNS[0], "left_semi")
                    .select(*_LOAD_KEY_COLUMNS)
                    .toArrow()
                )
        if batch.num_rows:
            dates |= _load_file_batch(
                table, inbox, batch, previous_loads, before_removing
            )
        if is_last_batch:
            return list(dates)


def _ledger(table: DatePartitionedTable, files: DataFrame) -> DataFrame:
    """Read the ledger of files already loaded into the table, using the schema of ``files``."""
    if not table.folder.has(_LEDGER):
        return files.limit(0)
    return table.spark.read.schema(files.schema).parquet(f"{table.path}/{_LEDGER}/*")


def _load_file_batch(
    table: DatePartitionedTable,
    inbox: Inbox,
    batch: pa.Table,
    previous_loads: pa.Table | None,
    before_removing: Callable[[DataFrame], None],
) -> set[Day]:
    files = table.spark.createDataFrame(batch)
    dates = set(batch["ingestion_date"].to_pylist())
    splitter = None
    if previous_loads is not None:
        splitter = split_by_keys(
            table.spark.createDataFrame(previous_loads), previous_loads.nbytes
        )
        before_removing(splitter(table.read(dates)).touched)
    records_df = inbox.read_paths(batch["path"].to_pylist()).join(
        F.broadcast(files), "file_uri"
    )
    table.patch(dates, splitter, lambda _: records_df, {_LEDGER: files.coalesce(1)})
    return dates


def adopt_rows(table: DatePartitionedTable, rows: DataFrame) -> None:
    """Import externally loaded bronze rows for ingestion dates missing from the table."""
    existing_dates = table.changed_since(0)
    if not existing_dates:
        table.replace(rows)
        return
    missing_df = rows.filter(
        ~in_date_list(F.col("ingestion_date"), existing_dates).eqNullSafe(True)
    )
    if dates := distinct_dates(missing_df, "ingestion_date"):
        table.replace(missing_df, dates)


def overwrite_snapshot(
    table: VersionedTable, inbox: Inbox, ingestion_date: date | None = None, **progress
) -> None:
    """Overwrite the table with all inbox files, which together form one full snapshot."""
    snapshot_date = (
        F.current_date() if ingestion_date is None else F.lit(ingestion_date)
    )
    table.replace(inbox.read().withColumn("ingestion_date", snapshot_date), **progress)


def load_new_snapshot(table: VersionedTable, inbox: Inbox) -> bool:
    """Overwrite the snapshot as of its landing date. Return False if the files are missing or unchanged."""
    if not inbox.exists():
        return False
    agg_columns = [
        F.max("landed_at").cast("date"),
        F.bit_xor(F.xxhash64(*_FILE_KEY_COLUMNS)),
    ]
    landing_date, fingerprint = inbox.list_files().agg(*agg_columns).first()
    if fingerprint in (None, table.progress.load().get("files")):
        return False
    overwrite_snapshot(table, inbox, landing_date, files=fingerprint)
    return True


def get_first_delivery(bronze_df: DataFrame) -> DataFrame:
    """Return the rows with the earliest ingestion date."""
    return bronze_df.filter(
        F.col("ingestion_date") == bronze_df.agg(F.min("ingestion_date")).first()[0]
    )


def get_latest_delivery(bronze_df: DataFrame) -> DataFrame:
    """Return the rows with the latest ingestion date."""
    return bronze_df.filter(
        F.col("ingestion_date") == bronze_df.agg(F.max("ingestion_date")).first()[0]
    )


def reprocess_date(table: DatePartitionedTable, ingestion_date: date) -> None:
    """Keep only each file's latest load within one ingestion date, dropping failed and duplicate loads.

    The partition is not rewritten if there are no rows to drop.
    """

    def keep_latest_loads(df: DataFrame) -> DataFrame:
        latest_loads_df = df.groupBy("source_file_name").agg(
            F.max("ingested_at").alias("ingested_at")
        )
        return split_by_keys(latest_loads_df, key_bytes or 0)(df).touched

    table.recover()
    file_name, ingested_at = map(F.col, _LOAD_KEY_COLUMNS)
    has_rows_to_drop = (F.min(ingested_at) < F.max(ingested_at)) | F.bool_or(
        file_name.isNull() | ingested_at.isNull()
    )
    files = (
        table.read([ingestion_date])
        .groupBy(file_name)
        .agg(has_rows_to_drop.alias("has_surplus"))
    )
    needs_rewrite, key_bytes = files.agg(
        F.bool_or("has_surplus"), F.sum(F.octet_length(file_name) + _LOAD_KEY_BYTES)
    ).first()
    if needs_rewrite:
        table.rewrite([ingestion_date], keep_latest_loads)


def delete_ingestion_dates(
    table: DatePartitionedTable, ingestion_dates: Iterable[date]
) -> None:
    """Delete the given ingestion date partitions. Their files stay in the ledger, so they are not reloaded."""
    table.recover()
    if dates_to_delete := set(table.dates()).intersection(ingestion_dates):
        table.replace(table.read([]), dates_to_delete)


def compute_file_control_totals(bronze_df: DataFrame, measure: str) -> DataFrame:
    """Compute the row count, load count, last load time and sum of ``measure`` per ingestion date and file."""
    return bronze_df.groupBy("ingestion_date", "source_file_name").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("ingested_at").alias("load_count"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.sum(measure).alias(f"sum_{measure}"),
    )


def find_archive_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List the ingestion dates before the year of the latest load, which are eligible for cold storage.

    Moving the data is left to the storage lifecycle rules.
    """
    rows = union_with_label(
        {
            name: table.select("ingestion_date", "source_file_name")
            for name, table in tables.items()
        }
    )
    cutoff_date = rows.agg(F.trunc(F.max("ingestion_date"), "year")).first()[0]
    candidates_df = rows.filter(F.col("ingestion_date") < F.lit(cutoff_date)).groupBy(
        "table_name", "ingestion_date"
    )
    candidates_df = candidates_df.agg(
        F.year("ingestion_date").alias("archive_year"),
        F.count("*").alias("row_count"),
        F.count_distinct("source_file_name").alias("file_count"),
    )
    return candidates_df.withColumn(
        "year_row_count",
        F.sum("row_count").over(Window.partitionBy("table_name", "archive_year")),
    )
