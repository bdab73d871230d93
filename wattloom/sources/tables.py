"""Plain Parquet tables with recoverable writes, so an interrupted job can safely be rerun.

Each table supports a single writer at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from datetime import date
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from wattloom.operators.touched import Splitter
from wattloom.session import bounded_tasks, shared_setting, use_utc
from wattloom.sources.files import Folder, ProgressStore, RetentionQueue

_log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Each task writes one file per date in its input. For a daily load that is cheaper than an extra shuffle.
# Writes that span more dates than this are rebalanced by date first to avoid small files.
MAX_DATES_PER_TASK = 31

# Correcting a row rewrites its whole file, so this limits write amplification.
ROWS_PER_FILE = 2_000_000

# Each open file buffers one row group, and a row group is the smallest unit that a task can read.
_ROW_GROUP_BYTES = 8 * 2**20
_COMPRESSION = "zstd"

Day = date | None


def distinct_dates(rows: DataFrame, column: str) -> list[Day]:
    """Collect the distinct dates in a column. Date cardinality stays low regardless of data volume."""
    return [row[0] for row in rows.select(column).distinct().collect()]


def _partition_value(day: Day) -> str:
    return day.isoformat() if day else _NULL_PARTITION


def _partition_date(value: str) -> Day:
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


class Table:
    """A folder of Parquet files with an explicit schema and a progress store for the job that writes it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        use_utc(spark)
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self.progress = ProgressStore(spark, f"{self.path}/_progress")

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        if not paths:
            # Catalyst recognizes this as an empty relation and optimizes away joins and unions with it.
            columns = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            ]
            return self.spark.range(0).selectExpr(*columns).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .options(**options)
            .parquet(*paths)
            .select(*self.schema.names)
        )


class VersionedTable(Table):
    """An unpartitioned table that is fully replaced on every write.

    Each write goes to a new folder, which then atomically becomes the current version. Readers and
    restarted jobs see either the old or the new version, and the new one may be derived from the old.

    Earlier versions remain readable. If ``keep_all`` is false, a run deletes its own oldest versions
    once it exceeds the retention limit.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, keep_all: bool = True
    ):
        super().__init__(spark, path, schema)
        self._written = None if keep_all else RetentionQueue()

    def version(self) -> str | None:
        """Return the current version's folder name, or ``None`` before the first write."""
        return self.progress.load().get("version")

    def read(self, version: str | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self.version()
        return self._scan(f"{self.path}/{version}") if version else self._scan()

    def replace(self, rows: DataFrame, **progress) -> None:
        """Replace all rows and commit the ``progress`` values atomically with the new version."""
        new_version = self.folder.draft("version")
        rows.select(*self.schema.names).write.parquet(
            new_version.path, compression=_COMPRESSION
        )
        self.progress.update(version=new_version.name, **progress)
        _log.info("replaced %s", self.path)
        if self._written is not None:
            self._written.add(new_version)


class Patch(NamedTuple):
    """Metadata for a ``DatePartitionedTable.patch`` call.

    ``split`` selected the rows that were replaced, and ``files`` lists the paths that were written.
    """

    revision: int
    dates: Collection[Day]
    new_dates: Collection[Day]
    split: Splitter | None
    files: list[str]


class DatePartitionedTable(Table):
    """A date-partitioned table that is updated by replacing whole partitions or individual files.

    Every write increments the table's revision and records the affected dates, so downstream jobs
    can find the partitions that changed since their last run.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ):
        super().__init__(spark, path, schema)
        self.date_column = date_column
        self.partition_columns = [date_column]
        self._last_patch: Patch | None = None

    def dates(self) -> list[Day]:
        """Return the partition dates from the folder names, without reading any data."""
        return [
            _partition_date(name.partition("=")[2])
            for name in self.folder.names(f"{self.date_column}=*")
        ]

    def revision(self) -> int:
        """Return the number of committed writes."""
        return max(self.progress.load().get("revisions", {}).values(), default=0)

    def changed_since(self, revision: int) -> list[Day]:
        """Return the partition dates written after the given revision."""
        revisions = self.progress.load().get("revisions", {})
        return [
            _partition_date(value)
            for value, last_revision in revisions.items()
            if last_revision > revision
        ]

    def patch_since(self, revision: int) -> Patch | None:
        """Return this run's last patch if it is the only write since the given revision.

        This lets downstream jobs avoid reprocessing whole partitions.
        """
        patch = self._last_patch
        return (
            patch
            if patch and patch.revision == revision + 1 == self.revision()
            else None
        )

    def read(self, dates: Iterable[Day] | None = None) -> DataFrame:
        """Read the whole table, or only the given dates without listing files in other partitions."""
        existing_dates = set(self.dates())
        if dates is None and existing_dates:
            return self._scan(self.path)
        return self.read_files(
            sorted(map(self._folder_of, existing_dates.intersection(dates or ())))
        )

    def read_files(self, names: Iterable[str]) -> DataFrame:
        """Read the given files or partition folders, relative to the table root."""
        return self._scan(
            *(f"{self.path}/{name}" for name in names), basePath=self.path
        )

    def replace(self, rows: DataFrame, dates: Collection[Day] | None = None) -> None:
        """Overwrite the partitions for ``dates``, defaulting to the dates in ``rows``.

        ``rows`` must not be derived from this table. Partitions in ``dates`` that receive no rows are dropped.
        """
        dates = distinct_dates(rows, self.date_column) if dates is None else dates
        folders = [
            self._folder_of(day) for day in set(self.dates()).intersection(dates)
        ]
        last_files = {name: self.folder.last_name(f"{name}/*") for name in folders}
        self._write(rows, dates, self.path)
        # Spark generates new file names on every write, so an unchanged name means the partition received no rows.
        self._retire(
            [
                name
                for name in folders
                if self.folder.last_name(f"{name}/*") == last_files[name]
            ],
            uuid4().hex,
        )
        self._note_write(dates)

    def rewrite(
        self, dates: Collection[Day], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the partitions for ``dates`` and overwrite them with the result.

        Spark replaces partitions one at a time, so a failure partway through could lose the only copy of
        some rows. The result is staged first so that ``recover`` can finish the overwrite from that copy.
        """
        self.recover()
        if not dates:
            return
        transformed_df = transform(self.read(dates))
        if set(dates).isdisjoint(self.dates()):
            self.replace(transformed_df, dates)
            return
        staging = self.folder.draft("_staged")
        transformed_df.write.parquet(f"{staging.path}/rows", compression=_COMPRESSION)
        self.progress.update(
            staged={
                "folder": f"{staging.name}/rows",
                "dates": list(map(_partition_value, dates)),
            }
        )
        self.recover()
        staging.discard()

    def patch(
        self,
        dates: Collection[Day],
        split: Splitter | None,
        transform: Callable[[DataFrame], DataFrame],
        logs: Mapping[str, DataFrame] | None = None,
        **progress,
    ) -> None:
        """Replace the rows that ``split`` matches within ``dates`` with the result of applying ``transform`` to them.

        If ``split`` is ``None``, no rows match and the output of ``transform`` is appended.

        The update is copy-on-write: only files with a matched row are rewritten, and their other rows are copied
        unchanged. New files are written once to a staging folder and then moved into place. The ``logs`` rows,
        keyed by their table's subfolder, and the ``progress`` values are part of the same commit. Once the pending
        move is recorded, ``recover`` can complete all of it. Partitions left empty are dropped.
        """
        self.recover()
        new_dates = set(dates).difference(self.dates())
        old_files = []
        matched_df = self._scan()
        unmatched_df = self._scan()
        if split is not None and len(new_dates) < len(dates):
            existing_df = self.read(dates).withColumn(
                "_file", F.substring_index("_metadata.file_path", "/", -2)
            )
            old_files = sorted(
                name
                for (name,) in split(existing_df)
                .touched.select("_file")
                .distinct()
                .collect()
            )
            matched_df, unmatched_df = split(self.read_files(old_files))
        staging = self.folder.draft("_staged")
        self._write(
            unmatched_df.unionByName(transform(matched_df).select(*self.schema.names)),
            dates,
            staging.path,
        )
        for name, log_df in (logs or {}).items():
            log_df.write.parquet(f"{staging.path}/{name}")
        patterns = [
            self._folder_of(day) + ("" if day in new_dates else "/part-*")
            for day in dates
        ]
        new_files = list(
            chain.from_iterable(map(Folder(self.spark, staging.path).names, patterns))
        )
        move = {
            "folder": staging.name,
            "outgoing": old_files,
            "dates": list(map(_partition_value, dates)),
        }
        self.progress.update(moving=move | {"progress": progress})
        self.recover()
        staging.discard()
        self._last_patch = Patch(self.revision(), dates, new_dates, split, new_files)

    def recover(self) -> None:
        """Complete any rewrite or patch that has been staged but not yet committed."""
        pending = self.progress.load()
        if staged := pending.get("staged"):
            self.replace(
                self._scan(f"{self.path}/{staged['folder']}"),
                list(map(_partition_date, staged["dates"])),
            )
        if move := pending.get("moving"):
            self._retire(move["outgoing"], move["folder"])
            staging = Folder(self.spark, f"{self.path}/{move['folder']}")
            for name in staging.names("*=*"):
                if not self.folder.has(name):
                    self.folder.rename(f"{move['folder']}/{name}", name)
            for name in staging.names("*/part-*"):
                self.folder.rename(f"{move['folder']}/{name}", name)
            partitions = {name.partition("/")[0] for name in move["outgoing"]}
            self._retire(
                [
                    name
                    for name in partitions
                    if not self.folder.last_name(f"{name}/part-*")
                ],
                uuid4().hex,
            )
            self._note_write(
                list(map(_partition_date, move["dates"])), **move["progress"]
            )

    def _folder_of(self, day: Day) -> str:
        return f"{self.date_column}={_partition_value(day)}"

    def _retire(self, names: Iterable[str], label: str) -> None:
        """Soft-delete files or partitions by moving them to ``_retired``, for storage lifecycle rules to expire."""
        for name in filter(self.folder.has, names):
            self.folder.rename(name, f"_retired/{label}/{name}")

    def _note_write(self, dates: Collection[Day], **progress) -> None:
        revisions = self.progress.load().get("revisions", {})
        new_revisions = dict.fromkeys(
            map(_partition_value, dates), max(revisions.values(), default=0) + 1
        )
        self.progress.update(
            revisions=revisions | new_revisions, staged=None, moving=None, **progress
        )
        _log.info("wrote %d date(s) of %s", len(new_revisions), self.path)

    def _write(self, rows: DataFrame, dates: Collection[Day], path: str) -> None:
        rows = rows.select(*self.schema.names)
        if len(dates) > MAX_DATES_PER_TASK:
            # Unlike repartition, rebalance splits skewed dates that are too large for one task.
            rows = rows.hint("rebalance", self.date_column)
        writer = rows.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=ROWS_PER_FILE
        )
        writer = writer.option("parquet.block.size", _ROW_GROUP_BYTES)
        # With one concurrent writer per date, a task does not have to buffer and sort its rows by date.
        max_writers_conf = (
            "spark.sql.maxConcurrentOutputFileWriters",
            str(MAX_DATES_PER_TASK + 1),
        )
        with shared_setting(rows.sparkSession, *max_writers_conf), bounded_tasks(
            rows.sparkSession
        ):
            writer.parquet(
                path,
                mode="overwrite",
                partitionBy=self.partition_columns,
                compression=_COMPRESSION,
            )


class MicroBatchTable(DatePartitionedTable):
    """A date-partitioned table with idempotent streaming appends.

    Each date is subpartitioned by ``batch_id``, so a replayed micro-batch overwrites its own rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, date_column: str
    ):
        super().__init__(
            spark,
            path,
            StructType([*schema, StructField("batch_id", LongType())]),
            date_column,
        )
        self.partition_columns.append("batch_id")

    def append(self, rows: DataFrame, dates: Collection[Day], batch_id: int) -> None:
        """Append a micro-batch. Every row's date must be in ``dates``."""
        self._write(
            rows.withColumn("batch_id", F.lit(batch_id).cast("long")), dates, self.path
        )

    def earlier_rows(self, dates: Iterable[Day], batch_id: int) -> DataFrame:
        """Read the rows for the given dates from micro-batches before ``batch_id``."""
        return self.read(dates).filter(F.col("batch_id") < batch_id).drop("batch_id")

    def read_all(self) -> DataFrame:
        """Read the rows from all micro-batches, without the ``batch_id`` column."""
        return self.read().drop("batch_id")
