"""Streaming ingestion of CSV files into a bronze table or a full warehouse."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wattloom.market_data import BATCH_BYTES
from wattloom.operators.stack import union_with_label
from wattloom.plans.bronze import load_files
from wattloom.plans.daily_load import refresh_layers
from wattloom.plans.silver import forget_rows
from wattloom.plans.warehouse import Warehouse
from wattloom.session import run_concurrently
from wattloom.sources.files import Folder
from wattloom.sources.inbox import Inbox
from wattloom.sources.tables import DatePartitionedTable
from wattloom.streaming.job import start_query

# Loads the files in a subset of an inbox's file listing.
Loader = Callable[[DataFrame], object]


def _watch_inboxes(
    loaders: Mapping[Inbox, Loader],
    after_batch: Callable[[], object],
    checkpoint: str,
    every: str | None,
    batch_bytes: int,
) -> StreamingQuery:
    """Start a query that passes each inbox's new files to its loader, in size-limited micro-batches."""

    def process_batch(files_df: DataFrame, _: int) -> None:
        def load_inbox(inbox: Inbox) -> None:
            inbox.refuse_hidden_files()
            loaders[inbox](
                files_df.filter(F.col("feed") == inbox.feed.name).drop("feed")
            )

        run_concurrently(
            files_df.sparkSession, *(partial(load_inbox, inbox) for inbox in loaders)
        )
        after_batch()

    for inbox in loaders:
        inbox.refuse_hidden_files()
    file_stream = union_with_label(
        {inbox.feed.name: inbox.watch_files(batch_bytes) for inbox in loaders}, "feed"
    )
    return start_query(
        file_stream.writeStream.foreachBatch(process_batch), checkpoint, every
    )


class StreamingIngest:
    """Streams files from an inbox into a bronze table, which other streaming jobs can use as a source.

    The checkpoint tracks discovered files and the table's ledger tracks loaded files, so each file
    is loaded exactly once. See ``load_files`` for ``stamp_arrival``.
    """

    def __init__(
        self,
        inbox: Inbox,
        folder: str,
        *,
        stamp_arrival: bool = False,
        batch_bytes: int = BATCH_BYTES,
    ):
        feed = inbox.feed
        self.table = DatePartitionedTable(
            inbox.spark,
            f"{folder}/{feed.bronze_name}",
            feed.bronze_schema,
            "ingestion_date",
        )
        self._loaders = {
            inbox: partial(load_files, self.table, inbox, stamp_arrival=stamp_arrival)
        }
        self._checkpoint = f"{folder}/checkpoint"
        self._batch_bytes = batch_bytes

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start ingestion with a trigger interval such as ``5 minutes``. If omitted, load available files and stop."""
        return _watch_inboxes(
            self._loaders, lambda: None, self._checkpoint, every, self._batch_bytes
        )

    def catch_up(self) -> DataFrame:
        """Load the files that have landed since the last run, stop, and return the table."""
        self.start().awaitTermination()
        return self.table.read()

    def read_stream(self) -> DataFrame:
        """Return the bronze table as a streaming DataFrame."""
        self.table.folder.create()
        reader = self.table.spark.readStream.schema(self.table.schema).option(
            "maxBytesPerTrigger", self._batch_bytes
        )
        return reader.parquet(self.table.path).select(*self.table.schema.names)


def stream_into_warehouse(
    warehouse: Warehouse,
    inboxes: Iterable[Inbox],
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Update all warehouse layers incrementally as interval files land.

    This uses the same steps, tables and ledgers as the daily batch job, so neither reloads a file that the
    other has loaded. The two can alternate but must not run concurrently.
    """

    def build_loader(inbox: Inbox) -> Loader:
        retract = partial(forget_rows, warehouse.silver[inbox.feed], inbox.feed)
        return partial(
            load_files,
            warehouse.bronze[inbox.feed],
            inbox,
            stamp_arrival=True,
            before_removing=retract,
        )

    loaders = {inbox: build_loader(inbox) for inbox in inboxes}
    checkpoint = f"{warehouse.root}/_stream"
    # A new stream with pending files is guaranteed to run a micro-batch, which brings every layer up to date.
    # Skip the initial refresh in that case, since late rows in that batch would rewrite the same data.
    is_new_stream = not Folder(warehouse.spark, checkpoint).exists()
    if is_new_stream and any(
        inbox.exists() and not inbox.list_files().isEmpty() for inbox in loaders
    ):
        warehouse.publish()
    else:
        refresh_layers(warehouse)
    return _watch_inboxes(
        loaders, partial(refresh_layers, warehouse), checkpoint, every, batch_bytes
    )
