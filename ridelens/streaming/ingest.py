"""Ingest device archives continuously, as buses upload them.

Spark's file source processes each path once and skips hidden files, so it would miss a corrected upload. Instead, each
trigger lists the folder and anti-joins the changed listing pages against a ledger of already ingested file versions.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.streaming import StreamingQuery

from ridelens.locations import AnyPath, Location
from ridelens.plans.ingest import (
    UNREADABLE_FOLDER,
    parse_archives,
    report_unreadable,
    storable_pings,
    retryable_archives,
)
from ridelens.schemas import DATE, LONG, TEXT, schema
from ridelens.scratch import materialize, scratch_scope
from ridelens.sources import archives
from ridelens.sources.dated_table import DatePartitionedTable
from ridelens.sources.listing import FILE_VERSION_COLUMNS, FolderWatcher
from ridelens.sources.ping_store import PingStore
from ridelens.streaming import batches

LEDGER_FOLDER = "_uploads"

_LEDGER_SCHEMA = schema(event_date=DATE, path=TEXT, size=LONG, modified=LONG)


def ingest_archives(
    spark: SparkSession,
    source: AnyPath,
    store: AnyPath,
    year: int,
    files_per_batch: int = 10_000,
    every: str | None = None,
) -> StreamingQuery:
    """Store each of the year's records exactly once, even with duplicate or late uploads.

    A file is reprocessed when its size or modification time changes, and one that fails to open is retried on the next
    trigger. Duplicates arrive weeks apart, beyond any watermark, so each batch is deduplicated against the store. A
    batch is recorded in the ledger only after it is written to the store, and reprocessing it is idempotent.
    """
    uploads = Location(spark, source)
    ping_store = PingStore(spark, store)
    root = ping_store.root
    watcher = FolderWatcher(uploads)
    ledger = DatePartitionedTable(spark, root / LEDGER_FOLDER, _LEDGER_SCHEMA)

    @scratch_scope()
    def ingest_batch(files: DataFrame) -> bool:
        """Ingest the files and return whether all of them could be opened."""
        parsed = parse_archives(archives.open_uploads(files, uploads))
        unreadable = archives.select_unreadable(parsed)
        if not unreadable.isEmpty():
            report_unreadable(
                unreadable,
                root / UNREADABLE_FOLDER,
                f"batch-{datetime.now(UTC):%Y%m%dT%H%M%S%f}",
            )
        ping_store.add_new(storable_pings(parsed, year))
        ledger.compact(
            ledger.append(
                files.join(retryable_archives(unreadable), "file_name", "left_anti")
            )
        )
        return retryable_archives(unreadable).isEmpty()

    def on_trigger(*_: object) -> None:
        if (changed := watcher.look()) is None:
            return
        ledger.recover()
        listed_files = archives.filter_valid_names(changed).withColumnRenamed(
            "file_date", "event_date"
        )
        pending_files = materialize(
            listed_files.join(ledger.read(), FILE_VERSION_COLUMNS, "left_anti")
        )
        sort_key = struct("event_date", "path")
        after_cursor = lit(True)
        all_opened = True
        for _ in range(0, pending_files.count(), files_per_batch):
            files = materialize(
                pending_files.filter(after_cursor)
                .orderBy(sort_key)
                .limit(files_per_batch)
            )
            all_opened &= ingest_batch(files)
            cursor = files.agg(F.max(sort_key)).first()[0]
            after_cursor = sort_key > struct(
                lit(cursor.event_date).alias("event_date"),
                lit(cursor.path).alias("path"),
            )
        if all_opened:
            watcher.settle()

    return batches.start(batches.trigger_stream(spark), on_trigger, root, every)
