"""Ingest device archives into the ping store: select, unpack, clean and merge."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelens.locations import AnyPath, Location
from ridelens.months import Month
from ridelens.operators.cleaning import is_in_year, is_service_record, parse_records
from ridelens.scratch import materialize, scratch_scope
from ridelens.sources import archives
from ridelens.sources.ping_store import MergeCounts, PingStore
from ridelens.sources.results import publish
from ridelens.standards import OVERLAP_DAYS

log = logging.getLogger(__name__)

# Kept inside the store; readers skip names that start with an underscore.
UNREADABLE_FOLDER = "_unreadable"
BACKFILL_FOLDER = "_backfill"

_MAX_LOGGED_PROBLEMS = 20


@scratch_scope()
def ingest_month(
    spark: SparkSession,
    year: str,
    month: str,
    source: AnyPath,
    store: AnyPath,
    overlap_days: int = OVERLAP_DAYS,
) -> dict[Month, MergeCounts]:
    """Merge a month's archives from the ``source`` folder into the store and return merge counts per month.

    ``year`` and ``month`` are two-digit strings. Records from the overlap days go to the adjacent months
    if those are in the same year. Ingestion is idempotent, even after an interrupted run.
    """
    period = Month.parse(year, month)
    parsed = parse_archives(archives.read_folder(spark, source, period, overlap_days))
    report_unreadable(
        archives.select_unreadable(parsed),
        Location(spark, store) / UNREADABLE_FOLDER,
        str(period),
    )
    return PingStore(spark, store).merge(storable_pings(parsed, period.year))


def backfill(
    spark: SparkSession,
    start_month: Month,
    end_month: Month,
    source: AnyPath,
    store: AnyPath,
    overlap_days: int = OVERLAP_DAYS,
    redo: bool = False,
) -> list[Month]:
    """Ingest and return the months from ``start_month`` to ``end_month`` that are not yet marked complete.

    Completion markers are written after each merge, and merges are idempotent, so an interrupted backfill can be
    rerun. If an archive cannot be opened, its month gets an empty marker and stays pending; a corrupt archive
    is only reported. Set ``redo`` to ignore the markers and pick up files uploaded since the last run.
    """
    store_dir = Location(spark, store)
    marker_dir = store_dir / BACKFILL_FOLDER
    completed_months = (
        []
        if redo
        else [name for name in marker_dir.entries() if (marker_dir / name).read_text()]
    )
    pending_months = [
        month
        for month in start_month.through(end_month)
        if str(month) not in completed_months
    ]
    for month in pending_months:
        ingest_month(spark, *month.two_digit, source, store, overlap_days)
        if retryable_archives(
            spark.read.parquet(f"{store_dir}/{UNREADABLE_FOLDER}/{month}")
        ).isEmpty():
            (marker_dir / str(month)).write_text(
                f"ingested from {source} with {overlap_days} days of overlap\n"
            )
        else:
            (marker_dir / str(month)).write_text("")
            log.warning(
                "%s stays open, because some of its archives could not be opened", month
            )
    return pending_months


def parse_archives(archive_files: DataFrame) -> DataFrame:
    """Unpack and parse archives once into a scratch table, including error rows for unreadable archives."""
    return materialize(parse_records(archives.unpack(archive_files)))


def storable_pings(parsed: DataFrame, year: int) -> DataFrame:
    """Filter the output of ``parse_archives`` to valid service pings in the given year."""
    return archives.records(parsed).filter(is_service_record() & is_in_year(year))


def retryable_archives(unreadable: DataFrame) -> DataFrame:
    """Return the archives that could not be opened. They may still be valid and must be retried."""
    return unreadable.filter(col("problem") == archives.CANNOT_OPEN_ERROR)


def report_unreadable(unreadable: DataFrame, folder: AnyPath, table_name: str) -> None:
    """Publish each ``file_name`` and its ``problem`` to ``table_name``, and log up to ``_MAX_LOGGED_PROBLEMS`` rows."""
    error_rows = publish({table_name: unreadable.hint("rebalance")}, folder)[
        table_name
    ].take(_MAX_LOGGED_PROBLEMS + 1)
    for row in error_rows[:_MAX_LOGGED_PROBLEMS]:
        log.warning("skipped %s: %s", row.file_name, row.problem)
    if len(error_rows) > _MAX_LOGGED_PROBLEMS:
        log.warning(
            "more files were skipped; all are listed in %s/%s", folder, table_name
        )
