"""Import historical CSV files into the ping store and track each file's status in a ledger."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    explode,
    isnotnull,
    lit,
    sort_array,
    substr,
    when,
)
from pyspark.sql.types import ArrayType

from ridelens.locations import AnyPath, Location
from ridelens.months import Month
from ridelens.plans.ingest import UNREADABLE_FOLDER, report_unreadable
from ridelens.schemas import DATE, LONG, PINGS, TEXT, schema
from ridelens.scratch import materialize, scratch_scope
from ridelens.sources import csv_files, ping_csv, safe_folder
from ridelens.sources.listing import FILE_VERSION_COLUMNS
from ridelens.sources.ping_store import PingStore
from ridelens.sources.results import publish

STORED = "stored"
IMPORTS_FOLDER = "_imports"
REFUSED_CSV_REPORT = "csv-import"

_LEDGER_SCHEMA = schema(
    path=TEXT,
    size=LONG,
    modified=LONG,
    status=TEXT,
    problem=TEXT,
    records=LONG,
    pings=LONG,
    dates=ArrayType(DATE),
)


@scratch_scope()
def import_csv(
    spark: SparkSession,
    source: AnyPath,
    store: AnyPath,
    months: Iterable[Month] | None = None,
    redo: bool = False,
) -> list[Month]:
    """Import a folder's CSV files, optionally filtered by the month in their names. Return the months they cover.

    Every row with a date is kept, including duplicates, with the file's full path as its ``source_file``. Re-importing
    a file replaces its previous rows across all dates and never affects rows from other files. A file that is not UTF-8
    or lacks a date, time or type column is rejected entirely; rows from an earlier valid version are retained.

    Files already in the ledger with the same size and modification time are skipped unless ``redo`` is set. The
    ledger is written after the store, so an interrupted import can safely be rerun.
    """
    source_dir = Location(spark, source)
    store_dir = Location(spark, store)
    prefix = f"{source_dir.qualified()}/"
    full_path = concat(lit(prefix), "path")
    relative_path = substr("path", lit(len(prefix) + 1))

    safe_folder.recover(store_dir / IMPORTS_FOLDER)
    ledger = read_ledger(spark, store_dir)
    source_files = ping_csv.list_outputs(source_dir, months).withColumn(
        "path", full_path
    )
    pending_files = materialize(
        source_files
        if redo
        else source_files.join(ledger, FILE_VERSION_COLUMNS, "left_anti")
    )
    if not pending_files.isEmpty():
        files = ping_csv.open_files(
            source_dir, pending_files.withColumn("path", relative_path)
        )
        statuses = files.statuses().withColumn("path", full_path)
        pings = (
            ping_csv.parse_records(files)
            .withColumn("source_file", full_path)
            .select(*PINGS.names)
        )
        readable = statuses.filter(col("status") == csv_files.READABLE).select(
            col("path").alias("source_file")
        )
        PingStore(spark, store_dir).replace_files(pings, readable, prefix)
        entries = ledger.join(statuses, "path", "left_anti").unionByName(
            _build_ledger_entries(statuses, pings)
        )
        ledger = publish(
            {"ledger": entries.hint("rebalance")}, store_dir / IMPORTS_FOLDER
        )["ledger"]

    source_entries = ledger.join(source_files, "path", "left_semi")
    rejected_files = source_entries.dropna(subset="problem").select(
        relative_path.alias("file_name"), "problem"
    )
    report_unreadable(rejected_files, store_dir / UNREADABLE_FOLDER, REFUSED_CSV_REPORT)
    return sorted(
        {
            Month.of(day)
            for (day,) in source_entries.select(explode("dates")).distinct().collect()
        }
    )


def read_ledger(spark: SparkSession, store: AnyPath) -> DataFrame:
    """Return the latest ledger entry for every file submitted for import, keyed by full ``path``.

    ``status`` is ``stored``, ``empty``, ``marker``, or a rejection reason described in ``problem``.
    ``records`` counts all rows, ``pings`` counts the dated rows that were stored, and ``dates`` lists their dates.
    """
    imports_dir = Location(spark, store) / IMPORTS_FOLDER
    safe_folder.require_complete(imports_dir)
    return spark.read.schema(_LEDGER_SCHEMA).parquet(
        *(str(imports_dir / name) for name in imports_dir.entries())
    )


def _build_ledger_entries(statuses: DataFrame, pings: DataFrame) -> DataFrame:
    """Build one entry per file. Pre-aggregate by day, since ``collect_list`` over raw records would disable codegen."""
    daily_counts = pings.groupBy(col("source_file").alias("path"), "event_date").count()
    file_stats = daily_counts.groupBy("path").agg(
        F.sum("count").alias("records"),
        F.sum(when(isnotnull("event_date"), col("count"))).alias("pings"),
        sort_array(collect_list("event_date")).alias("dates"),
    )
    entries = statuses.replace(csv_files.READABLE, STORED, "status").join(
        file_stats, "path", "left"
    )
    return entries.fillna(0, ["records", "pings"])
