"""Monthly CSV exports of pings, for exchanging data with tools that do not read Parquet.

Each month is a file, or a folder of part files, whose name starts with ``2026-MAR`` or ``2026-03``. Each file has a
header, dates as ``yyyy-MM-dd`` and times as ``HH:mm:ss``. Columns are resolved by name: either the store's column
names, which this module writes, or their uppercase equivalents with ``DATE`` for ``event_date``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, spark_partition_id

from ridelens.functions import parsing
from ridelens.functions.clock import format_clock, month_label
from ridelens.locations import AnyPath, Location
from ridelens.months import Month
from ridelens.schemas import (
    TIME_OF_DAY,
    LONG,
    PING_TIME_COLUMNS,
    PING_DATA_COLUMNS,
    PING_LINEAGE_COLUMNS,
    PINGS,
    TEXT,
)
from ridelens.sources import csv_dialect, safe_folder
from ridelens.sources.csv_files import CsvFiles
from ridelens.sources.listing import list_files

UPPERCASE_HEADERS = {
    name: "DATE" if name == "event_date" else name.upper() for name in PING_DATA_COLUMNS
}
REQUIRED_COLUMNS = ("event_date", "event_time", "event_type")

# Integers need a custom parser because tools without nullable integers write them as "1501.0".
_PARSERS = {LONG: parsing.whole_number, TIME_OF_DAY: parsing.iso_clock}
_MONTH_PREFIX_PATTERN = "^[_.]*([0-9]+-(?:[A-Z]{3}|[0-9]{2}))"


def write_months(pings: DataFrame, folder: AnyPath) -> list[Month]:
    """Write one CSV export per month, overwriting any existing one, and return the months written.

    Each month is sorted by time when its part files are read in name order. Rows with a null date are dropped.
    """
    sort_cols = ("event_date", "event_time", *PING_LINEAGE_COLUMNS)
    change = safe_folder.begin_change(Location(pings.sparkSession, folder))
    (
        pings.dropna(subset="event_date")
        .withColumn(
            "salt", spark_partition_id()
        )  # Avoid skew by letting exact duplicates span range partitions.
        .repartitionByRange(*sort_cols, "salt")
        .withColumn("month", month_label(col("event_date")))
        .sortWithinPartitions("month", *sort_cols)
        .withColumns({name: format_clock(col(name)) for name in PING_TIME_COLUMNS})
        .select("month", *PING_DATA_COLUMNS)
        .write.partitionBy("month")
        .csv(str(change.staged), header=True, **csv_dialect.WRITE_OPTIONS)
    )
    labels = [name.removeprefix("month=") for name in change.staged.entries()]
    for label in labels:
        (change.staged / f"month={label}").move_to(change.staged / label)
    change.commit(labels)
    return sorted(map(Month.from_label, labels))


def read_months(
    spark: SparkSession, folder: AnyPath, months: Iterable[Month]
) -> DataFrame:
    """Read typed pings for the requested months that exist in the folder, without opening other months.

    Raises ``ValueError`` if a file fails validation.
    """
    location = Location(spark, folder)
    files = open_files(location, list_outputs(location, months))
    if rejected_file := files.statuses().dropna(subset="problem").first():
        raise ValueError(
            f"cannot read {rejected_file.path} in {folder}: {rejected_file.problem}"
        )
    return parse_records(files).withColumnRenamed("path", "source_file")


def list_outputs(folder: Location, months: Iterable[Month] | None = None) -> DataFrame:
    """List the folder's current files with ``list_files``, optionally only paths starting with one of ``months``."""
    safe_folder.require_complete(folder)
    files = list_files(folder).filter(
        ~col("path").rlike(safe_folder.SUPERSEDED_PATH_PATTERN)
    )
    if months is None:
        return files
    prefixes = [prefix for month in months for prefix in (month.label, str(month))]
    return files.filter(regexp_extract("path", _MONTH_PREFIX_PATTERN, 1).isin(prefixes))


def open_files(folder: Location, files: DataFrame) -> CsvFiles:
    return CsvFiles(
        folder,
        files,
        [PING_DATA_COLUMNS, list(UPPERCASE_HEADERS.values())],
        REQUIRED_COLUMNS,
    )


def parse_records(files: CsvFiles) -> DataFrame:
    """Parse pings from the readable files. Exports omit the source device file, so rows carry the CSV's ``path``."""
    return files.records(
        {
            name: _parse_column
            for name in PING_DATA_COLUMNS
            if PINGS[name].dataType != TEXT
        }
    )


def _parse_column(name: str) -> Column:
    data_type = PINGS[name].dataType
    return (
        _PARSERS[data_type](name)
        if data_type in _PARSERS
        else col(name).try_cast(data_type)
    )
