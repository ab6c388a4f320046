"""Read the ZIP archives that buses upload, one per bus and service day.

The ``archives`` argument is a DataFrame with ``file_name`` and ``zip_bytes`` columns, loaded from a table
or recursively from an upload folder.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index, when
from pyspark.sql.types import StructField, StructType

from ridelens.functions.parsing import parse_short_date
from ridelens.locations import AnyPath, Location
from ridelens.months import Month
from ridelens.schemas import DEVICE_COLUMNS, RAW_PINGS, TEXT
from ridelens.sources import file_scans, zip_records
from ridelens.sources.listing import list_files
from ridelens.standards import OVERLAP_DAYS

# The only error that may be transient, so a later job must retry the file.
CANNOT_OPEN_ERROR = "cannot be opened"

_ARCHIVE_NAME_PATTERN = r"[0-9]{6}\.txt\.zip\z"
_BLOCK_SCHEMA = (
    "file_name string, problem string, first_row bigint, places array<int>, text binary"
)
_UNPACKED_SCHEMA = StructType([*RAW_PINGS, StructField("problem", TEXT)])

# A binary value must fit in a single Java array.
_MAX_ARCHIVE_BYTES = 2_000_000_000
_BLOCK_BYTES = 4 * 1024 * 1024


def parse_file_date() -> Column:
    """Parse the service date from a ``file_name`` ending in ``YYMMDD.txt.zip``. Return null for any other name."""
    return parse_short_date(f"regexp_substr(file_name, r'{_ARCHIVE_NAME_PATTERN}')")


def get_file_date_range(
    month: Month, overlap_days: int = OVERLAP_DAYS
) -> tuple[date, date]:
    """Return the inclusive file date range for a month. Files near a month boundary hold records from both months."""
    if (
        isinstance(overlap_days, bool)
        or not isinstance(overlap_days, int)
        or overlap_days < 0
    ):
        raise ValueError(
            f"the overlap must be a whole number of days, 0 or more, not {overlap_days!r}"
        )
    overlap = timedelta(days=overlap_days)
    return month.first_day - overlap, month.last_day + overlap


def select_archives(
    archives: DataFrame, month: Month, overlap_days: int = OVERLAP_DAYS
) -> DataFrame:
    """Select the archives to ingest for a month and add ``file_date``."""
    with_file_date = archives.withColumn("file_date", parse_file_date())
    return with_file_date.filter(
        col("file_date").between(*get_file_date_range(month, overlap_days))
    )


def list_uploads(folder: Location) -> DataFrame:
    """List the files under ``folder`` that have a valid archive name."""
    return filter_valid_names(list_files(folder))


def filter_valid_names(files: DataFrame) -> DataFrame:
    """Keep files with a valid archive name and add ``file_date``. Any prefix before the date is allowed."""
    return files.withColumn("file_date", parse_file_date()).dropna(subset="file_date")


def open_uploads(uploads: DataFrame, folder: Location) -> DataFrame:
    """Some of a folder's ``list_uploads``, read now, as archives. One that cannot be opened has only a ``problem``."""
    size = col("size")
    fetched = file_scans.fetch_contents(
        folder, uploads.filter(size.between(1, _MAX_ARCHIVE_BYTES))
    )
    problem = (
        when(size > _MAX_ARCHIVE_BYTES, "too large")
        .when(size > 0, CANNOT_OPEN_ERROR)
        .alias("problem")
    )
    not_fetched = uploads.join(fetched.select("path"), "path", "left_anti").select(
        "path", problem
    )
    return fetched.unionByName(not_fetched, allowMissingColumns=True).select(
        substring_index("path", "/", -1).alias("file_name"),
        col("content").alias("zip_bytes"),
        "problem",
    )


def read_folder(
    spark: SparkSession, folder: AnyPath, month: Month, overlap_days: int = OVERLAP_DAYS
) -> DataFrame:
    """Read a month's archives from the upload folder, filtering by file name so that no other files are opened."""
    source = Location(spark, folder)
    return open_uploads(
        select_archives(list_files(source), month, overlap_days), source
    )


def unpack(archives: DataFrame, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """Extract the raw records from all archives, emitting a row with a ``problem`` for each unreadable archive.

    Decompression is cheap but parsing is expensive, so each archive is split into blocks of records by the task that
    reads it. The blocks are then rebalanced, so an archive of any size is parsed once, in parallel across tasks.
    """
    blocks = _split_into_blocks(archives, block_bytes).hint(
        "rebalance", "file_name", "first_row"
    )
    return blocks.mapInArrow(
        partial(zip_records.split_blocks, columns=DEVICE_COLUMNS), _UNPACKED_SCHEMA
    )


def validate_archives(archives: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``problem`` of each unreadable archive, without building any records."""
    return _split_into_blocks(archives, block_bytes=None).select("file_name", "problem")


def records(unpacked: DataFrame) -> DataFrame:
    """Return the data records from the output of ``unpack``, excluding error rows."""
    return unpacked.filter(col("problem").isNull()).drop("problem")


def select_unreadable(unpacked: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``problem`` of each archive that ``unpack`` could not read."""
    return unpacked.dropna(subset="problem").select(
        col("source_file").alias("file_name"), "problem"
    )


def _split_into_blocks(archives: DataFrame, block_bytes: int | None) -> DataFrame:
    projected = archives.select(
        *(
            name
            for name in ("file_name", "zip_bytes", "problem")
            if name in archives.columns
        )
    )
    split_archives = partial(
        zip_records.cut_into_blocks, columns=DEVICE_COLUMNS, block_bytes=block_bytes
    )
    return projected.mapInArrow(split_archives, _BLOCK_SCHEMA)
