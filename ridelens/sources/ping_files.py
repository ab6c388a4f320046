"""Data files of the ping store, indexed by metadata encoded in their names.

Each file holds pings for a single date, and its name provides statistics that jobs can use without opening it::

    year=2026/month=3/part-02-000017-<write>-r81234-b1502-distinct.parquet

The fields are the day of the month; the file's sequence number within its write, so names sort by date and time; the
write ID; the row count; the maximum row count per bus; and whether the write was free of duplicates. The metadata moves
with the file, so the index cannot go stale. Files added by other tools are read normally but are not indexed.
"""

import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, unix_date, when

from ridelens.locations import Location, parallel_map
from ridelens.months import Month
from ridelens.operators.time_ranges import TIME_ORDER
from ridelens.schemas import PINGS

_FILE_NAME_PATTERN = re.compile(
    r"part-([0-9]{2})-[0-9]+-([0-9a-f]{32})-r([0-9]+)-b([0-9]+)-(distinct|repeats)\.parquet"
)


@dataclass(frozen=True)
class PingFile:
    """Metadata parsed from an indexed file's name. ``path`` is relative to the store root."""

    path: str
    write: str
    rows: int
    most_per_bus: int
    is_distinct: bool


@dataclass(frozen=True)
class PathSelection:
    """Store-relative ``paths`` of the files or month partitions that contain exactly the pings for ``days``."""

    paths: list[str]
    days: set[date]


class StoreIndex:
    """An index built from one listing of the given months: the ``files`` per date and the ``unindexed`` months.

    A month is unindexed if any of its file names lacks index metadata. It can then only be read and replaced in full.
    """

    def __init__(self, root: Location, months: Iterable[Month]) -> None:
        self.files: dict[date, list[PingFile]] = defaultdict(list)
        self.unindexed: set[Month] = set()
        months = sorted(set(months))
        for month, file_names in zip(
            months, parallel_map(lambda m: (root / month_folder(m)).entries(), months)
        ):
            matches = list(map(_FILE_NAME_PATTERN.fullmatch, file_names))
            if not all(matches):
                self.unindexed.add(month)
                continue
            for match in matches:
                day, write_id, row_count, max_rows_per_bus, dedup_tag = match.groups()
                metadata = (
                    write_id,
                    int(row_count),
                    int(max_rows_per_bus),
                    dedup_tag == "distinct",
                )
                file = PingFile(f"{month_folder(month)}/{match.string}", *metadata)
                self.files[month.first_day.replace(day=int(day))].append(file)

    def select(self, days: Iterable[date]) -> PathSelection:
        """Return the smallest selection of paths that covers ``days``."""
        days = set(days)
        months = sorted(self.unindexed & set(map(Month.of, days)))
        file_paths = [
            file.path
            for day in sorted(days & self.files.keys())
            for file in self.files[day]
        ]
        return PathSelection(
            [*map(month_folder, months), *file_paths],
            days.union(*map(_dates_in_month, months)),
        )

    def unordered_days(self) -> set[date]:
        """Return the days that may not be sorted by time. Order is only guaranteed within a single write."""
        multi_write_days = {
            day
            for day, files in self.files.items()
            if len({file.write for file in files}) > 1
        }
        return multi_write_days.union(*map(_dates_in_month, self.unindexed))

    def unclean_days(self) -> set[date]:
        """Return the days that may be unsorted or contain duplicates."""
        return self.unordered_days() | {
            day for day, files in self.files.items() if not files[0].is_distinct
        }

    def rows_outside(self, days: set[date]) -> Counter[Month]:
        """Count the indexed rows per month, excluding ``days``."""
        row_counts = Counter()
        for day in self.files.keys() - days:
            row_counts[Month.of(day)] += sum(file.rows for file in self.files[day])
        return row_counts

    def most_pings_per_day(self) -> int | None:
        """Return an upper bound on the pings per bus per day, or None if any month is unindexed."""
        bounds = (
            sum(file.most_per_bus for file in files) for files in self.files.values()
        )
        return None if self.unindexed else max(bounds, default=0)

    def date_sizes(self) -> list[int] | None:
        """Return the total ping count for each date, or None if any month is unindexed."""
        return (
            None
            if self.unindexed
            else [sum(file.rows for file in files) for files in self.files.values()]
        )


def month_folder(month: Month) -> str:
    return f"year={month.year}/month={month.first_day.month}"


def parse_date_from_path(path: str) -> date:
    """Parse the event date from an indexed file's store-relative path."""
    year, month, file_name = (segment.rpartition("=")[2] for segment in path.split("/"))
    return date(int(year), int(month), int(_FILE_NAME_PATTERN.fullmatch(file_name)[1]))


def write_files(
    partitioned_pings: DataFrame, folder: Location, is_distinct: bool
) -> dict[str, str]:
    """Sort pings partitioned by ``repartition_by_time`` and write them to a new staging folder.

    Returns a mapping from each file's target path in the store to its path in the staging folder.
    """
    output_df = partitioned_pings.select(
        *PINGS.names, unix_date("event_date").alias("day")
    )
    output_df.sortWithinPartitions("day", *TIME_ORDER).write.partitionBy("day").parquet(
        str(folder)
    )

    staged_df = folder.spark.read.schema(PINGS).parquet(
        str(folder), recursiveFileLookup=True
    )
    path = substring_index("_metadata.file_path", "/", -2).alias("path")
    counts_per_bus = staged_df.groupBy("event_date", path, "bus_id").count()
    known_bus_rows = when(col("bus_id").isNotNull(), col("count")).otherwise(0)
    file_stats = (
        counts_per_bus.groupBy("event_date", "path")
        .agg(F.sum("count"), F.max(known_bus_rows))
        .collect()
    )

    write_id = uuid.uuid4().hex
    dedup_tag = "distinct" if is_distinct else "repeats"
    target_to_staged = {}
    file_stats.sort(key=lambda file: (file.event_date, len(file.path), file.path))
    for index, (day, staged_path, row_count, max_rows_per_bus) in enumerate(file_stats):
        file_name = f"part-{day.day:02d}-{index:06d}-{write_id}-r{row_count}-b{max_rows_per_bus}-{dedup_tag}.parquet"
        target_to_staged[f"{month_folder(Month.of(day))}/{file_name}"] = staged_path
    return target_to_staged


def _dates_in_month(month: Month) -> list[date]:
    return [
        month.first_day.replace(day=day) for day in range(1, month.last_day.day + 1)
    ]
