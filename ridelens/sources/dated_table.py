"""Parquet tables partitioned by the year and month, and optionally the day, of their ``event_date``."""

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_part, lit
from pyspark.sql.types import StructType

from ridelens.locations import AnyPath, Location
from ridelens.sources import safe_folder

MONTH_PARTITION_COLUMNS = ("year", "month")
DAY_PARTITION_COLUMNS = ("year", "month", "day")

WRITES_PER_COMPACTION = 200


class DatePartitionedTable:
    """A table with Hive-style partitions (``year=2026/month=5``) that any engine can read, written via ``safe_folder``.

    Partitions are identified by date: in a monthly table, any day of a month selects that month's partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: AnyPath,
        schema: StructType,
        partition_cols: Sequence[str] = MONTH_PARTITION_COLUMNS,
    ) -> None:
        self.root = Location(spark, path)
        self.schema = schema
        self.levels = partition_cols

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or list and scan only the partitions containing ``days``."""
        safe_folder.require_complete(self.root)
        partitions = (
            self.root.entries(len(self.levels))
            if days is None
            else self._partitions(days)
        )
        folders = (self.root / partition for partition in partitions)
        return self.root.spark.read.schema(self.schema).parquet(
            *(str(folder) for folder in folders if folder.exists())
        )

    def replace(
        self,
        df: DataFrame,
        days: Iterable[date],
        sidecar_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions containing ``days`` with ``df``, which may be derived from this table.

        ``sidecar_tables`` holds rows for tables in subfolders of this one. The partitions that receive those rows are
        overwritten in the same commit.
        """
        change = self._stage(df)
        partitions = self._partitions(days)
        if unexpected := set(change.staged.entries(len(self.levels))) - set(partitions):
            raise ValueError(
                f"rows for {self.root} fall outside the partitions being replaced: {sorted(unexpected)}"
            )
        for name, sidecar_df in (sidecar_tables or {}).items():
            self._write(sidecar_df, change.staged / name)
            partitions += [
                f"{name}/{partition}"
                for partition in (change.staged / name).entries(len(self.levels))
            ]
        change.commit(partitions)

    def append(self, df: DataFrame) -> list[date]:
        """Append the rows as new files and return the start date of each affected partition."""
        change = self._stage(df)
        files = change.staged.entries(len(self.levels) + 1)
        change.commit_files({file: file for file in files})
        return sorted(
            {_partition_start_date(file.rpartition("/")[0]) for file in files}
        )

    def compact(self, days: Iterable[date]) -> None:
        """Compact small files in the partitions for ``days`` that have at least ``WRITES_PER_COMPACTION`` writes."""
        write_counts = {
            _partition_start_date(partition): _count_writes(self.root / partition)
            for partition in self._partitions(days)
        }
        if days_to_compact := [
            day for day, count in write_counts.items() if count >= WRITES_PER_COMPACTION
        ]:
            self.replace(self.read(days_to_compact), days_to_compact)

    def partition_days(self) -> list[date]:
        """Return the start date of each existing partition."""
        return sorted(map(_partition_start_date, self.root.entries(len(self.levels))))

    def recover(self) -> None:
        safe_folder.recover(self.root)

    def _stage(self, df: DataFrame) -> safe_folder.Change:
        change = safe_folder.begin_change(self.root)
        self._write(df.select(*self.schema.names), change.staged)
        return change

    def _write(self, df: DataFrame, folder: Location) -> None:
        output_df = df.withColumns(
            {column: date_part(lit(column), "event_date") for column in self.levels}
        )
        output_df.hint("rebalance", *self.levels).write.partitionBy(
            *self.levels
        ).parquet(str(folder))

    def _partitions(self, days: Iterable[date]) -> list[str]:
        return sorted(
            {
                "/".join(f"{column}={getattr(day, column)}" for column in self.levels)
                for day in days
            }
        )


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Return the sorted distinct event dates. Dates have low cardinality, so they are safe to collect."""
    return sorted(
        row.event_date for row in df.select("event_date").distinct().collect()
    )


def _count_writes(partition: Location) -> int:
    """Count the writes in a partition. File names from the same write differ only in their task number."""
    return len({re.sub("^part-[0-9]+", "", name) for name in partition.entries()})


def _partition_start_date(partition: str) -> date:
    partition_values = dict(segment.split("=") for segment in partition.split("/"))
    return date(
        int(partition_values["year"]),
        int(partition_values["month"]),
        int(partition_values.get("day", 1)),
    )
