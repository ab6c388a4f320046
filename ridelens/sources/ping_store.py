"""The store of cleaned pings, partitioned by year and month and sorted by time.

Duplicate pings share the same date, and each file holds a single date (see ``ping_files``). A write therefore reads and
replaces only the files of the affected dates.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridelens.locations import AnyPath, Location
from ridelens.months import Month
from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.operators.copies import (
    deduplicate_pings,
    deduplicate_in_time_ranges,
    find_new_pings,
)
from ridelens.operators.hot_days import with_daily_row_bound, with_date_size_metadata
from ridelens.operators.time_ranges import repartition_by_time
from ridelens.schemas import LONG, PINGS, TEXT, schema
from ridelens.scratch import materialize, scratch_scope
from ridelens.sources import file_scans, safe_folder
from ridelens.sources.dated_table import DatePartitionedTable, collect_distinct_dates
from ridelens.sources.listing import list_files
from ridelens.sources.ping_files import (
    PathSelection,
    StoreIndex,
    parse_date_from_path,
    write_files,
)

log = logging.getLogger(__name__)

# SQL expressions for the contribution of one ``deduplicate_pings`` output row to each ``MergeCounts`` field.
_MERGE_COUNT_EXPRS = {
    "rows_before": "earlier_copies",
    "rows_incoming": "latest_copies",
    "rows_saved": "1",
    "rows_new": "int(earlier_copies = 0)",
}


@dataclass(frozen=True)
class MergeCounts:
    """Merge row counts for one month.

    ``rows_before`` and ``rows_incoming`` include duplicates; ``rows_new`` counts rows with no match in the store.
    """

    rows_before: int
    rows_incoming: int
    rows_saved: int
    rows_new: int

    @property
    def duplicates_removed(self) -> int:
        return self.rows_before + self.rows_incoming - self.rows_saved


def build_merge_report(
    spark: SparkSession, counts_by_month: Mapping[Month, MergeCounts]
) -> DataFrame:
    """Return the merge counts as a DataFrame with one row per ``year_month``."""
    count_cols = (
        "rows_before",
        "rows_incoming",
        "duplicates_removed",
        "rows_saved",
        "rows_new",
    )
    rows = [
        (str(month), *(getattr(counts, name) for name in count_cols))
        for month, counts in counts_by_month.items()
    ]
    return spark.createDataFrame(
        rows, schema(year_month=TEXT, **dict.fromkeys(count_cols, LONG))
    )


class PingStore:
    """A Parquet store of pings. All writes are atomic, and all except ``append`` are idempotent."""

    def __init__(self, spark: SparkSession, path: AnyPath) -> None:
        self.table = DatePartitionedTable(spark, path, PINGS)
        self.root = self.table.root

    def months(self) -> list[Month]:
        return list(map(Month.of, self.table.partition_days()))

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read all stored pings, or only the given months. Fails if a write was interrupted."""
        if not self.root.exists():
            raise FileNotFoundError(f"there is no ping store at {self.root}")
        months = self.months() if months is None else list(months)
        pings = self.table.read(month.first_day for month in months)
        index = StoreIndex(self.root, months)
        return with_daily_row_bound(
            with_date_size_metadata(pings, index.date_sizes()),
            index.most_pings_per_day(),
        )

    def read_all_copies(self) -> DataFrame:
        """Read the stored pings plus those in superseded or uncommitted files."""

        def read_parquet(reader: DataFrameReader, input_paths: list[str]) -> DataFrame:
            return (
                reader.schema(PINGS)
                .option("ignoreCorruptFiles", True)
                .parquet(*input_paths)
            )

        changes_folder = self.root / safe_folder.CHANGES_FOLDER
        if not changes_folder.exists():
            return self.read()
        leftover_files = (
            list_files(changes_folder)
            .filter(col("path").endswith(".parquet"))
            .toLocalIterator()
        )
        return self.read().union(
            file_scans.scan_files(
                changes_folder, [file.path for file in leftover_files], read_parquet
            ).select(*PINGS.names)
        )

    @scratch_scope()
    def merge(self, incoming: DataFrame) -> dict[Month, MergeCounts]:
        """Upsert the pings, keeping the latest of any duplicates, and return the counts for each affected month.

        Only the incoming dates, and other dates in those months that may contain duplicates, are compared. A date is
        replaced only if it changes, so reloading a growing month every night supersedes few files. Pings are
        deduplicated, counted and written in a single pass.
        """
        incoming, days = self._accept(incoming)
        if not days:
            return {}
        months = sorted(set(map(Month.of, days)))
        index = StoreIndex(self.root, months)
        candidates = index.select(index.unclean_days().union(days))
        merged = deduplicate_in_time_ranges(self._scan(candidates), incoming)
        observation = Observation()
        change = safe_folder.begin_change(self.root)
        # No shuffle follows the observation, so Spark counts each task's rows once even if the task is retried.
        files = write_files(
            merged.observe(observation, *_merge_metrics(months)),
            change.staged,
            is_distinct=True,
        )
        metrics = observation.get
        changed = index.select(
            index.unclean_days().union(
                map(date.fromisoformat, metrics["changed"].split())
            )
        )
        change.commit_files(
            {
                path: files[path]
                for path in files
                if parse_date_from_path(path) in changed.days
            },
            changed.paths,
        )

        counts = {}
        skipped_rows = index.rows_outside(candidates.days)
        for month in months:
            rows_before, rows_incoming, rows_saved, rows_new = (
                metrics[f"{name} {month}"] for name in _MERGE_COUNT_EXPRS
            )
            counts[month] = MergeCounts(
                rows_before + skipped_rows[month],
                rows_incoming,
                rows_saved + skipped_rows[month],
                rows_new,
            )
            log_args = (
                counts[month].rows_saved,
                rows_new,
                counts[month].duplicates_removed,
            )
            log.info(
                "merged %s: %d rows saved, %d of them new, %d duplicates removed",
                month,
                *log_args,
            )
        return counts

    def replace_files(
        self, incoming: DataFrame, source_files: DataFrame, prefix: str = ""
    ) -> None:
        """Replace all pings whose ``source_file`` is in ``source_files`` with ``incoming``, without deduplicating.

        A ``prefix`` shared by all the source file names lets the lookup of existing pings skip most of the store.
        """
        incoming, days = self._accept(incoming)
        source_files = broadcast_if_small(source_files.select("source_file"))
        candidate_pings = self.table.read().filter(
            col("source_file").startswith(prefix)
        )
        days += collect_distinct_dates(
            candidate_pings.join(source_files, "source_file", "left_semi")
        )
        if days:
            selection = StoreIndex(self.root, map(Month.of, days)).select(days)
            retained_pings = self._scan(selection).join(
                source_files, "source_file", "left_anti"
            )
            self._write(retained_pings.unionByName(incoming), selection.paths)

    @scratch_scope()
    def add_new(self, incoming: DataFrame) -> None:
        """Append only the pings that are not already stored, as new files.

        No existing files are rewritten, which suits frequent small loads. Affected dates are no longer sorted by time
        across their files until ``merge`` or ``compact`` rewrites them.
        """
        incoming, days = self._accept(incoming)
        if days:
            existing = self._scan(
                StoreIndex(self.root, map(Month.of, days)).select(days)
            )
            new_pings = find_new_pings(
                deduplicate_pings(incoming),
                existing.filter(existing.event_date.isin(days)),
            )
            self._write(materialize(new_pings), is_distinct=True)

    def append(self, pings: DataFrame) -> None:
        """Append all pings with a non-null date, including duplicates, e.g. for the initial load of a new store."""
        self._write(pings.dropna(subset="event_date"))

    def compact(self) -> list[Location]:
        """Rewrite unordered dates as sorted, indexed files without changing rows, and delete files this run superseded.

        Returns the folders containing files superseded by other runs. See ``safe_folder.clean_up_failed_changes``.
        """
        self.table.recover()
        index = StoreIndex(self.root, self.months())
        unordered = index.select(index.unordered_days())
        if unordered.paths:
            self._write(self._scan(unordered), unordered.paths)
        return safe_folder.clean_up_failed_changes(self.root)

    def _accept(self, incoming: DataFrame) -> tuple[DataFrame, list[date]]:
        """Recover any interrupted write, then return the rows with a non-null date and their distinct dates."""
        self.table.recover()
        valid_pings = incoming.select(*PINGS.names).dropna(subset="event_date")
        return valid_pings, collect_distinct_dates(valid_pings)

    def _scan(self, selection: PathSelection) -> DataFrame:
        return self.root.spark.read.schema(PINGS).parquet(
            *(f"{self.root}/{path}" for path in selection.paths)
        )

    def _write(
        self,
        pings: DataFrame,
        replaced_paths: Iterable[str] = (),
        is_distinct: bool = False,
    ) -> None:
        change = safe_folder.begin_change(self.root)
        partitioned_pings = repartition_by_time(pings.select(*PINGS.names))
        change.commit_files(
            write_files(partitioned_pings, change.staged, is_distinct), replaced_paths
        )


def _merge_metrics(months: Iterable[Month]) -> list[Column]:
    """Build aggregates over ``deduplicate_pings``: space-separated ``changed`` dates and monthly ``MergeCounts``."""
    metrics = [
        "array_join(CAST(collect_set(if(is_unchanged, NULL, event_date)) AS array<string>), ' ') AS changed"
    ]
    for month in months:
        in_month = f"event_date >= DATE '{month.first_day}' AND event_date <= DATE '{month.last_day}'"
        metrics += [
            f"sum(if({in_month}, {expr}, 0)) AS `{name} {month}`"
            for name, expr in _MERGE_COUNT_EXPRS.items()
        ]
    return list(map(F.expr, metrics))
