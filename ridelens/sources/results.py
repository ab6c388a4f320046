"""Publish a job's tables as Parquet folders in a single all-or-nothing commit."""

import logging
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ridelens.locations import AnyPath, Location
from ridelens.months import Month
from ridelens.scratch import write_in_parallel
from ridelens.sources import safe_folder

log = logging.getLogger(__name__)

Results = dict[str, DataFrame]


def publish(tables: Mapping[str, DataFrame], folder: AnyPath) -> Results:
    """Overwrite ``<folder>/<name>`` with each table and return DataFrames that read the published data."""
    root = _get_output_root(tables, folder)
    _stage(tables, root).commit(tables)
    log.info("published %s in %s", ", ".join(tables), root)
    return _read_published(tables, root)


def publish_by_month(
    tables: Mapping[str, DataFrame], folder: AnyPath, months: Iterable[Month] | None
) -> Results:
    """Publish tables partitioned by ``year_month``. If ``months`` is given, overwrite only those partitions."""
    root = _get_output_root(tables, folder)
    parts = (
        tables
        if months is None
        else [f"{name}/year_month={month}" for month in months for name in tables]
    )
    _stage(tables, root, "year_month").commit(parts)
    log.info("published %s by month in %s", ", ".join(tables), root)
    return _read_published(tables, root)


def _get_output_root(tables: Mapping[str, DataFrame], folder: AnyPath) -> Location:
    return Location(next(iter(tables.values())).sparkSession, folder)


def _stage(
    tables: Mapping[str, DataFrame], root: Location, *partition_by: str
) -> safe_folder.Change:
    change = safe_folder.begin_change(root)
    write_in_parallel(tables, change.staged, *partition_by)
    return change


def _read_published(tables: Mapping[str, DataFrame], root: Location) -> Results:
    def read_table(name: str, df: DataFrame) -> DataFrame:
        paths = [str(root / name)] if (root / name).exists() else []
        return root.spark.read.schema(df.schema).parquet(*paths).select(*df.columns)

    return {name: read_table(name, df) for name, df in tables.items()}
