"""Compact the ping store and report how many of its rows on disk are current."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ridelens.functions.aggregates import passenger_totals
from ridelens.locations import AnyPath
from ridelens.operators.visits import with_year_month
from ridelens.scratch import materialize
from ridelens.sources.ping_store import PingStore

log = logging.getLogger(__name__)


def compact_store(spark: SparkSession, store: AnyPath) -> DataFrame:
    """Run ``PingStore.compact`` and return the ``disk_report`` for the compacted store.

    The library only deletes files written in the current run. Superseded folders from earlier runs are logged
    and can be deleted at any time.
    """
    ping_store = PingStore(spark, store)
    for folder in ping_store.compact():
        log.warning(
            "%s holds only superseded files of earlier runs, and can be deleted", folder
        )
    return materialize(disk_report(ping_store))


def disk_report(store: PingStore) -> DataFrame:
    """Return each month's current ``pings``, raw passenger totals and ``rows_on_disk`` (including superseded rows)."""
    current = (
        with_year_month(store.read())
        .groupBy("year_month")
        .agg(count("*").alias("pings"), *passenger_totals())
    )
    on_disk = (
        with_year_month(store.read_all_copies())
        .groupBy("year_month")
        .agg(count("*").alias("rows_on_disk"))
    )
    return current.join(on_disk, "year_month", "full").fillna(0)
