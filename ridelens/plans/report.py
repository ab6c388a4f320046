"""The monthly service report: headways, capacity, travel times and total boardings for every route.

A year's reports are combined into one dashboard per route.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from ridelens.functions.clock import in_months
from ridelens.locations import AnyPath, Location
from ridelens.months import MONTH_ABBREVIATIONS, Month, full_year, months_of
from ridelens.operators.capacity import capacity_report
from ridelens.operators.demand import total_boardings
from ridelens.operators.headway import headway_report
from ridelens.operators.network import Network, with_stop_roles
from ridelens.operators.pairing import merge_stop_pairs
from ridelens.operators.shaping import union_all
from ridelens.operators.travel_time import leg_run_times, travel_time_report
from ridelens.operators.visits import between_dates, materialize_visits, stop_visits
from ridelens.plans.ingest import ingest_month
from ridelens.scratch import (
    materialize,
    materialize_all,
    new_scratch_folder,
    scratch_scope,
)
from ridelens.sources import report_files
from ridelens.sources.ping_store import PingStore
from ridelens.sources.results import Results
from ridelens.standards import OVERLAP_DAYS

log = logging.getLogger(__name__)


def monthly_report(
    spark: SparkSession,
    year: str,
    month: str,
    store: AnyPath,
    network: Network,
    report_folder: AnyPath,
) -> DataFrame:
    """Publish a stored month's report (two-digit ``year`` and ``month``). Fails if the store is partially written."""
    period = Month.parse(year, month)
    return publish_report(
        PingStore(spark, store).read([period]), network, period, report_folder
    )


def close_month(
    spark: SparkSession,
    year: str,
    month: str,
    source: AnyPath,
    store: AnyPath,
    network: Network,
    report_folder: AnyPath,
    overlap_days: int = OVERLAP_DAYS,
) -> DataFrame:
    """Ingest a month's archives, then publish its report from the updated store. Idempotent."""
    ingest_month(spark, year, month, source, store, overlap_days)
    return monthly_report(spark, year, month, store, network, report_folder)


def publish_report(
    pings: DataFrame, network: Network, month: Month, report_folder: AnyPath
) -> DataFrame:
    """Write the month's report files for each route with visits, and return the metrics in long format."""
    visits = stop_visits(between_dates(pings, month.first_day, month.last_day), network)
    return publish_from_visits(visits, network, [month], report_folder).drop(
        "year_month"
    )


def publish_from_visits(
    visits: DataFrame, network: Network, months: Sequence[Month], report_folder: AnyPath
) -> DataFrame:
    """Like ``publish_report``, but for several months in one pass, from precomputed visits (e.g. the visit table)."""
    result_dir = new_scratch_folder(visits.sparkSession)
    with scratch_scope():
        filtered = visits.filter(in_months(col("event_date"), months))
        sections = materialize_all(
            report_sections(
                materialize_visits(with_stop_roles(filtered, network.profiles))
            ),
            result_dir,
        )
    report_files.write_report(sections, months, report_folder)
    log.info(
        "published the report of %s in %s", ", ".join(map(str, months)), report_folder
    )
    return union_all(
        report_files.unpivot_section(name, section, "year_month")
        for name, section in sections.items()
    )


def report_sections(visits: DataFrame) -> Results:
    """Build the four report tables, each with ``route``, ``year_month``, ``band``, ``band_order`` and its metrics."""
    merged = merge_stop_pairs(visits)
    return {
        "headway": headway_report(visits).drop("headways"),
        "capacity": capacity_report(merged),
        "travel_time": travel_time_report(leg_run_times(merged)),
        "total": total_boardings(visits).withColumns(
            {"band": lit("all"), "band_order": lit(1)}
        ),
    }


def yearly_dashboard(
    spark: SparkSession,
    year: str,
    store: AnyPath,
    network: Network,
    report_folder: AnyPath,
) -> DataFrame:
    """Publish all monthly reports and then the dashboards for a stored year, given as two digits."""
    pings = PingStore(spark, store).read(months_of(full_year(year)))
    return publish_year(pings, network, full_year(year), report_folder)


def publish_year(
    pings: DataFrame, network: Network, year: int, report_folder: AnyPath
) -> DataFrame:
    """Publish a year's twelve monthly reports, then run ``publish_dashboards``."""
    months = months_of(year)
    with scratch_scope():
        visits = stop_visits(
            between_dates(pings, months[0].first_day, months[-1].last_day), network
        )
        publish_from_visits(visits, network, months, report_folder)
    return publish_dashboards(pings.sparkSession, year, report_folder)


def publish_dashboards(
    spark: SparkSession, year: int, report_folder: AnyPath
) -> DataFrame:
    """Write and return each route's published metrics pivoted by month, with a ``year_total`` for count metrics.

    Only report files are read, so republishing one month leaves the other months' columns unchanged.
    """
    metrics = report_files.read_metrics(Location(spark, report_folder), months_of(year))
    count_metrics = [
        f"{name} {metric}"
        for name, section in report_files.SECTIONS.items()
        for metric in section.counts
    ]
    is_count = concat_ws(" ", "section", "metric").isin(count_metrics)
    value = col("value")
    month_cols = [
        F.max(when(col("month") == month, value)).alias(f"value_{month.lower()}")
        for month in MONTH_ABBREVIATIONS
    ]
    grouped = metrics.groupBy("route", "section", "band", "metric")
    dashboard = materialize(
        grouped.agg(*month_cols, F.sum(when(is_count, value)).alias("year_total"))
    )
    report_files.write_dashboards(dashboard, year, report_folder)
    return dashboard
