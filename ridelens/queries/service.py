"""Queries for the monthly report and its headway, capacity and travel time sections."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.months import Month
from ridelens.operators import capacity, compliance, headway, travel_time
from ridelens.plans import report
from ridelens.queries.inputs import (
    load_labelled_visits,
    load_merged_visits,
    load_pings_and_network,
    load_weekday_visits,
)
from ridelens.schemas import VISIT_KEY
from ridelens.scratch import materialize, new_scratch_folder

REPORT_MONTH = Month(2026, 3)


def monthly_report(
    spark: SparkSession, folder: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Publish a month's report files for every route, and return their metrics."""
    return report.publish_report(
        *load_pings_and_network(spark, folder), month, new_scratch_folder(spark)
    )


def yearly_dashboard(
    spark: SparkSession, folder: str, year: int = REPORT_MONTH.year
) -> DataFrame:
    """Publish a year's reports, and return each route's monthly metrics with yearly totals."""
    return report.publish_year(
        *load_pings_and_network(spark, folder), year, new_scratch_folder(spark)
    )


def headways(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time since the previous bus at each of a route's four reported stops."""
    headways_df = headway.headways(load_labelled_visits(spark, folder))
    return headways_df.select(
        *VISIT_KEY,
        "stop_id",
        "arrival",
        "headway_sec",
        "headway_min",
        "service_date",
        "service_hour"
    )


def headway_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headway percentiles and the share of headways meeting the target, per month and time band."""
    return headway.headway_report(load_labelled_visits(spark, folder))


def headway_hourly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute headway statistics by service hour, per reported stop and overall."""
    return headway.headway_hourly_stats(
        headway.headways(load_labelled_visits(spark, folder))
    )


def headway_vs_target(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday headway percentiles with each hour's target and observed run count."""
    return headway.headway_vs_target(load_weekday_visits(spark, folder))


def approx_headway_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate headway percentiles per stop and hour over the full history."""
    return headway.approx_headway_percentiles(
        headway.headways(load_labelled_visits(spark, folder))
    )


def daily_headway_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of headways meeting the target, per date and time band."""
    return compliance.daily_compliance(
        materialize(
            compliance.daily_stop_summaries(load_labelled_visits(spark, folder))
        )
    )


def suspect_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the implausible counts from each route's faulty passenger counter."""
    return capacity.suspect_counts(load_merged_visits(spark, folder))


def capacity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize loops by passenger load at the hub, per month and time band."""
    return capacity.capacity_report(load_merged_visits(spark, folder))


def overloaded_loops(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual loops that exceeded capacity at the hub."""
    return capacity.overloaded_loops(load_merged_visits(spark, folder))


def leg_run_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run time of each leg between the terminal and the hub."""
    return travel_time.leg_run_times(load_merged_visits(spark, folder))


def travel_time_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report completed loops and mean inbound and outbound run times in minutes, per month and time band."""
    return travel_time.travel_time_report(leg_run_times(spark, folder))
