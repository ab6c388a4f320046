"""Queries for passenger demand by time and location."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import demand, headway, service_review
from ridelens.operators.network import with_stop_names
from ridelens.operators.shaping import PER_ROUTE_MONTH
from ridelens.operators.trips import split_into_trips
from ridelens.operators.visits import (
    service_days_only,
    materialize_labelled_visits,
    weekdays_only,
    with_year_month,
)
from ridelens.plans import demand_studies
from ridelens.queries.inputs import (
    load_labelled_visits,
    load_unlabelled_visits,
    load_pings_and_network,
    load_weekday_visits,
)
from ridelens.scratch import new_scratch_folder
from ridelens.sources.tables import Tables

PEAK_STUDY_DATES = (date(2026, 3, 2), date(2026, 4, 17))


def monthly_service_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly weekday demand, headways and crowding for each month."""
    return demand_studies.monthly_service_review(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark)
    )["hourly_review"]


def ridership_headway_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the correlation and trend line between hourly ridership and headway for each month."""
    pings, network = load_pings_and_network(spark, folder)
    visits = with_year_month(materialize_labelled_visits(weekdays_only(pings), network))
    trips = split_into_trips(visits)
    review = service_review.hourly_review(
        visits, trips, headway.headway_vs_target(visits, PER_ROUTE_MONTH)
    )
    return service_review.ridership_headway_trend(review)


def peak_hours_study(
    spark: SparkSession, folder: str, dates: tuple[date, date] = PEAK_STUDY_DATES
) -> DataFrame:
    """Return each route's peak, high and off-peak hours over a study period."""
    return demand_studies.peak_hours_study(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark), *dates
    )["peak_hours"]


def ridership_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return boardings per service day and per month, excluding weekends and holidays."""
    tables = Tables(spark, folder)
    results = demand_studies.ridership_trends(
        tables.pings, tables.network, new_scratch_folder(spark), tables.holidays
    )
    return results["daily"]


def total_boardings(spark: SparkSession, folder: str) -> DataFrame:
    """Return total boardings per route and month, including weekends."""
    return demand.total_boardings(load_unlabelled_visits(spark, folder))


def daily_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Return boardings per route and date, including weekends and holidays."""
    return demand.daily_ridership(load_unlabelled_visits(spark, folder))


def ridership_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return boardings, service days and the daily mean per route and month, excluding weekends and holidays."""
    return demand.ridership_summary(
        service_days_only(
            daily_ridership(spark, folder), Tables(spark, folder).holidays
        )
    )


def service_day_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each month's reported boardings into service days versus weekends and holidays."""
    return demand.service_day_ridership(
        daily_ridership(spark, folder), Tables(spark, folder).holidays
    )


def demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday demand by half hour, classified as peak, high or off-peak."""
    return demand.demand_profile(
        weekdays_only(load_unlabelled_visits(spark, folder))
    ).drop("q1", "q3")


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return average boardings per half hour for Monday to Friday."""
    return demand.weekday_profile(weekdays_only(load_unlabelled_visits(spark, folder)))


def route_peak_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's busiest weekday hour, half hour and stop."""
    return demand.peak_summary(weekdays_only(load_unlabelled_visits(spark, folder)))


def direction_stop_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday boarding totals and shares by direction and stop."""
    totals = demand.direction_stop_totals(load_weekday_visits(spark, folder))
    return with_stop_names(totals, Tables(spark, folder).stop_inventory).select(
        "route",
        "stop_id",
        "direction",
        "stop_name",
        "boardings",
        "stop_share",
        "direction_share",
    )


def boardings_per_bus(spark: SparkSession, folder: str) -> DataFrame:
    """Return boardings per run by stop and weekday hour."""
    return demand.boardings_per_bus(load_weekday_visits(spark, folder))


def dwell_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the typical dwell time at parking stops for each weekday hour."""
    return demand.dwell_by_hour(load_weekday_visits(spark, folder))


def stop_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday boardings as a stop-by-hour matrix, with stops in route order."""
    return demand.stop_hour_matrix(
        load_weekday_visits(spark, folder), Tables(spark, folder).route_profiles
    )


def boardings_by_bucket_and_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Return a matrix of boardings by half-hour bucket and stop."""
    return demand.bucket_stop_matrix(load_labelled_visits(spark, folder))
