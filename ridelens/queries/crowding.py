"""Queries for hub surges and peak passenger loads."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import outliers, rankings
from ridelens.operators.network import has_role
from ridelens.plans import crowding_studies
from ridelens.queries.inputs import (
    load_labelled_visits,
    load_unlabelled_visits,
    load_pings_and_network,
)
from ridelens.scratch import materialize, new_scratch_folder
from ridelens.standards import AFTERNOON_PEAK, HUB_ROLES


def afternoon_crowding_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return afternoon hub boarding surges above fixed limits, with the same bus's next stop."""
    return crowding_studies.afternoon_crowding_study(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark)
    )["surges"]


def afternoon_fence_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return afternoon hub boarding surges above each stop's upper IQR fence, with the same bus's next stop."""
    return crowding_studies.afternoon_fence_study(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark)
    )["surges"]


def morning_crowding_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return morning hub alighting surges above fixed limits."""
    return crowding_studies.morning_crowding_study(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark)
    )["surges"]


def annex_load_study(spark: SparkSession, folder: str) -> DataFrame:
    """Return departure loads at the last parking stop for each morning half hour."""
    return crowding_studies.annex_load_study(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark)
    )["annex_loads"]


def hub_boarding_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the all-day boarding quartiles and upper IQR fence (outlier threshold) for each hub stop."""
    return outliers.iqr_fences(load_labelled_visits(spark, folder), "boardings")


def outlier_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return how often per day afternoon hub boardings exceed the all-day IQR fence."""
    hub_visits = load_labelled_visits(spark, folder).filter(has_role(*HUB_ROLES))
    visits = materialize(
        hub_visits.select("route", "stop_role", "event_date", "arrival", "boardings")
    )
    fences = outliers.iqr_fences(visits, "boardings")
    return outliers.outlier_rates(
        outliers.flag_above_fences(visits, "boardings", AFTERNOON_PEAK, fences)
    )


def top_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten bus runs per route by parking lot boardings in a single morning."""
    return rankings.top_runs(load_labelled_visits(spark, folder))


def top_run_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return boardings by stop for each route's busiest morning run."""
    return rankings.top_run_breakdown(load_labelled_visits(spark, folder))


def top_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Return the visits with the highest passenger loads, overall and in the morning."""
    return rankings.top_loads(load_unlabelled_visits(spark, folder))
