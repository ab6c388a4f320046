"""Queries for fleet activity and required fleet size."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import fleet, fleet_model, flow
from ridelens.operators.matching import assign_routes
from ridelens.operators.visits import weekdays_only
from ridelens.plans import fleet_forecast
from ridelens.queries.inputs import load_unlabelled_visits, load_pings_and_network
from ridelens.scratch import new_scratch_folder
from ridelens.sources.tables import Tables

SCORING_START_DATE = date(2026, 4, 1)


def active_buses_by_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of buses in service per half-hour bucket on a typical day."""
    return flow.active_buses_by_bucket(load_unlabelled_visits(spark, folder))


def fleet_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of reporting buses and their maximum load per route and half-hour window."""
    return fleet.fleet_activity(_load_route_pings(spark, folder)).drop("event_date")


def approx_fleet_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of buses, runs and trips per route, by month and overall."""
    return fleet.approx_fleet_counts(_load_route_pings(spark, folder))


def volume_fleet_size(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the buses required for each weekday hour's ridership with the observed runs."""
    return fleet.volume_fleet_size(weekdays_only(load_unlabelled_visits(spark, folder)))


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fleet model's training data: hourly demand features and observed runs."""
    return fleet_model.demand_features(
        weekdays_only(load_unlabelled_visits(spark, folder))
    )


def predict_fleet(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend a fleet size per route and hour, using a model that predicts runs from demand."""
    return fleet_forecast.recommend_fleet(*load_pings_and_network(spark, folder))


def predict_fleet_daily(
    spark: SparkSession, folder: str, score_from: date = SCORING_START_DATE
) -> DataFrame:
    """Predict fleet size per route, day and hour, training only on dates before ``score_from``."""
    return fleet_forecast.forecast_daily(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark), score_from
    )["predictions"]


def _load_route_pings(spark: SparkSession, folder: str) -> DataFrame:
    tables = Tables(spark, folder)
    return assign_routes(tables.pings, tables.route_profiles)
