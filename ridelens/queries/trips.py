"""Queries for weekday trips and their passenger loads."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import crowding, trips
from ridelens.queries.inputs import load_weekday_visits


def segment_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a trip number to each visit. A new trip starts whenever a stop repeats."""
    return trips.explode_trip_visits(_load_trips(spark, folder))


def trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's start, end and boardings, and whether it served all its stops."""
    return trips.trip_summary(_load_trips(spark, folder))


def trip_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize boardings on complete trips by direction and hour."""
    return trips.trip_load_profile(trip_summary(spark, folder))


def trip_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips that served all their stops, and report their maximum load."""
    return trips.trip_completeness(trip_summary(spark, folder))


def trip_pair_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each outbound trip's load across both hub stops."""
    return _trip_pair_loads(spark, folder).drop("arrival")


def crowding_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often hub loads reach the comfortable and crush load thresholds, by hour."""
    return crowding.crowding_by_hour(_trip_pair_loads(spark, folder))


def load_class_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize hub loads by class (seated, standing or crowded), per hour and per half hour."""
    return crowding.load_class_matrix(_trip_pair_loads(spark, folder))


def _load_trips(spark: SparkSession, folder: str) -> DataFrame:
    return trips.split_into_trips(load_weekday_visits(spark, folder))


def _trip_pair_loads(spark: SparkSession, folder: str) -> DataFrame:
    return crowding.trip_pair_loads(_load_trips(spark, folder))
