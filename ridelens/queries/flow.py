"""Queries for passenger flow at the parking lots and the hub, covering all days of the week."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import flow, spread
from ridelens.operators.network import has_role
from ridelens.operators.visits import with_bucket
from ridelens.plans import demand_studies
from ridelens.queries.inputs import (
    load_labelled_visits,
    load_unlabelled_visits,
    load_pings_and_network,
)
from ridelens.scratch import new_scratch_folder
from ridelens.standards import HUB_ROLES


def hub_peak_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the departures required per half hour from typical and high-demand days at the hub."""
    return demand_studies.hub_peak_study(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark)
    )["required_buses"]


def flow_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum boardings and alightings by half hour, by stop, and by date and half hour."""
    return flow.flow_totals(load_labelled_visits(spark, folder))


def typical_day_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return half-hourly demand for a typical and a high-demand day, in long format for charting."""
    return flow.typical_day_demand(load_labelled_visits(spark, folder))


def cumulative_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative net passenger flow at the hub over the day."""
    return flow.cumulative_flow(
        load_labelled_visits(spark, folder).filter(has_role(*HUB_ROLES))
    )


def peak_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the half-hour buckets with the highest, most imbalanced and most balanced flow at the hub."""
    return flow.peak_buckets(
        load_labelled_visits(spark, folder).filter(has_role(*HUB_ROLES))
    )


def stop_bucket_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-visit statistics for each stop and half-hour bucket."""
    return flow.stop_bucket_stats(load_unlabelled_visits(spark, folder))


def lot_boardings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean boardings per visit for each parking lot stop and half-hour bucket, by daypart."""
    return flow.lot_boardings(load_labelled_visits(spark, folder))


def boarding_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute box plot statistics of boardings per visit, by route, direction and half-hour bucket."""
    visits = with_bucket(load_labelled_visits(spark, folder).dropna(subset="direction"))
    return spread.box_summary(visits, "boardings", ["route", "direction", "bucket"])
