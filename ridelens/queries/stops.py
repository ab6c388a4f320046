"""Queries for route stop lists and stop inventory checks."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import matching, network, stop_upkeep
from ridelens.queries.inputs import load_pings_and_network
from ridelens.sources.tables import Tables


def route_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Return each route's stops with their coordinates and match priority."""
    tables = Tables(spark, folder)
    return network.route_stops(tables.pattern_stops, tables.stop_inventory)


def overlapping_stop_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of stops with overlapping geofences, where pings are matched by list order rather than distance."""
    return stop_upkeep.overlapping_stop_groups(Tables(spark, folder).stop_inventory)


def unlisted_stop_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of boardings and alightings away from any listed stop."""
    return stop_upkeep.unlisted_stop_clusters(
        matching.match_stops(*load_pings_and_network(spark, folder))
    )
