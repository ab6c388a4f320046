"""Queries that build the visit table from pings."""

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import matching, sheets, visits
from ridelens.queries.inputs import (
    load_merged_visits,
    load_unlabelled_visits,
    load_pings_and_network,
)
from ridelens.schemas import PING_LINEAGE_COLUMNS, VISIT_KEY
from ridelens.sources.tables import Tables


def match_stops(spark: SparkSession, folder: str) -> DataFrame:
    """Match each ping to its route and to the first stop on that route whose geofence contains it."""
    matched = matching.match_stops(*load_pings_and_network(spark, folder))
    return matched.select(
        "route",
        *PING_LINEAGE_COLUMNS,
        "bus_id",
        "run_id",
        "event_date",
        "event_time",
        "stop_id",
        "is_dummy"
    )


def sessionize_pings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pings matched to stops, each with its bus's visit sequence number."""
    sessions = visits.sessionize_pings(*load_pings_and_network(spark, folder))
    return sessions.select(
        *VISIT_KEY,
        "stop_id",
        "event_time",
        *PING_LINEAGE_COLUMNS,
        "boardings",
        "alightings"
    )


def stop_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per bus visit to a stop."""
    return load_unlabelled_visits(spark, folder)


def enrich_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich visits with stop name, direction, weekday, half-hour bucket, daypart and net flow."""
    pings, network = load_pings_and_network(spark, folder)
    enriched = visits.enrich_visits(
        visits.labelled_visits(pings, network), network.inventory
    )
    time_columns = (
        "arrival_ts",
        "weekday",
        "weekday_num",
        "bucket",
        "time_bin",
        "daypart",
    )
    return enriched.select(
        *VISIT_KEY, "stop_id", "stop_name", "direction", *time_columns, "net"
    )


def merge_stop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return visits with each bus's consecutive visits to the two hub stops merged into one."""
    return load_merged_visits(spark, folder).drop("stop_role", "is_suspect_bus")


def parse_export_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the 12-hour and 24-hour time strings in exported stop sheets into timestamps."""
    parsed = sheets.parse_sheet_times(Tables(spark, folder).visit_exports)
    return parsed.select("row_id", "arrival_ts", "departure_ts", "dwell_sec")
