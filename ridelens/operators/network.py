"""Route network reference data: run ranges, stop locations and stop roles."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
)

from ridelens.functions.geometry import has_position
from ridelens.functions.literals import quoted
from ridelens.operators.broadcasts import broadcast_lookup
from ridelens.standards import HUB_ROLES, INBOUND, INBOUND_ROLES, OUTBOUND, STOP_ROLES


@dataclass(frozen=True)
class Network:
    """The three manually maintained route reference tables. Their size is independent of telemetry volume."""

    profiles: DataFrame
    patterns: DataFrame
    inventory: DataFrame


def route_stops(patterns: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per route and stop, with the stop's position and its matching ``priority``.

    The priority is the first line number at which the pair appears in the pattern file. Names and positions
    come only from the inventory, since the pattern file's copies go stale.
    """
    return (
        patterns.filter("route IS NOT NULL AND stop_id IS NOT NULL")
        .groupBy("route", "stop_id")
        .agg(F.min("line_no").alias("priority"))
        .join(broadcast_lookup(inventory), "stop_id", "left")
        .select("route", "stop_id", "priority", "stop_name", "longitude", "latitude")
    )


def route_digests(network: Network) -> DataFrame:
    """Hash the settings that determine each profiled route's visits: run range, dummy stops and ordered stops."""
    located_stops = route_stops(network.patterns, network.inventory).filter(
        has_position()
    )
    sorted_stops = sort_array(
        collect_list(struct("priority", "stop_id", "latitude", "longitude"))
    )
    stops = located_stops.groupBy("route").agg(
        transform(sorted_stops, lambda stop: stop.dropFields("priority")).alias("stops")
    )
    settings = to_json(struct("run_low", "run_high", "dummy_in", "dummy_out", "stops"))
    return network.profiles.join(stops, "route", "left").select(
        "route", sha2(settings, 256).alias("digest")
    )


def check_pattern_stops(patterns: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left-join each pattern file record to the stop inventory, flagging matches with ``in_inventory``."""
    inventory_stops = inventory.select(
        "stop_id", lit(True).alias("in_inventory"), "stop_name", "longitude", "latitude"
    )
    return (
        patterns.select(col("line_no").alias("record_no"), "route", "stop_id")
        .join(broadcast_lookup(inventory_stops), "stop_id", "left")
        .fillna(False, "in_inventory")
        .select("record_no", "route", *inventory_stops.columns)
    )


def with_stop_roles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Enrich rows that have ``route``, ``stop_id`` and ``bus_id`` with attributes from the route profile.

    ``stop_role`` and ``direction`` are null at stops without a role. ``is_suspect_bus`` flags the bus
    whose passenger counter is known to be faulty. Rows for routes without a profile are dropped.
    """
    role_cases = " ".join(f"WHEN {role} THEN '{role}'" for role in STOP_ROLES)
    inbound_cols = ", ".join(INBOUND_ROLES)
    hub_cols = ", ".join(HUB_ROLES)
    return df.join(broadcast_lookup(profiles), "route").selectExpr(
        *df.columns,
        f"CASE stop_id {role_cases} END AS stop_role",
        f"CASE WHEN stop_id IN ({inbound_cols}) THEN '{INBOUND}' WHEN stop_id IN ({hub_cols}) THEN '{OUTBOUND}' END AS direction",
        "(bus_id = suspect_bus) IS TRUE AS is_suspect_bus",
    )


def with_stop_names(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add ``stop_name`` from the inventory, or null if the stop is not listed."""
    return df.join(
        broadcast_lookup(inventory.select("stop_id", "stop_name")), "stop_id", "left"
    )


def has_role(*roles: str) -> Column:
    """Return whether ``stop_role`` is in ``roles``. Stops without a role yield null, so filters drop them."""
    return expr(f"stop_role IN ({', '.join(map(quoted, roles))})")
