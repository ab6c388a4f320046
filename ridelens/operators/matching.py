"""Place pings on routes by their run number, and at stops by their position.

Both are range conditions. Each is turned into an equi-join against a small lookup table, so pings
are matched as they are scanned, in generated code and without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ridelens.functions.geometry import Grid, has_position, planar_distance
from ridelens.operators.broadcasts import broadcast_lookup
from ridelens.operators.network import Network, route_stops
from ridelens.standards import STOP_RADIUS

# Run numbers are cut into blocks of 2**8 that wrap around a ring of slots, so even the widest run
# range adds no more than one row per slot to the lookup table.
_RUN_BLOCK_BITS = 8
_RUN_SLOTS = 512

# A grid cell is as wide as a stop's circle, so the circle touches four cells, or nine at the very most.
_MAX_CELLS_PER_STOP = 9


def assign_routes(
    pings: DataFrame, profiles: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per ping and route with ``run_low < run_id < run_high``; other pings are dropped.

    Adds ``route`` and the profile columns named in ``carry``.
    """
    first, last, own = (
        f"shiftright({run}, {_RUN_BLOCK_BITS})"
        for run in ("run_low", "run_high", "run_id")
    )
    slots = (
        profiles.filter("run_low < run_high")
        .selectExpr(
            "*",
            f"explode(sequence({first}, least({last}, {first} + {_RUN_SLOTS - 1}))) AS block",
        )
        .selectExpr(
            "route",
            "run_low",
            "run_high",
            *carry,
            f"pmod(block, {_RUN_SLOTS}) AS run_slot",
        )
    )
    return pings.join(
        broadcast_lookup(slots, made_from=[profiles], growth=_RUN_SLOTS),
        expr(
            f"pmod({own}, {_RUN_SLOTS}) = run_slot AND run_low < run_id AND run_id < run_high"
        ),
    ).drop("run_low", "run_high", "run_slot")


def match_stops(
    pings: DataFrame, network: Network, radius: float = STOP_RADIUS
) -> DataFrame:
    """Add ``route``, ``stop_id`` and ``is_dummy`` to the pings that belong to a route.

    Where circles overlap, the stop listed first for the route wins even if another is nearer: a ping
    joins every stop in reach, and an anti-join removes the matches that an earlier stop in reach beats.
    ``stop_id`` is null between stops.
    """
    grid = Grid(cells_per_degree=1 / (2 * radius))
    circles = _circles_by_cell(network, radius, grid)

    def in_reach_of(stop: str) -> str:
        row = grid.cell("latitude")
        column = grid.cell("longitude")
        distance = planar_distance(
            f"latitude - {stop}.stop_lat", f"longitude - {stop}.stop_lon"
        )
        same_cell = f"route = {stop}.stop_route AND {row} = {stop}.cell_lat AND {column} = {stop}.cell_lon"
        return f"{same_cell} AND {distance} < {radius}d"

    # Both joins use the same columns of the circles, which lets them share one broadcast.
    beaten = f"{in_reach_of('rival')} AND (rival.priority, rival.stop_id) < (stop.priority, stop.stop_id)"
    return (
        assign_routes(pings, network.profiles, carry=("dummy_in", "dummy_out"))
        .join(circles.alias("stop"), expr(in_reach_of("stop")), "left")
        .join(circles.alias("rival"), expr(beaten), "left_anti")
        .selectExpr(
            "route",
            *pings.columns,
            "stop_id",
            "(stop_id IN (dummy_in, dummy_out)) IS TRUE AS is_dummy",
        )
    )


def pings_at_stops(
    pings: DataFrame, network: Network, radius: float = STOP_RADIUS
) -> DataFrame:
    """The matched pings that visits are made of: from a known bus, at a stop where people board."""
    matched = match_stops(pings, network, radius)
    return matched.filter(
        "bus_id IS NOT NULL AND stop_id IS NOT NULL AND NOT is_dummy"
    ).drop("is_dummy")


def _circles_by_cell(network: Network, radius: float, grid: Grid) -> DataFrame:
    """Each route's stops, listed under every grid cell that their circles touch."""
    circles = (
        route_stops(network.patterns, network.inventory)
        .filter(has_position())
        .selectExpr(
            "route AS stop_route",
            "stop_id",
            "priority",
            "latitude AS stop_lat",
            "longitude AS stop_lon",
            *grid.cells_within(radius),
        )
    )
    return broadcast_lookup(
        circles, [network.patterns, network.inventory], growth=_MAX_CELLS_PER_STOP
    )
