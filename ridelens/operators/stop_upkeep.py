"""Data quality checks for the manually maintained stop files: overlapping stops and unlisted stops."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, explode, expr, struct

from ridelens.functions.geometry import Grid, has_position, planar_distance
from ridelens.operators.components import with_component
from ridelens.schemas import PING_LINEAGE_COLUMNS
from ridelens.scratch import materialize
from ridelens.standards import STOP_RADIUS

_COORDINATE_COLUMNS = ["latitude", "longitude"]
_CELL_KEY = ["cell_lat", "cell_lon"]

# Ratio of search radius to cell size. It guarantees that any two points in a cell are within that radius.
_CELLS_PER_REACH = 1.5

# Adjacency is symmetric, so only half of a cell's eight neighbours need to be checked.
_EARLIER_NEIGHBOURS = ((-1, -1), (-1, 0), (-1, 1), (0, -1))

# Devices without a satellite fix report (0, 0).
_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)"


def overlapping_stop_groups(
    inventory: DataFrame, radius: float = STOP_RADIUS
) -> DataFrame:
    """Find stops with overlapping geofences and group them into connected components.

    ``neighbours`` counts a stop's direct overlaps, and ``group_id`` is the minimum stop ID in its group.
    """
    located_stops = inventory.filter(has_position())
    locations = located_stops.groupBy(*_COORDINATE_COLUMNS).agg(
        F.min("stop_id").alias("place"), count("*").alias("stops")
    )
    neighbours = materialize(_neighbours_by_cell(locations, 2 * radius))

    overlap_counts = (
        neighbours.groupBy("place")
        .agg((F.sum("stops") - 1).alias("neighbours"))
        .filter("neighbours > 0")
    )
    components = with_component(
        locations.join(overlap_counts, "place"),
        "place",
        neighbours.select("place", "other"),
    )
    component_sizes = components.groupBy("component").agg(
        F.sum("stops").alias("group_size")
    )
    return located_stops.join(
        components.join(component_sizes, "component"), _COORDINATE_COLUMNS
    ).selectExpr("stop_id", "neighbours", "component AS group_id", "group_size")


def unlisted_stop_clusters(
    matched: DataFrame, grid: Grid = Grid(cells_per_degree=2000)
) -> DataFrame:
    """Cluster locations where riders board or alight away from a route's stops, using the output of ``match_stops``.

    Pings are pre-aggregated to grid cells, and adjacent cells form a cluster, identified by its minimum cell.
    """
    cell_days = materialize(
        matched.filter(
            f"stop_id IS NULL AND (boardings > 0 OR alightings > 0) AND {_HAS_VALID_COORDINATES}"
        )
        .select("route", *PING_LINEAGE_COLUMNS, "event_date", *_COORDINATE_COLUMNS)
        .distinct()
        .selectExpr("*", *grid.home_cell())
        .groupBy(struct("route", *_CELL_KEY).alias("cell"), "event_date")
        .agg(
            count("*").alias("pings"),
            *(F.sum(axis).alias(axis) for axis in _COORDINATE_COLUMNS),
        )
    )

    cells = cell_days.select("cell").distinct()
    adjacent_cells = (
        expr(
            f"struct(cell.route, cell.cell_lat + {d_lat} AS cell_lat, cell.cell_lon + {d_lon} AS cell_lon)"
        )
        for d_lat, d_lon in _EARLIER_NEIGHBOURS
    )
    edges = cells.withColumn("other", explode(array(*adjacent_cells))).join(
        cells.toDF("other"), "other"
    )
    return (
        with_component(cell_days, "cell", edges)
        .groupBy("component.route", "component.cell_lat", "component.cell_lon")
        .agg(
            count_distinct("cell").alias("cells"),
            F.sum("pings").alias("pings"),
            count_distinct("event_date").alias("dates"),
            *(
                (F.sum(axis) / F.sum("pings")).alias(axis)
                for axis in _COORDINATE_COLUMNS
            ),
        )
    )


def _neighbours_by_cell(locations: DataFrame, search_radius: float) -> DataFrame:
    """Count the ``stops`` within ``search_radius`` and pick one ``other`` location, per ``place`` and nearby grid cell.

    Bounding boxes are used to accept cells fully inside the radius and prune cells fully outside it, which avoids
    a pairwise join on dense clusters of stops. Only partially covered cells are checked point by point.
    Locations in a cell are all within the radius of each other, so an edge to one of them connects to all.
    """
    grid = Grid(_CELLS_PER_REACH / search_radius)
    points = locations.selectExpr(
        "place AS other", "stops", "latitude AS y", "longitude AS x", *grid.home_cell()
    )
    cell_aggs = F.sum("stops").alias("stops"), F.min("other").alias("other")
    bbox_aggs = map(
        expr, ("min(y) AS south", "max(y) AS north", "min(x) AS west", "max(x) AS east")
    )
    bboxes = points.groupBy(*_CELL_KEY).agg(*cell_aggs, *bbox_aggs)
    candidates = locations.selectExpr(
        "place", *_COORDINATE_COLUMNS, *grid.cells_within(search_radius)
    ).join(bboxes, _CELL_KEY)

    min_distance = planar_distance(
        "greatest(south - latitude, latitude - north, 0)",
        "greatest(west - longitude, longitude - east, 0)",
    )
    max_distance = planar_distance(
        "greatest(latitude - south, north - latitude)",
        "greatest(longitude - west, east - longitude)",
    )
    fully_covered = candidates.filter(f"{max_distance} < {search_radius}d").select(
        "place", "stops", "other"
    )
    partially_covered = (
        candidates.filter(
            f"{min_distance} < {search_radius}d AND {max_distance} >= {search_radius}d"
        )
        .select("place", *_COORDINATE_COLUMNS, *_CELL_KEY)
        .join(points, _CELL_KEY)
        .filter(
            f"{planar_distance('latitude - y', 'longitude - x')} < {search_radius}d"
        )
        .groupBy("place", *_CELL_KEY)
        .agg(*cell_aggs)
    )
    return fully_covered.unionByName(partially_covered.drop(*_CELL_KEY))
