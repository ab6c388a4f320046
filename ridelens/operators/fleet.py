"""Fleet activity metrics and demand-based fleet sizing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from ridelens.functions.aggregates import divide_up
from ridelens.functions.clock import HALF_HOUR, MINUTE, time_slot, timestamp_at
from ridelens.operators.demand import hourly_demand
from ridelens.operators.shaping import PER_ROUTE, PER_ROUTE_MONTH
from ridelens.operators.visits import with_year_month
from ridelens.schemas import PING_LINEAGE_COLUMNS
from ridelens.standards import (
    COMFORT_LOAD,
    LOOP_MINUTES,
    PLANNING_CAPACITY,
    PLANNING_LOAD_PERCENT,
)

# Sketches of 2**14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def required_buses(
    typical_day: DataFrame,
    capacity: int = PLANNING_CAPACITY,
    load_percent: int = PLANNING_LOAD_PERCENT,
) -> DataFrame:
    """Compute the departures needed per half hour to meet 90th-percentile demand, and the resulting headway."""
    # The 90th percentile of integers is a multiple of 0.1, so this rounding only removes floating-point error.
    scaled_demand = F.round(greatest("p90_boardings", "p90_alightings") * 100)
    buses = divide_up(scaled_demand, capacity * load_percent)
    return typical_day.withColumns(
        {
            "required_buses": buses,
            "headway_min": HALF_HOUR / MINUTE / greatest(buses, lit(1)),
        }
    )


def volume_fleet_size(
    visits: DataFrame,
    by: Sequence[str] = PER_ROUTE,
    target_load: int = COMFORT_LOAD,
    loop_minutes: int = LOOP_MINUTES,
) -> DataFrame:
    """Compute the buses needed (at least one) for each hour's average ridership, alongside the observed run count."""
    riders_per_bus = target_load * max(1, round(60 / loop_minutes))
    boardings = col("boardings")
    days = col("days")
    return hourly_demand(visits, by).select(
        *by,
        "hour",
        (boardings / days).alias("avg_boardings_per_day"),
        greatest(divide_up(boardings, days * riders_per_bus), lit(1)).alias(
            "buses_needed"
        ),
        "active_runs",
    )


def with_window_start(pings: DataFrame) -> DataFrame:
    """Add ``window_start``, the start timestamp of the ping's half-hour window."""
    start = timestamp_at(
        col("event_date"), time_slot(col("event_time"), HALF_HOUR) * HALF_HOUR
    )
    return pings.withColumn("window_start", start)


def fleet_activity(route_pings: DataFrame) -> DataFrame:
    """Compute distinct ping, bus and run counts and the maximum load per route, date and half-hour window."""
    window_key = ("route", "event_date", "window_start")
    return (
        with_window_start(route_pings)
        .groupBy(*window_key, "bus_id", "run_id")
        .agg(
            count_distinct(*PING_LINEAGE_COLUMNS).alias("pings"),
            F.max("passenger_load").alias("max_load"),
        )
        .groupBy(*window_key)
        .agg(
            F.sum("pings").alias("pings"),
            count_distinct("bus_id").alias("buses"),
            count_distinct("run_id").alias("runs"),
            F.max("max_load").alias("max_load"),
        )
    )


def approx_fleet_counts(route_pings: DataFrame) -> DataFrame:
    """Estimate distinct buses, runs and trips per route and month, plus an ``all`` row for the full history.

    The pings are scanned once, and only HyperLogLog sketches are shuffled. The monthly sketches are merged
    to produce the full-history estimate.
    """
    trip_hash = when(
        col("trip_id").isNotNull(), xxhash64("event_date", "run_id", "trip_id")
    )
    sketch_inputs = {"buses": col("bus_id"), "runs": col("run_id"), "trips": trip_hash}
    return (
        with_year_month(route_pings)
        .groupBy(*PER_ROUTE_MONTH)
        .agg(
            count("*").alias("pings"),
            *(
                hll_sketch_agg(value, _SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .withColumn("year_month", explode(array("year_month", lit("all"))))
        .groupBy(*PER_ROUTE_MONTH)
        .agg(
            F.sum("pings").alias("pings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )
