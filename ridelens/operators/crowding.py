"""Crowding metrics for outbound trips, measured across both hub stops."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    get,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
)

from ridelens.functions.bands import Band, count_per_band
from ridelens.functions.clock import MINUTE, bucket_of, hour_of_day
from ridelens.operators.shaping import PER_ROUTE
from ridelens.operators.trips import TRIP_KEY
from ridelens.standards import (
    COMFORT_CLASSES,
    COMFORT_LOAD,
    CRUSH_LOAD,
    HUB_PAIR_GAP_SEC,
    OUTBOUND,
)


def trip_pair_loads(trips: DataFrame, max_gap_sec: int = HUB_PAIR_GAP_SEC) -> DataFrame:
    """Compute the load of each outbound trip that served ``hub_a`` and then ``hub_b`` within ``max_gap_sec``."""
    first_visit = get("visits", 0)
    second_visit = get("visits", 1)
    within_max_gap = second_visit["arrival"] - first_visit["arrival"] <= max_gap_sec
    boardings, alightings = (
        first_visit[name] + second_visit[name] for name in ("boardings", "alightings")
    )
    return trips.filter(
        (col("direction") == OUTBOUND)
        & (first_visit["stop_role"] == "hub_a")
        & within_max_gap
    ).select(
        *TRIP_KEY,
        first_visit["arrival"].alias("arrival"),
        hour_of_day(first_visit["arrival"]).alias("hour"),
        bucket_of(first_visit["arrival"]).alias("bucket"),
        boardings.alias("pair_boardings"),
        alightings.alias("pair_alightings"),
        greatest(boardings, alightings).alias("pair_load"),
    )


def crowding_by_hour(
    pair_loads: DataFrame,
    by: Sequence[str] = PER_ROUTE,
    comfort_load: int = COMFORT_LOAD,
    crush_load: int = CRUSH_LOAD,
) -> DataFrame:
    """Compute the hourly percentage of trips at or above each load threshold. Null loads count as below both."""
    load = col("pair_load")
    return pair_loads.groupBy(*by, "hour").agg(
        count("*").alias("pairs"),
        avg(load).alias("avg_pair_load"),
        (count_if(load >= comfort_load) * 100 / count("*")).alias("pct_comfort_plus"),
        (count_if(load >= crush_load) * 100 / count("*")).alias("pct_crush"),
    )


def load_class_matrix(
    pair_loads: DataFrame,
    by: Sequence[str] = PER_ROUTE,
    bin_minutes: Sequence[int] = (60, 30),
    load_classes: Sequence[Band] = COMFORT_CLASSES,
) -> DataFrame:
    """Compute trip counts and percentages per load class and time bin, for each width in ``bin_minutes``."""
    bins = (
        struct(
            lit(width).alias("bin_minutes"),
            bucket_of(col("arrival"), width * MINUTE).alias("bucket"),
        )
        for width in bin_minutes
    )
    labels = [load_class.label for load_class in load_classes]
    classified_count = sum(col(label) for label in labels)
    return (
        pair_loads.select(*by, "pair_load", inline(array(*bins)))
        .groupBy(*by, "bin_minutes", "bucket")
        .agg(*count_per_band("pair_load", load_classes))
        .withColumns(
            {
                f"pct_{label}": try_divide(col(label) * 100, classified_count)
                for label in labels
            }
        )
    )
