"""Passenger flow through the day, in half-hour buckets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    percentile,
    when,
)

from ridelens.functions.aggregates import passenger_totals, percentiles
from ridelens.functions.clock import DAYPART, TimeWindow, time_slot
from ridelens.operators.network import has_role
from ridelens.operators.shaping import PER_ROUTE
from ridelens.operators.spread import aggregate_per_measure
from ridelens.operators.visits import net_flow, with_bucket
from ridelens.standards import ANNEX_MORNING, ANNEX_ROLES, INBOUND_ROLES

DEMAND_STATISTICS = (
    "med_boardings",
    "p90_boardings",
    "med_alightings",
    "p90_alightings",
)


def flow_totals(visits: DataFrame) -> DataFrame:
    """Sum boardings and alightings per direction at three grains in one pass: ``bucket``, ``stop``, ``date_bucket``."""
    direction_key = ["route", "direction"]
    grain = when(col("stop_id").isNotNull(), "stop").when(
        col("event_date").isNull(), "bucket"
    )
    return (
        with_bucket(visits.dropna(subset="direction"))
        .groupingSets(
            [
                [*direction_key, "bucket"],
                [*direction_key, "stop_id"],
                [*direction_key, "event_date", "bucket"],
            ],
            *direction_key,
            "stop_id",
            "event_date",
            "bucket",
        )
        .agg(*passenger_totals())
        .select(
            *direction_key,
            grain.otherwise("date_bucket").alias("grain"),
            concat_ws(" ", "stop_id", "event_date", "bucket").alias("label"),
            "boardings",
            "alightings",
            net_flow().alias("net"),
            F.abs(net_flow()).alias("abs_net"),
        )
    )


def daily_bucket_totals(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Sum boardings and alightings per date and half hour."""
    return (
        with_bucket(visits)
        .groupBy(*by, "event_date", "bucket")
        .agg(*passenger_totals())
    )


def typical_day(daily_totals: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Compute the median and p90 of daily totals per half hour. Days without visits are excluded, not zero-filled."""
    return daily_totals.groupBy(*by, "bucket").agg(
        count("*").alias("days"),
        *percentiles("boardings", med_boardings=0.5, p90_boardings=0.9),
        *percentiles("alightings", med_alightings=0.5, p90_alightings=0.9),
    )


def typical_day_demand(visits: DataFrame) -> DataFrame:
    """Compute ``typical_day`` per direction, unpivoted to one row per statistic for charting."""
    direction_key = ("route", "direction")
    wide_stats = typical_day(
        daily_bucket_totals(visits.dropna(subset="direction"), direction_key),
        direction_key,
    )
    return wide_stats.unpivot(
        [*direction_key, "bucket"], list(DEMAND_STATISTICS), "statistic", "value"
    )


def cumulative_flow(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Compute passenger totals and means per half hour, with cumulative sums from midnight."""
    cumulative_window = Window.partitionBy(*by).orderBy("bucket")
    avg_net = col("avg_boardings") - col("avg_alightings")
    return (
        with_bucket(visits)
        .groupBy(*by, "bucket")
        .agg(
            *passenger_totals(),
            *(avg(name).alias(f"avg_{name}") for name in ("boardings", "alightings")),
        )
        .select(
            *by,
            "bucket",
            "boardings",
            "alightings",
            net_flow().alias("net"),
            "avg_boardings",
            "avg_alightings",
            avg_net.alias("avg_net"),
            F.sum("boardings").over(cumulative_window).alias("cum_boardings"),
            F.sum(net_flow()).over(cumulative_window).alias("cum_net"),
            when(avg_net.isNotNull(), F.sum(avg_net).over(cumulative_window)).alias(
                "cum_avg_net"
            ),
        )
    )


def peak_buckets(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Flag buckets with top-quartile boardings or alightings, and top- or bottom-quartile absolute net flow."""
    group_window = Window.partitionBy(*by)
    measures = {
        "high_boardings": "boardings",
        "high_alightings": "alightings",
        "high_net": "abs_net",
    }
    flags = {
        flag: col(name) >= percentile(name, 0.75).over(group_window)
        for flag, name in measures.items()
    }
    return (
        with_bucket(visits)
        .groupBy(*by, "bucket")
        .agg(*passenger_totals())
        .withColumn("abs_net", F.abs(net_flow()))
        .withColumns(
            {
                **flags,
                "low_net": col("abs_net")
                <= percentile("abs_net", 0.25).over(group_window),
            }
        )
    )


def stop_bucket_stats(
    visits: DataFrame, by: Sequence[str] = ("route", "stop_id")
) -> DataFrame:
    """Compute per-visit statistics for each half hour: one row per measure, with count, mean, median and p95."""

    def build_aggs(value: Column) -> list[Column]:
        return [
            count(value).alias("n"),
            avg(value).alias("mean"),
            *percentiles(value, median=0.5, p95=0.95),
        ]

    visits_with_net = with_bucket(visits).withColumn("net", net_flow())
    return aggregate_per_measure(
        visits_with_net,
        ("boardings", "alightings", "max_load", "net"),
        (*by, "bucket"),
        build_aggs,
    )


def lot_boardings(visits: DataFrame) -> DataFrame:
    """Compute mean boardings per visit for each inbound stop and half hour, to show where buses fill up."""
    daypart = time_slot(col("arrival"), DAYPART).alias("daypart")
    return (
        with_bucket(visits.filter(has_role(*INBOUND_ROLES)))
        .groupBy("route", daypart, "bucket", "stop_id", "stop_role")
        .agg(count("*").alias("visits"), avg("boardings").alias("avg_boardings"))
    )


def active_buses_by_bucket(
    visits: DataFrame, by: Sequence[str] = PER_ROUTE
) -> DataFrame:
    """Count distinct buses per half hour, averaged over the days with visits in that half hour."""
    return (
        with_bucket(visits)
        .groupBy(*by, "event_date", "bucket")
        .agg(count_distinct("bus_id").alias("buses"))
        .groupBy(*by, "bucket")
        .agg(count("*").alias("days"), avg("buses").alias("avg_buses"))
    )


def annex_loads(
    visits: DataFrame, time_window: TimeWindow = ANNEX_MORNING
) -> DataFrame:
    """Summarise departing loads at the last parking stop per half hour, with active buses and annex boardings."""
    visits_in_window = visits.filter(time_window.holds(col("arrival")))
    load = when(has_role("annex_b"), col("max_load"))
    load_percentiles = {"median_load": 0.5, "p95_load": 0.95}
    boarding_percentiles = {"median_boardings": 0.5, "p95_boardings": 0.95}
    return (
        with_bucket(visits_in_window.filter(has_role(*ANNEX_ROLES)))
        .groupBy("route", "bucket")
        .agg(
            bool_or(has_role("annex_b")).alias("last_stop_served"),
            avg(load).alias("mean_load"),
            *percentiles(load, **load_percentiles),
            *percentiles("boardings", **boarding_percentiles),
        )
        .filter("last_stop_served")
        .join(active_buses_by_bucket(visits_in_window), ["route", "bucket"])
        .select(
            "route",
            "bucket",
            "mean_load",
            *load_percentiles,
            "avg_buses",
            *boarding_percentiles,
        )
    )
