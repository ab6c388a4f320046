"""Compare hourly ridership with headways and crowding by month, to assess whether service matches demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from ridelens.functions.aggregates import argmax
from ridelens.operators.crowding import crowding_by_hour, trip_pair_loads
from ridelens.operators.demand import hourly_demand
from ridelens.operators.shaping import PER_ROUTE_MONTH
from ridelens.operators.visits import with_year_month

_HOUR = [*PER_ROUTE_MONTH, "hour"]


def hourly_review(
    visits: DataFrame, trips: DataFrame, headway_profile: DataFrame
) -> DataFrame:
    """Return riders per day, headways and crowding for each route, month and hour that has a headway.

    ``trips`` and ``headway_profile`` come from ``split_into_trips`` and the monthly ``headway_vs_target`` of the visits.
    """
    demand = hourly_demand(with_year_month(visits), PER_ROUTE_MONTH).select(
        *_HOUR,
        *(
            (col(name) / col("days")).alias(f"avg_{name}")
            for name in ("boardings", "alightings")
        ),
    )
    headways = headway_profile.filter(col("headways") > 0).select(
        *_HOUR, "median_headway", "p75_headway", "p90_headway"
    )
    crowding = crowding_by_hour(
        with_year_month(trip_pair_loads(trips)), PER_ROUTE_MONTH
    )
    return demand.join(headways, _HOUR).join(crowding, _HOUR, "left")


def ridership_headway_trend(review: DataFrame) -> DataFrame:
    """Compute the least-squares fit and correlation of hourly median headway on boardings, per route and month."""
    boardings = col("avg_boardings")
    headway = col("median_headway")
    boardings_vary, headways_vary = (
        F.min(value) < F.max(value) for value in (boardings, headway)
    )
    correlation = try_divide(
        covar_pop(boardings, headway), stddev_pop(boardings) * stddev_pop(headway)
    )
    return review.groupBy(*PER_ROUTE_MONTH).agg(
        count("*").alias("hours"),
        when(boardings_vary, regr_slope(headway, boardings)).alias("slope"),
        when(boardings_vary, regr_intercept(headway, boardings)).alias("intercept"),
        when(boardings_vary & headways_vary, correlation).alias("pearson_r"),
        argmax("hour", boardings).alias("peak_hour"),
        argmax("hour", headway).alias("worst_headway_hour"),
    )
