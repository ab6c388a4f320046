"""Ridership by time and stop: daily, weekly and monthly demand profiles.

Every operator first reduces visits with an aggregation that combines map-side. Window functions then
run only over the few rows that a route has per hour, half hour, stop or date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    expr,
    map_from_entries,
    min_by,
    percentile,
    struct,
    try_divide,
    weekday,
    when,
)

from ridelens.functions.aggregates import (
    collect_distinct_dates,
    passenger_totals,
    argmax,
    percentiles,
    total,
)
from ridelens.functions.clock import weekday_name
from ridelens.functions.literals import string_array_literal
from ridelens.operators.network import has_role
from ridelens.operators.shaping import (
    PER_ROUTE,
    PER_ROUTE_MONTH,
    fill_grid,
    with_service_days,
)
from ridelens.operators.visits import with_bucket, with_day_kind, with_year_month
from ridelens.standards import ANNEX_OPENING_HOUR, ANNEX_ROLES, INBOUND, STOP_ROLES


def demand_profile(
    visits: DataFrame, time: str = "bucket", by: Sequence[str] = PER_ROUTE
) -> DataFrame:
    """Aggregate ridership and dwell time per ``bucket`` or ``hour``, and assign a ``tier`` by boardings quartile.

    The busiest interval is ``peak``. The rest are ``high`` at or above the upper quartile, ``off_peak``
    at or below the lower quartile, and ``normal`` otherwise.
    """
    group_window = Window.partitionBy(*by)
    boardings = col("boardings")
    quartiles = percentile(boardings, [0.25, 0.75]).over(group_window)
    tier = (
        when(
            col(time) == min_by(time, struct(-boardings, time)).over(group_window),
            "peak",
        )
        .when(boardings >= quartiles[1], "high")
        .when(boardings <= quartiles[0], "off_peak")
        .otherwise("normal")
    )
    return (
        with_bucket(visits)
        .groupBy(*by, time)
        .agg(*passenger_totals(), avg("dwell_sec").alias("avg_dwell_sec"))
        .withColumns({"q1": quartiles[0], "q3": quartiles[1], "tier": tier})
    )


def hourly_demand(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Aggregate ridership, dwell time and distinct runs per hour. ``days`` counts all of the group's service days."""
    hourly_totals = visits.groupBy(*by, "hour").agg(
        *passenger_totals(),
        avg("dwell_sec").alias("avg_dwell_sec"),
        count_distinct("run_id").alias("active_runs"),
        collect_distinct_dates().alias("dates"),
    )
    return with_service_days(hourly_totals, by)


def weekday_profile(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Compute boardings per day of the week and half hour, averaged over all of that weekday's service dates."""
    event_date = col("event_date")
    bucket_totals = (
        with_bucket(visits)
        .groupBy(
            *by,
            weekday(event_date).alias("weekday_num"),
            "bucket",
            weekday_name(event_date).alias("weekday"),
        )
        .agg(
            total("boardings").alias("boardings"),
            collect_distinct_dates().alias("dates"),
        )
    )
    return with_service_days(bucket_totals, [*by, "weekday_num"]).withColumn(
        "avg_boardings", col("boardings") / col("days")
    )


def peak_summary(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Return the hour, half hour and stop with the most boardings, and the mean of the hourly average dwell times."""
    grains = {"hour": "hour", "bucket": "bucket", "stop": "stop_id"}
    totals = (
        with_bucket(visits)
        .groupingSets([[*by, key] for key in grains.values()], *by, *grains.values())
        .agg(total("boardings").alias("boardings"), avg("dwell_sec").alias("dwell_sec"))
    )
    peak_aggs = []
    for grain, key in grains.items():
        boardings = when(col(key).isNotNull(), col("boardings"))
        peak_aggs += [
            argmax(key, boardings).alias(f"peak_{grain}"),
            F.max(boardings).alias(f"{grain}_boardings"),
        ]
    hourly_dwell = when(col("hour").isNotNull(), col("dwell_sec"))
    return totals.groupBy(*by).agg(
        *peak_aggs, avg(hourly_dwell).alias("mean_hourly_dwell_sec")
    )


def direction_stop_totals(
    visits: DataFrame, by: Sequence[str] = PER_ROUTE
) -> DataFrame:
    """Sum boardings per stop, with the stop's share of its direction and the direction's share of the group total."""
    group_window = Window.partitionBy(*by)
    stop_totals = (
        visits.dropna(subset="direction")
        .groupBy(*by, "stop_id", "direction")
        .agg(total("boardings").alias("boardings"))
        .withColumn("overall", F.sum("boardings").over(group_window))
    )
    direction_total = F.sum("boardings").over(Window.partitionBy(*by, "direction"))
    return stop_totals.withColumns(
        {
            "stop_share": try_divide("boardings", direction_total),
            "direction_share": try_divide(direction_total, "overall"),
        }
    ).drop("overall")


def boardings_per_bus(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Compute mean boardings per run for each stop and hour, over observed runs only."""
    stop_hour_key = (*by, "stop_id", "hour", "direction")
    return (
        visits.dropna(subset="direction")
        .groupBy(*stop_hour_key, "event_date", "run_id")
        .agg(total("boardings").alias("boardings"))
        .groupBy(*stop_hour_key)
        .agg(count("*").alias("observations"), avg("boardings").alias("avg_boardings"))
    )


def dwell_by_hour(
    visits: DataFrame, direction: str = INBOUND, by: Sequence[str] = PER_ROUTE
) -> DataFrame:
    """Compute the median dwell time per hour for stops in the given direction."""
    return (
        visits.filter(col("direction") == direction)
        .groupBy(*by, "hour")
        .agg(
            count("*").alias("visits"), *percentiles("dwell_sec", median_dwell_sec=0.5)
        )
    )


def stop_hour_matrix(
    visits: DataFrame, profiles: DataFrame, by: Sequence[str] = PER_ROUTE
) -> DataFrame:
    """Pivot boardings for a heat map: rows for the six stops, numbered in route order, and columns ``h00`` to ``h23``.

    Cells are null where there are no visits, and for annex stops before their opening hour.
    """
    is_closed = has_role(*ANNEX_ROLES) & (col("hour") < ANNEX_OPENING_HOUR)
    hourly_boardings = (
        visits.groupBy(*by, "stop_role", "hour")
        .agg(when(~is_closed, total("boardings")).alias("boardings"))
        .groupBy(*by, "stop_role")
        .agg(
            map_from_entries(collect_list(struct("hour", "boardings"))).alias("by_hour")
        )
    )
    roles = string_array_literal(STOP_ROLES)
    stop_order = array_position(roles, col("stop_role")).cast("int")
    return (
        fill_grid(hourly_boardings, by, "stop_role", roles)
        .join(profiles.select("route", array(*STOP_ROLES).alias("stop_ids")), "route")
        .select(
            *by,
            "stop_role",
            stop_order.alias("stop_order"),
            element_at("stop_ids", stop_order).alias("stop_id"),
            *(
                expr(f"try_element_at(by_hour, {hour}) AS h{hour:02d}")
                for hour in range(24)
            ),
        )
    )


def bucket_stop_matrix(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Sum boardings per half hour, with a column for each stop role and one for all other stops."""
    stop_filters = {
        **{role: has_role(role) for role in STOP_ROLES},
        "other_stops": col("stop_role").isNull(),
    }
    stop_aggs = (
        total(when(condition, col("boardings"))).alias(name)
        for name, condition in stop_filters.items()
    )
    return with_bucket(visits).groupBy(*by, "bucket").agg(*stop_aggs)


def total_boardings(visits: DataFrame) -> DataFrame:
    """Sum boardings per route and month."""
    return (
        with_year_month(visits)
        .groupBy(*PER_ROUTE_MONTH)
        .agg(total("boardings").alias("boardings"))
    )


def daily_ridership(visits: DataFrame) -> DataFrame:
    """Sum boardings per route and date."""
    return visits.groupBy("route", "event_date").agg(
        total("boardings").alias("boardings")
    )


def ridership_summary(daily_totals: DataFrame) -> DataFrame:
    """Roll up ``daily_ridership`` to total boardings, service days and the daily mean per route and month."""
    return (
        with_year_month(daily_totals)
        .groupBy(*PER_ROUTE_MONTH)
        .agg(
            F.sum("boardings").alias("month_boardings"),
            count("*").alias("month_service_days"),
            avg("boardings").alias("month_daily_mean"),
        )
    )


def service_day_ridership(daily_totals: DataFrame, holidays: DataFrame) -> DataFrame:
    """Roll up ``daily_ridership`` to service-day statistics and weekend and holiday totals per route and month."""

    def boardings_on(day_kind: str) -> Column:
        return when(col("day_kind") == day_kind, col("boardings"))

    return (
        with_year_month(with_day_kind(daily_totals, holidays))
        .groupBy(*PER_ROUTE_MONTH)
        .agg(
            total(boardings_on("service")).alias("service_boardings"),
            count(boardings_on("service")).alias("service_days"),
            avg(boardings_on("service")).alias("daily_mean"),
            *(
                total(boardings_on(day_kind)).alias(f"{day_kind}_boardings")
                for day_kind in ("weekend", "holiday")
            ),
            total("boardings").alias("total_boardings"),
        )
    )


def ridership_trends(daily_totals: DataFrame) -> DataFrame:
    """Join each ``daily_ridership`` row to its monthly summary."""
    return (
        with_year_month(daily_totals)
        .join(ridership_summary(daily_totals), list(PER_ROUTE_MONTH))
        .drop("year_month")
    )
