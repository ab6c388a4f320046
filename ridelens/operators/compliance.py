"""Daily headway compliance, in two stages so a day can be recomputed without reading other days' visits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, trunc, when

from ridelens.functions.bands import assign_band
from ridelens.functions.clock import HOUR, is_duration_in_range
from ridelens.operators.headway import ARRIVAL_ORDER, meets_target
from ridelens.operators.network import has_role
from ridelens.operators.sequences import with_close_neighbours
from ridelens.standards import HEADWAY_BANDS, HEADWAY_REPORT_ROLES, REPORT_HEADWAYS

_ROUTE_DAY = ("route", "event_date")


def daily_stop_summaries(visits: DataFrame) -> DataFrame:
    """Aggregate same-day headway counts and first and last arrivals per stop, date and band (null between bands)."""
    visits_with_previous = with_close_neighbours(
        visits.filter(has_role(*HEADWAY_REPORT_ROLES)),
        ("stop_id", *_ROUTE_DAY),
        ARRIVAL_ORDER,
        reach=REPORT_HEADWAYS.stop,
        piece_length=3 * HOUR,
        previous=["arrival"],
    )
    gap = col("arrival") - col("previous.arrival")
    return (
        visits_with_previous.withColumn(
            "headway_sec", when(is_duration_in_range(gap, REPORT_HEADWAYS), gap)
        )
        .groupBy(*_ROUTE_DAY, "stop_id", _band())
        .agg(
            *_headway_counts(),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival")
        )
    )


def daily_compliance(summaries: DataFrame) -> DataFrame:
    """Count total and compliant headways per route, date and band, from full months of ``daily_stop_summaries``.

    As in the monthly report, each day's first arrival is compared by time of day with the stop's last
    arrival on its previous service day in the same month.
    """
    stop_month_window = Window.partitionBy(
        "route", "stop_id", trunc("event_date", "month")
    ).orderBy("event_date")
    overnight_counts = (
        summaries.groupBy(*_ROUTE_DAY, "stop_id")
        .agg(
            F.min("first_arrival").alias("arrival"),
            F.max("last_arrival").alias("last_arrival"),
        )
        .withColumn(
            "headway_sec", col("arrival") - lag("last_arrival").over(stop_month_window)
        )
        .filter(is_duration_in_range(col("headway_sec"), REPORT_HEADWAYS))
        .groupBy(*_ROUTE_DAY, _band())
        .agg(*_headway_counts())
    )
    headways = F.sum("headways")
    headways_met = F.sum("headways_met")
    return (
        summaries.select(*overnight_counts.columns)
        .unionByName(overnight_counts)
        .filter(col("band").isNotNull() & (col("headways") > 0))
        .groupBy(*_ROUTE_DAY, "band")
        .agg(
            headways.alias("headways"),
            headways_met.alias("headways_met"),
            (headways_met / headways).alias("met"),
        )
    )


def _band() -> Column:
    return assign_band("arrival", HEADWAY_BANDS).alias("band")


def _headway_counts() -> list[Column]:
    return [
        count("headway_sec").alias("headways"),
        count_if(meets_target(HEADWAY_BANDS)).alias("headways_met"),
    ]
