"""Travel times between the terminal and the hub, computed from visits with merged hub stops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint, struct, try_divide, when

from ridelens.functions.bands import Band, assign_band, band_order
from ridelens.functions.clock import MINUTE, hour_of_day, is_duration_in_range
from ridelens.operators.network import has_role
from ridelens.operators.sequences import with_neighbouring_visits
from ridelens.operators.shaping import PER_ROUTE_MONTH
from ridelens.operators.visits import with_year_month
from ridelens.schemas import BUS_DAY_KEY, VISIT_KEY
from ridelens.standards import LEG_RUN_TIMES, TRAVEL_TIME_BANDS


def leg_run_times(
    merged_visits: DataFrame,
    bands: Sequence[Band] = TRAVEL_TIME_BANDS,
    valid_range: range = LEG_RUN_TIMES,
) -> DataFrame:
    """Return one row per leg to the hub (``inbound``) or back (``outbound``), keyed by its destination visit.

    Each bus-day is ordered by run first, and a leg may start on one run and end on the next.
    """
    endpoints = with_neighbouring_visits(
        merged_visits.filter(col("is_hub") | has_role("terminal")),
        BUS_DAY_KEY,
        ("run_id", "arrival", "visit_seq"),
        piece=struct("run_id", hour_of_day(col("arrival"))),
        previous=["is_hub", "departure"],
    )
    run_sec = col("arrival") - col("previous.departure")
    return endpoints.filter(
        (col("is_hub") != col("previous.is_hub"))
        & is_duration_in_range(run_sec, valid_range)
    ).select(
        *VISIT_KEY,
        when(col("is_hub"), "inbound").otherwise("outbound").alias("leg"),
        "arrival",
        run_sec.alias("run_sec"),
        assign_band("arrival", bands).alias("band"),
    )


def travel_time_report(
    legs: DataFrame,
    by: Sequence[str] = PER_ROUTE_MONTH,
    bands: Sequence[Band] = TRAVEL_TIME_BANDS,
) -> DataFrame:
    """Report completed loops and mean minutes per leg, for each band in which a bus returned to the terminal."""
    return (
        with_year_month(legs.dropna(subset="band"))
        .groupBy(*by, "band")
        .agg(
            band_order(bands),
            count_if(col("leg") == "outbound").alias("loops"),
            _mean_minutes("inbound").alias("inbound_min"),
            _mean_minutes("outbound").alias("outbound_min"),
        )
        .filter(col("loops") > 0)
    )


def _mean_minutes(leg: str) -> Column:
    """Return the leg's mean minutes, rounded half-even to one decimal. Dividing integers only once keeps ties exact."""
    seconds = when(col("leg") == leg, col("run_sec"))
    return rint(try_divide(F.sum(seconds) * 10, count(seconds) * MINUTE)) / 10
