"""Headway metrics: the time between consecutive bus arrivals at a stop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    lit,
    percentile_approx,
    sequence,
    unix_date,
    when,
    zeroifnull,
)

from ridelens import standards
from ridelens.functions.aggregates import percentiles
from ridelens.functions.bands import (
    Band,
    band_labels,
    assign_band,
    band_order,
    get_headway_target,
)
from ridelens.functions.clock import HOUR, MINUTE, is_duration_in_range
from ridelens.operators.network import has_role
from ridelens.operators.sequences import with_neighbouring_visits
from ridelens.operators.shaping import PER_ROUTE, PER_ROUTE_MONTH, fill_grid
from ridelens.operators.visits import with_year_month

# Sort order for bus arrivals at a stop within a date.
ARRIVAL_ORDER = ("arrival", "bus_id", "visit_seq", "run_id")

REPORT_PERCENTILES = {"p50": 0.5, "p75": 0.75, "p90": 0.9}


def with_headways(
    visits: DataFrame,
    partition_cols: Sequence[str],
    roles: Sequence[str],
    valid_range: range,
) -> DataFrame:
    """Add ``headway_sec``, the time since the previous arrival of any bus, per stop and ``partition_cols``.

    All visits are kept; the headway is null if it is outside ``valid_range`` or the stop has none of the
    ``roles``. Only times of day are subtracted, even across dates, so a gap spanning midnight is negative
    and therefore out of range.
    """
    epoch_hour = unix_date("event_date") * 24 + col("hour")
    order_cols = ("event_date", *ARRIVAL_ORDER)
    sequenced_visits = with_neighbouring_visits(
        visits,
        ("stop_id", *partition_cols),
        order_cols,
        epoch_hour,
        previous=["arrival"],
    )
    headway_sec = col("arrival") - col("previous.arrival")
    is_valid = has_role(*roles) & is_duration_in_range(headway_sec, valid_range)
    return sequenced_visits.withColumn("headway_sec", when(is_valid, headway_sec)).drop(
        "previous"
    )


def headways(
    visits: DataFrame,
    roles: Sequence[str] = standards.HEADWAY_REPORT_ROLES,
    valid_range: range = standards.REPORT_HEADWAYS,
) -> DataFrame:
    """Return one row per visit with a valid headway, computed within each month to match the report.

    The hour after midnight is assigned to the previous day, as hour 24 of that ``service_date``.
    """
    is_after_midnight = col("hour") == 0
    return (
        with_headways(
            with_year_month(visits.filter(has_role(*roles))),
            PER_ROUTE_MONTH,
            roles,
            valid_range,
        )
        .dropna(subset="headway_sec")
        .withColumns(
            {
                "headway_min": col("headway_sec") / MINUTE,
                "service_date": date_sub("event_date", is_after_midnight.cast("int")),
                "service_hour": when(is_after_midnight, 24).otherwise(col("hour")),
            }
        )
    )


def meets_target(bands: Sequence[Band]) -> Column:
    """Return whether the headway is at most the target for its arrival time, or null if either is missing."""
    return col("headway_sec") <= get_headway_target("arrival", bands) * MINUTE


def headway_report(
    visits: DataFrame, bands: Sequence[Band] = standards.HEADWAY_BANDS
) -> DataFrame:
    """Compute headway percentiles and the fraction that ``met`` the target, per route, month and band.

    Every route and month with a visit gets a row for each band, including empty bands.
    """
    headways_df = with_headways(
        with_year_month(visits),
        PER_ROUTE_MONTH,
        standards.HEADWAY_REPORT_ROLES,
        standards.REPORT_HEADWAYS,
    )
    summary = headways_df.groupBy(
        *PER_ROUTE_MONTH, assign_band("arrival", bands).alias("band")
    ).agg(
        count("headway_sec").alias("headways"),
        avg(meets_target(bands).cast("int")).alias("met"),
        *percentiles("headway_sec", unit=MINUTE, **REPORT_PERCENTILES),
    )
    return fill_grid(summary, PER_ROUTE_MONTH, "band", band_labels(bands)).select(
        *PER_ROUTE_MONTH,
        "band",
        band_order(bands),
        zeroifnull("headways").alias("headways"),
        "met",
        *REPORT_PERCENTILES,
    )


def headway_hourly_stats(headways_df: DataFrame) -> DataFrame:
    """Summarize the output of ``headways`` by route, stop role and service hour, with an ``all`` roles subtotal."""
    return (
        headways_df.withColumn("stop_role", explode(array("stop_role", lit("all"))))
        .groupBy("route", "stop_role", "service_hour")
        .agg(
            count("*").alias("headways"),
            (avg("headway_sec") / MINUTE).alias("mean_min"),
            (F.min("headway_sec") / MINUTE).alias("min_min"),
            (F.max("headway_sec") / MINUTE).alias("max_min"),
            *percentiles("headway_sec", unit=MINUTE, **REPORT_PERCENTILES),
        )
    )


def approx_headway_percentiles(
    headways_df: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles from the output of ``headways`` per route, stop and service hour, within ``rank_error``."""
    estimates = percentile_approx(
        "headway_min", list(REPORT_PERCENTILES.values()), round(1 / rank_error)
    )
    return headways_df.groupBy("route", "stop_id", "service_hour").agg(
        count("*").alias("headways"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(REPORT_PERCENTILES)
        ),
    )


def headway_vs_target(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Report headways at the loop's six stops, the timetable target and the active run count for all 24 hours."""
    quantiles = {
        "median_headway": 0.5,
        "p75_headway": 0.75,
        "p90_headway": 0.9,
        "max_headway": 1.0,
    }
    summary = (
        with_headways(visits, by, standards.STOP_ROLES, standards.PLANNING_HEADWAYS)
        .groupBy(*by, "hour")
        .agg(
            count("headway_sec").alias("headways"),
            *percentiles("headway_sec", unit=MINUTE, **quantiles),
            count_distinct("run_id").alias("active_runs"),
        )
    )
    return fill_grid(summary, by, "hour", sequence(lit(0), lit(23))).select(
        *by,
        "hour",
        zeroifnull("headways").alias("headways"),
        *quantiles,
        get_headway_target(f"hour * {HOUR}", standards.TIMETABLE_TARGETS).alias(
            "target_min"
        ),
        zeroifnull("active_runs").alias("active_runs"),
    )
