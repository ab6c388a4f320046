"""Stop visits: the fact table for all reports and studies, with one row each time a bus serves a stop."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, weekday, when

from ridelens.functions import clock
from ridelens.operators.broadcasts import broadcast_lookup
from ridelens.operators.hot_days import (
    max_pings,
    oversized_days,
    with_computed_day_bounds,
    with_daily_row_bound,
    ensure_bus_day_bounds,
)
from ridelens.operators.matching import pings_at_stops
from ridelens.operators.network import Network, with_stop_names, with_stop_roles
from ridelens.operators.shaping import union_all
from ridelens.operators.stays import PING_ORDER, number_stays
from ridelens.schemas import BUS_DAY_KEY, VISIT_KEY
from ridelens.scratch import materialize
from ridelens.standards import STOP_RADIUS, VISIT_GAP_SEC

# The columns of a matched ping that are required to build visits.
VISIT_INPUTS = (
    *BUS_DAY_KEY,
    *PING_ORDER,
    "run_id",
    "stop_id",
    "boardings",
    "alightings",
    "passenger_load",
    "dest_sign_route_text",
    "departure_time",
    "enter_stop_window_time",
    "exit_stop_window_time",
)


def sessionize_pings(
    pings: DataFrame,
    network: Network,
    radius: float = STOP_RADIUS,
    gap_sec: int = VISIT_GAP_SEC,
) -> DataFrame:
    """Return the pings at stops, each with its session number ``visit_seq``.

    Pings between stops are dropped first, so a bus that leaves a stop and returns within the gap,
    without visiting another stop, remains in the same session.
    """
    pings = ensure_bus_day_bounds(pings)
    return union_all(
        number_stays(
            pings_at_stops(pings, network, radius), oversized_days(pings), gap_sec
        )
    )


def consolidate_visits(
    stop_pings: DataFrame,
    oversized_keys: DataFrame | None,
    gap_sec: int = VISIT_GAP_SEC,
) -> DataFrame:
    """Aggregate ``pings_at_stops`` to one row per session and run, given the buses' ``oversized_days``.

    Door counters are cumulative during a visit, so its count is the maximum reading rather than the
    sum. Times of day compare as plain numbers: a visit spanning midnight shows a dwell time of almost a day.
    """
    sign_col = "dest_sign_route_text"
    agg_exprs = (
        "max(boardings) AS boardings",
        "max(alightings) AS alightings",
        "max(passenger_load) AS max_load",
        f"max_by({sign_col}, if({sign_col} IS NULL, NULL, struct({', '.join(PING_ORDER)}))) AS dest",
        "min(least(event_time, enter_stop_window_time)) AS arrival",
        "max(greatest(event_time, departure_time, exit_stop_window_time)) AS departure",
    )
    session_dfs = number_stays(
        stop_pings.selectExpr(*VISIT_INPUTS),
        oversized_keys,
        gap_sec,
        keep_repeats=False,
    )
    visits = union_all(
        df.groupBy(*VISIT_KEY, "stop_id").agg(*map(expr, agg_exprs))
        for df in session_dfs
    ).selectExpr(
        "*",
        "departure - arrival AS dwell_sec",
        f"int(arrival div {clock.HOUR}) AS hour",
        f"int(arrival % {clock.HOUR} div {clock.MINUTE}) AS minute",
    )
    return with_daily_row_bound(
        visits, max_pings(visits) if oversized_keys is None else None
    )


def stop_visits(
    pings: DataFrame,
    network: Network,
    radius: float = STOP_RADIUS,
    gap_sec: int = VISIT_GAP_SEC,
) -> DataFrame:
    """Build the visit table. Sessionization and aggregation share a single shuffle on route, bus and date."""
    pings = ensure_bus_day_bounds(pings)
    return consolidate_visits(
        pings_at_stops(pings, network, radius), oversized_days(pings), gap_sec
    )


def labelled_visits(pings: DataFrame, network: Network) -> DataFrame:
    """Build visits with their stop's role and direction, the ``visits`` input of the analysis operators."""
    return with_stop_roles(stop_visits(pings, network), network.profiles)


def materialize_labelled_visits(pings: DataFrame, network: Network) -> DataFrame:
    """Materialize ``labelled_visits`` as a scratch table, for jobs that read them more than once."""
    return materialize_visits(labelled_visits(pings, network))


def materialize_visits(visits: DataFrame) -> DataFrame:
    """Materialize visits as a scratch table, computing daily row bounds per bus, run and stop once for all consumers.

    The headsign is dropped: no analysis uses it, and without it Spark uses hash aggregation instead of sort aggregation.
    """
    return with_computed_day_bounds(
        materialize(visits.drop("dest")), ["bus_id", "run_id", "stop_id"]
    )


def enrich_visits(visits: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the stop name, calendar and time-of-day labels and net flow that ad-hoc analysis needs."""
    event_date = col("event_date")
    arrival = col("arrival")
    return with_stop_names(visits, inventory).withColumns(
        {
            "arrival_ts": clock.timestamp_at(event_date, arrival),
            "weekday": clock.weekday_name(event_date),
            "weekday_num": weekday(event_date),
            "bucket": clock.bucket_of(arrival),
            "time_bin": clock.time_slot(arrival, clock.HALF_HOUR) / 2,
            "daypart": clock.time_slot(arrival, clock.DAYPART),
            "net": net_flow(),
        }
    )


def net_flow() -> Column:
    """Return boardings minus alightings, or null if either is null."""
    return col("boardings") - col("alightings")


def with_bucket(visits: DataFrame) -> DataFrame:
    """Add ``bucket``, the half-hour interval of the arrival."""
    return visits.withColumn("bucket", clock.bucket_of(col("arrival")))


def with_year_month(df: DataFrame) -> DataFrame:
    """Add ``year_month``, such as ``2026-03``."""
    return df.withColumn("year_month", clock.year_month(col("event_date")))


def between_dates(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter to rows between ``start_date`` and ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"a period cannot end on {end_date}, before it starts on {start_date}"
        )
    return df.filter(col("event_date").between(start_date, end_date))


def weekdays_only(df: DataFrame) -> DataFrame:
    """Keep rows from Monday to Friday. On visits, Spark pushes this predicate down to the ping scan."""
    return df.filter(clock.is_weekday(col("event_date")))


def with_day_kind(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``day_kind``: ``weekend``, ``holiday`` or ``service``, in that order of precedence."""
    holiday_dates = broadcast_lookup(
        holidays.select("holiday_date").distinct(), made_from=[holidays]
    )
    day_kind = when(~clock.is_weekday(col("event_date")), "weekend").when(
        isnotnull("holiday_date"), "holiday"
    )
    joined = df.join(holiday_dates, col("event_date") == col("holiday_date"), "left")
    return joined.withColumn("day_kind", day_kind.otherwise("service")).drop(
        "holiday_date"
    )


def service_days_only(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Keep rows from Monday to Friday, excluding holidays."""
    holiday_dates = holidays.select(col("holiday_date").alias("event_date"))
    return weekdays_only(df).join(
        broadcast_lookup(holiday_dates), "event_date", "left_anti"
    )
