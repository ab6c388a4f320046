"""Reconcile record counts across pipeline stages: from uploads to the store, and from the store to visits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_if,
    expr,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from ridelens.functions.aggregates import total
from ridelens.operators.copies import find_new_pings
from ridelens.operators.matching import assign_routes, match_stops
from ridelens.operators.network import Network
from ridelens.operators.visits import with_year_month

_RUN_DAY = ["event_date", "run_id"]
_POSITION_KEY = [*_RUN_DAY, "latitude", "longitude"]
_HAS_POSITION = (
    "(abs(latitude) < double('inf') AND abs(longitude) < double('inf')) IS TRUE"
)


def run_day_ping_counts(pings: DataFrame) -> DataFrame:
    """Count ``pings`` per date and run, along with the mutually exclusive ``no_bus`` and ``no_position`` subsets."""
    return pings.groupBy(_RUN_DAY).agg(
        count("*").alias("pings"),
        expr("count_if(bus_id IS NULL) AS no_bus"),
        expr(f"count_if(bus_id IS NOT NULL AND NOT {_HAS_POSITION}) AS no_position"),
    )


def unrouted_runs(run_counts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the runs from ``run_day_ping_counts`` that match no route, with their ``dates`` and total ``pings``."""
    unrouted = run_counts.dropna(subset="run_id").join(
        assign_routes(run_counts, profiles), "run_id", "left_anti"
    )
    dates = sort_array(collect_list("event_date")).alias("dates")
    return unrouted.groupBy("run_id").agg(dates, F.sum("pings").alias("pings"))


def ping_usage_counts(
    pings: DataFrame, run_counts: DataFrame, network: Network
) -> DataFrame:
    """Count the pings ``used`` in a visit per date, and break down the rest by their first exclusion reason.

    ``run_counts`` is ``run_day_ping_counts(pings)``. Each ping counts once, even if its run matches several routes.
    """
    routed_runs = (
        assign_routes(run_counts, network.profiles)
        .select("run_id", lit(True).alias("is_routed"))
        .distinct()
    )
    is_routed = col("is_routed").isNotNull()
    has_run = col("run_id").isNotNull()
    daily_counts = (
        run_counts.join(routed_runs, "run_id", "left")
        .groupBy("event_date")
        .agg(
            F.sum("pings").alias("pings"),
            total(when(~has_run, col("pings"))).alias("no_run"),
            total(when(has_run & ~is_routed, col("pings"))).alias("no_route"),
            *(
                total(when(is_routed, col(reason))).alias(reason)
                for reason in ("no_bus", "no_position")
            ),
            count_if(has_run & ~is_routed).alias("unrouted_runs"),
        )
    )
    return (
        daily_counts.join(_count_pings_at_stops(pings, network), "event_date", "left")
        .fillna(0)
        .selectExpr(
            *daily_counts.columns[:-1],
            "pings - no_run - no_route - no_bus - no_position - dummy_only - used AS off_stop",
            "dummy_only",
            "used",
            "unrouted_runs",
        )
    )


def missing_records(uploaded: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the uploaded pings that are ``missing`` from the store, per ``file_name`` and ``year_month``."""
    missing_pings = with_year_month(find_new_pings(uploaded, stored))
    return missing_pings.groupBy(
        col("source_file").alias("file_name"), "year_month"
    ).agg(count("*").alias("missing"))


def archive_statuses(
    files: DataFrame,
    unreadable: DataFrame,
    uploaded: DataFrame,
    missing_counts: DataFrame,
) -> DataFrame:
    """Return each file's ``storable`` and ``missing`` ping counts and its ingestion ``status``."""
    storable_counts = uploaded.groupBy(col("source_file").alias("file_name")).agg(
        count("*").alias("storable")
    )
    is_readable = col("problem").isNull()
    status = """CASE WHEN problem IS NOT NULL THEN 'unreadable' WHEN storable = 0 THEN 'no_rows'
                     WHEN missing = 0 THEN 'stored' WHEN missing = storable THEN 'absent' ELSE 'partial' END"""
    return (
        files.select("file_name", "file_date")
        .distinct()
        .join(unreadable.dropDuplicates(["file_name"]), "file_name", "left")
        .join(storable_counts, "file_name", "left")
        .join(
            missing_counts.groupBy("file_name").agg(F.sum("missing").alias("missing")),
            "file_name",
            "left",
        )
        .withColumns(
            {
                column: when(is_readable, zeroifnull(column))
                for column in ("storable", "missing")
            }
        )
        .select(
            "file_name",
            "file_date",
            "storable",
            "missing",
            expr(status).alias("status"),
        )
    )


def _count_pings_at_stops(pings: DataFrame, network: Network) -> DataFrame:
    """Count ``used`` and ``dummy_only`` pings per date.

    Pings are pre-aggregated by position so that matches on multiple routes can be regrouped without double counting.
    """
    position_counts = (
        pings.filter(f"bus_id IS NOT NULL AND {_HAS_POSITION}")
        .groupBy(_POSITION_KEY)
        .agg(count("*").alias("pings"))
    )
    return (
        match_stops(position_counts, network)
        .dropna(subset="stop_id")
        .groupBy(*_POSITION_KEY, "pings")
        .agg(bool_and("is_dummy").alias("only_dummies"))
        .groupBy("event_date")
        .agg(
            expr("sum(if(only_dummies, pings, 0)) AS dummy_only"),
            expr("sum(if(only_dummies, 0, pings)) AS used"),
        )
    )
