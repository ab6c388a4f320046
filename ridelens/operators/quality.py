"""Data quality checks for the visit table and the underlying passenger counters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    median,
    nullifzero,
    try_divide,
    zeroifnull,
)

from ridelens.functions.aggregates import passenger_totals
from ridelens.operators import spread
from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.operators.network import Network
from ridelens.operators.shaping import PER_ROUTE, PER_ROUTE_MONTH, top_ranked
from ridelens.operators.visits import net_flow, sessionize_pings, with_year_month
from ridelens.schemas import VISIT_KEY
from ridelens.scratch import materialize

_COUNT_COLUMNS = ("boardings", "alightings")


def coverage_profile(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Compute row counts, date coverage and the null count of each nullable visit column."""
    return visits.groupBy(*by).agg(
        count("*").alias("visits"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        count_distinct("event_date").alias("dates"),
        *(
            count_if(isnull(name)).alias(f"null_{name}")
            for name in (*_COUNT_COLUMNS, "max_load", "dest")
        ),
    )


def describe_measures(visits: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Compute summary statistics for each visit measure, keeping extreme values to expose faulty sensors."""
    return spread.aggregate_per_measure(
        visits, (*_COUNT_COLUMNS, "max_load", "dwell_sec"), by, spread.description
    )


def stop_frequencies(visits: DataFrame) -> DataFrame:
    """Count visits per route and stop. A low count indicates a skipped stop or incorrect coordinates."""
    return visits.groupBy("route", "stop_id").agg(count("*").alias("visits"))


def flow_balance(visits: DataFrame, by: Sequence[str] = PER_ROUTE_MONTH) -> DataFrame:
    """Compare total boardings and alightings. They should be equal, so a difference indicates counter drift."""
    return _with_difference(
        with_year_month(visits).groupBy(*by).agg(*passenger_totals())
    )


def sample_overview(visits: DataFrame) -> DataFrame:
    """Summarize a study's sample per route: visit count, date range, and boardings versus alightings."""
    overview = visits.groupBy("route").agg(
        count("*").alias("visits"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
        *passenger_totals(),
    )
    return _with_difference(overview)


def visit_overcounts(sessions: DataFrame) -> DataFrame:
    """Compute each visit's ping count and overcounts (the sum of its readings minus the largest reading)."""
    return sessions.groupBy(*VISIT_KEY).agg(
        count("*").alias("pings"),
        *(
            zeroifnull(F.sum(count_col) - F.max(count_col)).alias(f"extra_{count_col}")
            for count_col in _COUNT_COLUMNS
        ),
    )


def consolidation_audit(overcounts: DataFrame) -> DataFrame:
    """Report, per route, how many visits would be overcounted by summing their pings, and the median overcount."""
    return overcounts.groupBy("route").agg(
        count("*").alias("visits"),
        count_if(col("pings") > 1).alias("multi_ping_visits"),
        *(
            count(_nonzero_overcount(count_col)).alias(f"{count_col}_differ")
            for count_col in _COUNT_COLUMNS
        ),
        *(
            median(_nonzero_overcount(count_col)).alias(f"median_extra_{count_col}")
            for count_col in _COUNT_COLUMNS
        ),
    )


def worst_consolidations(
    overcounts: DataFrame, pings: DataFrame, network: Network, top_n: int = 3
) -> DataFrame:
    """Return all pings for each route's ``top_n`` visits by overcount. Only their bus-days are reshuffled."""
    candidates = overcounts.filter(col("pings") > 1).select(
        *VISIT_KEY, (col("extra_boardings") + col("extra_alightings")).alias("excess")
    )
    top_visits = broadcast_if_small(
        materialize(
            top_ranked(candidates, PER_ROUTE, [desc("excess"), *VISIT_KEY], top_n)
        )
    )
    bus_day_pings = pings.join(top_visits, ["bus_id", "event_date"], "left_semi")
    return (
        sessionize_pings(bus_day_pings, network)
        .join(top_visits, list(VISIT_KEY))
        .select(
            "route",
            "rank",
            *VISIT_KEY[1:],
            "stop_id",
            "excess",
            "event_time",
            *_COUNT_COLUMNS,
        )
    )


def _nonzero_overcount(count_col: str) -> Column:
    return nullifzero(f"extra_{count_col}")


def _with_difference(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "difference": net_flow(),
            "difference_pct": try_divide(net_flow() * 100, "boardings"),
        }
    )
