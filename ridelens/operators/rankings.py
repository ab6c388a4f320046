"""Rank each route's runs by boardings and visits by load. Tie-breakers make every ranking deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from ridelens.functions.aggregates import total
from ridelens.functions.clock import TimeWindow
from ridelens.operators.network import has_role
from ridelens.operators.shaping import PER_ROUTE, top_ranked
from ridelens.standards import INBOUND_ROLES, MORNING_RUNS

_BUS_RUN = ("event_date", "bus_id", "run_id")


def top_runs(
    visits: DataFrame, window: TimeWindow = MORNING_RUNS, top_n: int = 10
) -> DataFrame:
    """Return each route's ``top_n`` bus runs by boardings at inbound stops within the window on a single day."""
    return _ranked_runs(visits, window, top_n).select(
        "route", "rank", *_BUS_RUN, "boardings"
    )


def top_run_breakdown(
    visits: DataFrame, window: TimeWindow = MORNING_RUNS
) -> DataFrame:
    """Return boardings per stop for each route's highest-ranked run in ``top_runs``."""
    return (
        _ranked_runs(visits, window, 1)
        .select(
            "route", *_BUS_RUN, col("boardings").alias("run_boardings"), inline("stops")
        )
        .select("route", "stop_id", *_BUS_RUN, "boardings", "run_boardings")
    )


def top_loads(
    visits: DataFrame,
    top_n: int = 25,
    morning_load_range: tuple[int, int] = (51, 75),
    morning_hour_range: tuple[int, int] = (8, 10),
) -> DataFrame:
    """Return two rankings of each route's ``top_n`` visits by passenger load.

    ``all`` considers every visit. ``morning`` filters on inclusive load and hour ranges, which excludes
    the implausible readings at the top of ``all``.
    """
    is_morning = col("max_load").between(*morning_load_range) & col("hour").between(
        *morning_hour_range
    )
    list_names = when(is_morning, lit(["all", "morning"])).otherwise(lit(["all"]))
    candidates = visits.dropna(subset="max_load").withColumn(
        "list_name", explode(list_names)
    )
    order_cols = [desc("max_load"), desc("event_date"), "bus_id", "visit_seq", "run_id"]
    return top_ranked(candidates, ["route", "list_name"], order_cols, top_n).select(
        "route",
        "list_name",
        "rank",
        "event_date",
        "bus_id",
        "visit_seq",
        "run_id",
        "stop_id",
        "arrival",
        "max_load",
    )


def _ranked_runs(visits: DataFrame, window: TimeWindow, top_n: int) -> DataFrame:
    """Return each route's ``top_n`` runs, with a ``stops`` array of boardings per stop (at most four entries)."""
    runs = (
        visits.filter(has_role(*INBOUND_ROLES) & window.holds(col("arrival")))
        .groupBy("route", *_BUS_RUN, "stop_id")
        .agg(total("boardings").alias("boardings"))
        .groupBy("route", *_BUS_RUN)
        .agg(
            F.sum("boardings").alias("boardings"),
            collect_list(struct("stop_id", "boardings")).alias("stops"),
        )
    )
    return top_ranked(runs, PER_ROUTE, [desc("boardings"), *_BUS_RUN], top_n)
