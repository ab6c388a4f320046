"""Overcrowding studies for the hub and parking lots. Each publishes its tables and returns them keyed by name."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ridelens import standards
from ridelens.functions.clock import TimeWindow, bucket_of
from ridelens.locations import AnyPath
from ridelens.operators import flow, outliers, rankings
from ridelens.operators.network import Network
from ridelens.operators.visits import net_flow, materialize_labelled_visits
from ridelens.schemas import VISIT_KEY
from ridelens.scratch import scratch_scope
from ridelens.sources.results import Results, publish


@scratch_scope()
def afternoon_crowding_study(
    pings: DataFrame,
    network: Network,
    output: AnyPath,
    window: TimeWindow = standards.AFTERNOON_PEAK,
    limits: Mapping[str, int] = standards.AFTERNOON_BOARDING_LIMITS,
) -> Results:
    """Publish hub boarding surges that exceed fixed limits, and their rate per service day."""
    flagged = outliers.flag_above_limits(
        materialize_labelled_visits(pings, network), "boardings", window, limits
    )
    tables = {
        "surges": _select_outlier_details(flagged, "boardings", "alightings"),
        "rates": outliers.outlier_rates(flagged),
    }
    return publish(tables, output)


@scratch_scope()
def afternoon_fence_study(
    pings: DataFrame,
    network: Network,
    output: AnyPath,
    window: TimeWindow = standards.AFTERNOON_PEAK,
) -> Results:
    """Publish hub boarding surges that exceed each stop's upper IQR fence.

    ``surges`` uses fences computed within the time window. ``outlier_rates`` uses fences computed over the whole day.
    """
    visits = materialize_labelled_visits(pings, network)
    window_fences = outliers.iqr_fences(
        visits.filter(window.holds(col("arrival"))), "boardings"
    )
    window_flagged = outliers.flag_above_fences(
        visits, "boardings", window, window_fences
    )
    all_day_flagged = outliers.flag_above_fences(
        visits, "boardings", window, outliers.iqr_fences(visits, "boardings")
    )
    tables = {
        "surges": _select_outlier_details(
            window_flagged, "boardings", "q1", "q3", "fence"
        ),
        "fences": window_fences,
        "outlier_rates": outliers.outlier_rates(all_day_flagged),
    }
    return publish(tables, output)


@scratch_scope()
def morning_crowding_study(
    pings: DataFrame,
    network: Network,
    output: AnyPath,
    window: TimeWindow = standards.MORNING_PEAK,
    limits: Mapping[str, int] = standards.MORNING_ALIGHTING_LIMITS,
) -> Results:
    """Publish hub alighting surges that exceed fixed limits, and boardings by parking lot and time."""
    visits = materialize_labelled_visits(pings, network)
    flagged = outliers.flag_above_limits(visits, "alightings", window, limits)
    detail_cols = (
        bucket_of(col("arrival")).alias("bucket"),
        "alightings",
        net_flow().alias("net"),
    )
    return publish(
        {
            "surges": _select_outlier_details(flagged, *detail_cols),
            "lot_boardings": flow.lot_boardings(visits),
        },
        output,
    )


@scratch_scope()
def annex_load_study(
    pings: DataFrame,
    network: Network,
    output: AnyPath,
    window: TimeWindow = standards.ANNEX_MORNING,
) -> Results:
    """Publish morning departure loads at the last parking stop, and rankings of the busiest runs and highest loads."""
    visits = materialize_labelled_visits(pings, network)
    tables = {
        "annex_loads": flow.annex_loads(visits, window),
        "top_runs": rankings.top_runs(visits),
        "top_run_breakdown": rankings.top_run_breakdown(visits),
        "top_loads": rankings.top_loads(visits),
    }
    return publish(tables, output)


def _select_outlier_details(
    flagged: DataFrame, *detail_cols: Column | str
) -> DataFrame:
    return outliers.outliers_in_context(flagged).select(
        *VISIT_KEY,
        "stop_role",
        "arrival",
        *detail_cols,
        "is_outlier",
        "follows_outlier"
    )
