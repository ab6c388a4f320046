"""Merge a bus's consecutive visits to the two hub stops, which represent a single destination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from ridelens.functions.clock import hour_of_day
from ridelens.operators.hot_days import has_oversized_run, materialize_if_count_needed
from ridelens.operators.network import has_role
from ridelens.operators.sequences import (
    with_close_neighbours,
    with_neighbouring_visits,
    with_neighbours_in_slices,
)
from ridelens.schemas import RUN_DAY_KEY, VISIT_KEY
from ridelens.standards import COMBINED_HUB_STOP, HUB_PAIR_GAP_SEC, HUB_ROLES

# Sort order for a run's visits within a date. Two buses may be logged on to the same run.
RUN_ORDER = ("arrival", "bus_id", "visit_seq")

# Columns needed from adjacent rows to determine whether a row is part of a pair.
PAIRING_COLUMNS = ("stop_role", "bus_id", "arrival")

# With time buckets twelve times the maximum gap, about one row in six is replicated to an adjacent bucket.
_GAPS_PER_PIECE = 12


def merge_stop_pairs(
    visits: DataFrame,
    max_gap_sec: int = HUB_PAIR_GAP_SEC,
    combined_stop_id: int = COMBINED_HUB_STOP,
) -> DataFrame:
    """Merge each ``hub_a`` visit with the same bus's ``hub_b`` visit, if that is the next visit in the run.

    A ``fused`` row has the first visit's key and arrival, the second's departure, their summed counts
    and the larger load. All hub rows, paired or not, are flagged ``is_hub`` and get the combined stop ID.

    Run-days are partitioned by time, or by row count if skewed by faulty devices, whose clocks may be frozen.
    """
    neighbour_cols = PAIRING_COLUMNS, (
        *PAIRING_COLUMNS,
        "boardings",
        "alightings",
        "max_load",
        "departure",
    )
    visits = materialize_if_count_needed(visits.drop("dest"), "run_id")
    if has_oversized_run(visits):
        sequenced_visits = with_neighbours_in_slices(
            visits, RUN_DAY_KEY, RUN_ORDER, *neighbour_cols
        )
    else:
        bucket_sec = _GAPS_PER_PIECE * max(max_gap_sec, 1)
        sequenced_visits = with_close_neighbours(
            visits, RUN_DAY_KEY, RUN_ORDER, max_gap_sec, bucket_sec, *neighbour_cols
        )
    return (
        fuse_pairs(sequenced_visits, max_gap_sec)
        .withColumn("is_hub", has_role(*HUB_ROLES).eqNullSafe(True))
        .selectExpr(
            *VISIT_KEY,
            f"if(is_hub, {combined_stop_id}, stop_id) AS stop_id",
            "is_hub",
            "fused",
            "boardings",
            "alightings",
            "if(fused, greatest(max_load, following.max_load), max_load) AS max_load",
            "arrival",
            "if(fused, following.departure, departure) AS departure",
            "if(fused, following.departure, departure) - arrival AS dwell_sec",
            "stop_role",
            "is_suspect_bus",
        )
    )


def fuse_pairs(sequenced_visits: DataFrame, max_gap_sec: int) -> DataFrame:
    """Flag each pair's first row as ``fused``, add the second row's counts to it, and drop the second.

    The two stops in a pair differ, so pairs cannot overlap and each row can be evaluated independently.
    """
    is_pair_start = _is_pair("", "following.", max_gap_sec)
    is_pair_end = _is_pair("previous.", "", max_gap_sec)
    merged_counts = {
        name: expr(f"{name} + if({is_pair_start}, following.{name}, 0)")
        for name in ("boardings", "alightings")
    }
    return sequenced_visits.filter(f"NOT {is_pair_end}").withColumns(
        {"fused": expr(is_pair_start), **merged_counts}
    )


def unpaired_visits(visits: DataFrame) -> DataFrame:
    """Return hub visits whose paired stop is missing from the run's sequence, e.g. when a bus leaves service."""
    sequenced_visits = with_neighbouring_visits(
        visits.filter(has_role(*HUB_ROLES)),
        RUN_DAY_KEY,
        RUN_ORDER,
        piece=hour_of_day(col("arrival")),
        previous=["stop_role"],
        following=["stop_role"],
    )
    flagged_visits = sequenced_visits.select(
        *VISIT_KEY, "stop_id", "arrival", missing_partner().alias("problem")
    )
    return flagged_visits.dropna(subset="problem")


def missing_partner() -> Column:
    """Classify a hub row as ``a_without_b``, ``b_without_a`` or null, using the adjacent rows' stop roles."""
    return expr(
        """CASE WHEN stop_role = 'hub_a' AND following.stop_role IS DISTINCT FROM 'hub_b' THEN 'a_without_b'
                WHEN stop_role = 'hub_b' AND previous.stop_role IS DISTINCT FROM 'hub_a' THEN 'b_without_a' END"""
    )


def reconciliation_aggregates() -> list[Column]:
    """Return aggregates over merged hub rows that reconcile the row counts before and after the merge."""
    rows_after = count("*")
    pair_count = count_if("fused")
    return [
        (rows_after + pair_count).alias("rows_before"),
        pair_count.alias("fused"),
        rows_after.alias("rows_after"),
        (rows_after - pair_count).alias("leftovers"),
    ]


def merge_reconciliation(merged_visits: DataFrame) -> DataFrame:
    """Count merged and unpaired hub visits per route."""
    return (
        merged_visits.filter("is_hub")
        .groupBy("route")
        .agg(*reconciliation_aggregates())
    )


def _is_pair(first_prefix: str, second_prefix: str, max_gap_sec: int) -> str:
    """Build the SQL predicate for whether two consecutive rows, identified by column prefix, form a pair."""
    return f"""({first_prefix}stop_role = 'hub_a' AND {second_prefix}stop_role = 'hub_b' AND {first_prefix}bus_id = {second_prefix}bus_id
                AND {second_prefix}arrival - {first_prefix}arrival <= {max_gap_sec}) IS TRUE"""
