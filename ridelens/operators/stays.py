"""Sessionize each bus's daily pings into sequentially numbered stays at stops.

A normal bus-day is sessionized with a single window. Oversized ones (see ``hot_days``) are split into slices
and processed in parallel. Both paths produce the same session numbers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, min_by, when

from ridelens.operators.hot_days import repartition_for_sort
from ridelens.operators.sequences import with_slices
from ridelens.schemas import BUS_DAY_KEY, PING_LINEAGE_COLUMNS
from ridelens.scratch import materialize
from ridelens.standards import VISIT_GAP_SEC

PING_ORDER = ("event_time", *PING_LINEAGE_COLUMNS)
_RECORD_KEY = [*BUS_DAY_KEY, *PING_ORDER, "stop_id"]


def number_stays(
    stop_pings: DataFrame,
    oversized_keys: DataFrame | None,
    gap_sec: int = VISIT_GAP_SEC,
    keep_repeats: bool = True,
) -> list[DataFrame]:
    """Add ``visit_seq``, starting at 1 per route, bus and date and incrementing at a new stop or a gap of ``gap_sec`` or more.

    Normal and oversized days are returned as separate DataFrames, because a union would hide from Spark
    that the normal ones are already partitioned by bus-day. Callers that are unaffected by exact
    duplicates can pass ``keep_repeats=False`` to skip a join.
    """
    if oversized_keys is None:
        return [
            _sessionize_by_group(
                repartition_for_sort(stop_pings, BUS_DAY_KEY), BUS_DAY_KEY, gap_sec
            )
        ]
    normal, skewed = (
        stop_pings.join(oversized_keys, oversized_keys.columns, how)
        for how in ("left_anti", "left_semi")
    )
    sessionized = _sessionize_in_slices(skewed.distinct(), gap_sec)
    if keep_repeats:
        sessionized = skewed.join(
            sessionized.select(*_RECORD_KEY, "visit_seq").distinct(), _RECORD_KEY
        )
    return [
        _sessionize_by_group(
            repartition_for_sort(normal, BUS_DAY_KEY), BUS_DAY_KEY, gap_sec
        ),
        sessionized,
    ]


def _sessionize_by_group(
    pings: DataFrame, group: Sequence[str], gap_sec: int
) -> DataFrame:
    window = Window.partitionBy(*group).orderBy(*PING_ORDER)
    prev_stop, prev_time = (
        lag(name).over(window) for name in ("stop_id", "event_time")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pings.withColumn(
        "visit_seq",
        F.sum(_session_start_flag(prev_stop, prev_time, gap_sec)).over(running_window),
    )


def _sessionize_in_slices(pings: DataFrame, gap_sec: int) -> DataFrame:
    """Sessionize each slice of consecutive records independently, then offset it by the number of preceding sessions."""
    slice_key = [*BUS_DAY_KEY, "slice"]
    sessionized = materialize(
        _sessionize_by_group(with_slices(pings, _RECORD_KEY), slice_key, gap_sec)
    )

    slice_stats = sessionized.groupBy(*slice_key).agg(
        F.max("visit_seq").alias("stays"),
        min_by("stop_id", "visit_seq").alias("stop_id"),
        F.min("event_time").alias("event_time"),
        max_by("stop_id", "visit_seq").alias("last_stop"),
        F.max("event_time").alias("last_time"),
    )
    window = Window.partitionBy(*BUS_DAY_KEY).orderBy("slice")
    start_flag = _session_start_flag(
        lag("last_stop").over(window), lag("last_time").over(window), gap_sec
    )
    stay_count = col("stays")
    offsets = slice_stats.select(
        *slice_key,
        (F.sum(stay_count - 1 + start_flag).over(window) - stay_count).alias("offset")
    )
    renumbered = sessionized.join(offsets, slice_key).withColumn(
        "visit_seq", col("visit_seq") + col("offset")
    )
    return renumbered.drop("slice", "offset")


def _session_start_flag(prev_stop: Column, prev_time: Column, gap_sec: int) -> Column:
    """Return 1 if the row starts a new session after a ping at ``prev_stop`` and ``prev_time``, else 0."""
    is_same_session = (col("stop_id") == prev_stop) & (
        col("event_time") - prev_time < gap_sec
    )
    return when(is_same_session, 0).otherwise(1)
