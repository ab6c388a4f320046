"""Detect data skew: buses, runs or stops with too many rows on one date to sort in a single task.

Each normally has a few thousand pings per day. A stuck device, a repeatedly ingested file, or a default
bus ID shared by much of the fleet can make that count arbitrarily large.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.scratch import materialize

# A healthy device writes at most one record per second (86,400 per day). One task easily handles a few times that.
MAX_PINGS_SETTING = "spark.ridelens.maxPingsPerDay"
DEFAULT_MAX_PINGS = 250_000

_DAILY_BOUND_METADATA_KEY = "most_pings_per_day"
_TOTAL_BOUND_METADATA_KEY = "most_pings"

_FEWEST_ROWS_PER_TASK = 20_000
# Up to this many partitions, Spark uses the bypass merge shuffle, which writes rows without buffering and sorting.
_UNSORTED_SHUFFLE_PARTITIONS = 200


def max_pings(df: DataFrame) -> int:
    """Return the session's configured limit on the number of rows a single task should sort."""
    return int(df.sparkSession.conf.get(MAX_PINGS_SETTING, str(DEFAULT_MAX_PINGS)))


def sorting_tasks(df: DataFrame, count: int) -> int:
    """Return the number of tasks for sorting ``count`` rows, independent of the session's shuffle partitions.

    Uses all cores given enough rows. Each task gets 2x ``max_pings`` rows, or up to 8x to keep the shuffle cheap.
    """
    target_tasks = math.ceil(count / max(2 * max_pings(df), 1))
    capped_tasks = min(
        target_tasks, max(_UNSORTED_SHUFFLE_PARTITIONS, math.ceil(target_tasks / 4))
    )
    return max(
        1,
        min(
            count // _FEWEST_ROWS_PER_TASK,
            max(capped_tasks, df.sparkSession.sparkContext.defaultParallelism),
        ),
    )


def with_daily_row_bound(
    df: DataFrame, max_daily_rows: int | None, key: str = "bus_id"
) -> DataFrame:
    """Store an upper bound on rows per ``key`` and date as column metadata, to avoid a count. None clears it.

    The metadata survives filters, projections and the aggregation of pings into visits. An underestimate, for
    example after a union, only affects performance.
    """
    return df.withMetadata(
        key,
        {} if max_daily_rows is None else {_DAILY_BOUND_METADATA_KEY: max_daily_rows},
    )


def with_date_size_metadata(
    df: DataFrame, daily_counts: Sequence[int] | None
) -> DataFrame:
    """Store the maximum and sum of ``daily_counts`` as ``event_date`` metadata. None clears it."""
    metadata = (
        {}
        if daily_counts is None
        else {
            _DAILY_BOUND_METADATA_KEY: max(daily_counts, default=0),
            _TOTAL_BOUND_METADATA_KEY: sum(daily_counts),
        }
    )
    return df.withMetadata("event_date", metadata)


def repartition_for_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` if the known row count needs more ``sorting_tasks`` than the default parallelism.

    AQE sizes partitions by compressed bytes. Pings compress well, so it would assign millions of rows to a task.
    """
    num_partitions = sorting_tasks(
        df, df.schema["event_date"].metadata.get(_TOTAL_BOUND_METADATA_KEY, 0)
    )
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions > df.sparkSession.sparkContext.defaultParallelism
        else df
    )


def with_computed_day_bounds(
    df: DataFrame, keys: Sequence[str] = ("bus_id", "run_id")
) -> DataFrame:
    """Store the maximum daily row count as metadata. If it exceeds the limit, add per-key bounds in one extra scan."""
    if _DAILY_BOUND_METADATA_KEY not in df.schema["event_date"].metadata:
        df = with_date_size_metadata(
            df, [row["count"] for row in df.groupBy("event_date").count().collect()]
        )
    if keys_to_count := [key for key in keys if not days_fit_one_task(df, key)]:
        daily_counts = df.groupingSets(
            [["event_date", key] for key in keys_to_count], "event_date", *keys_to_count
        ).count()
        max_counts = daily_counts.selectExpr(
            *(f"max(count) FILTER (WHERE {key} IS NOT NULL)" for key in keys_to_count)
        ).first()
        for key, max_count in zip(keys_to_count, max_counts):
            df = with_daily_row_bound(df, max_count or 0, key)
    return df


def ensure_bus_day_bounds(pings: DataFrame) -> DataFrame:
    """Apply ``with_computed_day_bounds`` unless every bus-day is already known to fit in one task."""
    return (
        pings if days_fit_one_task(pings, "bus_id") else with_computed_day_bounds(pings)
    )


def days_fit_one_task(df: DataFrame, *keys: str) -> bool:
    """Return whether the stored bounds show that rows with the same date and ``keys`` fit in one task.

    Bounds on other keys do not apply: any number of buses with normal row counts may share a run or a stop.
    """
    bounds = (
        df.schema[key].metadata.get(_DAILY_BOUND_METADATA_KEY, math.inf)
        for key in ("event_date", *keys)
    )
    return min(bounds) <= max_pings(df)


def materialize_if_count_needed(visits: DataFrame, *keys: str) -> DataFrame:
    """Materialize visits to a scratch table if they must be counted by date and ``keys``, to avoid recomputation."""
    return visits if days_fit_one_task(visits, *keys) else materialize(visits)


def has_oversized_run(visits: DataFrame) -> bool:
    """Return whether any run has too many visits on one date. Skips the count if a stored bound rules that out."""
    if days_fit_one_task(visits, "run_id"):
        return False
    return (
        not visits.groupBy("run_id", "event_date")
        .count()
        .filter(col("count") > max_pings(visits))
        .isEmpty()
    )


def oversized_days(pings: DataFrame) -> DataFrame | None:
    """Return the ``bus_id`` and ``event_date`` of every oversized bus-day (uncapped), or None if there are none.

    Pings are counted unless a stored bound rules out skew. The count reads two columns and uses map-side aggregation.
    """
    if days_fit_one_task(pings, "bus_id"):
        return None
    daily_counts = pings.groupBy("bus_id", "event_date").count()
    oversized = daily_counts.filter(
        f"bus_id IS NOT NULL AND count > {max_pings(pings)}"
    ).drop("count")
    return None if oversized.isEmpty() else broadcast_if_small(materialize(oversized))
