"""Detect hub outliers: visits whose count exceeds a fixed threshold or the stop's upper IQR fence."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from ridelens.functions.aggregates import (
    collect_distinct_dates,
    percentiles,
    upper_fence,
)
from ridelens.functions.clock import TimeWindow, bucket_of
from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.operators.network import has_role
from ridelens.operators.sequences import with_close_neighbours
from ridelens.operators.shaping import PER_ROUTE, with_service_days
from ridelens.schemas import BUS_DAY_KEY
from ridelens.standards import HUB_ROLES

_HUB_STOP_KEY = ["route", "stop_role"]
_VISITS_PER_PIECE = 10_000


def iqr_fences(baseline: DataFrame, measure: str) -> DataFrame:
    """Compute the quartiles, IQR and upper fence of ``measure`` over the baseline visits, per route and hub stop."""
    q1, q3 = col("q1"), col("q3")
    return (
        baseline.filter(has_role(*HUB_ROLES))
        .groupBy(*_HUB_STOP_KEY)
        .agg(*percentiles(measure, q1=0.25, q3=0.75))
        .withColumns({"iqr": q3 - q1, "fence": upper_fence(q1, q3)})
    )


def flag_above_limits(
    visits: DataFrame, measure: str, window: TimeWindow, limits: Mapping[str, int]
) -> DataFrame:
    """Flag hub visits within the window as ``in_window``, and also as ``is_outlier`` if above their role's limit."""
    limit = coalesce(*(when(has_role(role), value) for role, value in limits.items()))
    return _flag_outliers(visits, window, col(measure) > limit)


def flag_above_fences(
    visits: DataFrame, measure: str, window: TimeWindow, fences: DataFrame
) -> DataFrame:
    """Flag outliers like ``flag_above_limits``, using thresholds from ``iqr_fences`` and adding its columns."""
    visits_with_fences = visits.join(broadcast_if_small(fences), _HUB_STOP_KEY, "left")
    return _flag_outliers(visits_with_fences, window, col(measure) > col("fence"))


def outliers_in_context(flagged_visits: DataFrame) -> DataFrame:
    """Return outliers, plus in-window ``hub_b`` visits that directly follow the same bus's outlier at ``hub_a``.

    ``flagged_visits`` must contain all visits, since a visit to any other stop in between breaks the sequence.
    """
    sequenced_visits = with_close_neighbours(
        flagged_visits,
        BUS_DAY_KEY,
        ("visit_seq", "run_id"),
        reach=1,
        piece_length=_VISITS_PER_PIECE,
        previous=["stop_role", "is_outlier"],
    )
    follows_outlier = (
        has_role("hub_b")
        & (col("previous.stop_role") == "hub_a")
        & col("previous.is_outlier")
    )
    return (
        sequenced_visits.withColumn(
            "follows_outlier", coalesce(follows_outlier, lit(False))
        )
        .filter(col("in_window") & (col("is_outlier") | col("follows_outlier")))
        .drop("previous", "in_window")
    )


def outlier_rates(flagged_visits: DataFrame) -> DataFrame:
    """Count outliers per stop and half-hour bucket of the window, with subtotals labelled ``all``.

    The ``per_day`` denominator is the number of dates on which the route served the hub at any time of day.
    """
    bucket = when(col("in_window"), bucket_of(col("arrival")))
    counts = (
        flagged_visits.filter(has_role(*HUB_ROLES))
        .groupBy(*_HUB_STOP_KEY, bucket.alias("bucket"))
        .agg(
            count("*").alias("visits"),
            count_if("is_outlier").alias("outliers"),
            collect_distinct_dates().alias("dates"),
        )
    )
    return (
        with_service_days(counts, PER_ROUTE)
        .dropna(subset="bucket")
        .groupingSets(
            [[*_HUB_STOP_KEY, "bucket"], _HUB_STOP_KEY, ["route"]],
            *_HUB_STOP_KEY,
            "bucket",
        )
        .agg(
            F.sum("visits").alias("visits"),
            F.sum("outliers").alias("outliers"),
            (F.sum("outliers") / F.max("days")).alias("per_day"),
        )
        .fillna("all", ["stop_role", "bucket"])
    )


def _flag_outliers(
    visits: DataFrame, window: TimeWindow, exceeds_threshold: Column
) -> DataFrame:
    in_window = has_role(*HUB_ROLES) & window.holds(col("arrival"))
    flags = {"in_window": in_window, "is_outlier": in_window & exceeds_threshold}
    return visits.withColumns(
        {name: coalesce(flag, lit(False)) for name, flag in flags.items()}
    )
