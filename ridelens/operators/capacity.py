"""Passenger load at the hub, computed from visits with merged hub stops."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, when, zeroifnull

from ridelens.functions.bands import (
    Band,
    band_labels,
    assign_band,
    band_order,
    count_per_band,
)
from ridelens.operators.shaping import PER_ROUTE_MONTH, fill_grid
from ridelens.operators.visits import with_year_month
from ridelens.schemas import VISIT_KEY
from ridelens.standards import (
    CAPACITY_BANDS,
    CRUSH_LOAD,
    REPORT_LOAD_CLASSES,
    SUSPECT_COUNT,
)

# Every passenger boards or alights at the hub, so the larger of the two counts is the loop's load.
_HUB_LOAD = "greatest(boardings, alightings)"


def suspect_counts(
    merged_visits: DataFrame, threshold: int = SUSPECT_COUNT
) -> DataFrame:
    """Return visits where a route's faulty counter exceeds ``threshold``. Its other counts are treated as valid."""
    return merged_visits.filter(_is_suspect(threshold)).select(
        *VISIT_KEY, "stop_id", "arrival", "boardings", "alightings"
    )


def capacity_report(
    merged_visits: DataFrame,
    bands: Sequence[Band] = CAPACITY_BANDS,
    load_classes: Sequence[Band] = REPORT_LOAD_CLASSES,
) -> DataFrame:
    """Count loops by load class per route, month and time band.

    Each hub row counts as a loop, whether merged or not. All bands are listed for any route and month with a visit.
    """
    band = when(_is_plausible_loop(), assign_band("arrival", bands))
    summary = (
        with_year_month(merged_visits)
        .groupBy(*PER_ROUTE_MONTH, band.alias("band"))
        .agg(count("*").alias("loops"), *count_per_band(_HUB_LOAD, load_classes))
    )
    count_cols = ["loops", *(load_class.label for load_class in load_classes)]
    return fill_grid(summary, PER_ROUTE_MONTH, "band", band_labels(bands)).select(
        *PER_ROUTE_MONTH,
        "band",
        band_order(bands),
        *(zeroifnull(name).alias(name) for name in count_cols),
    )


def overloaded_loops(merged_visits: DataFrame, capacity: int = CRUSH_LOAD) -> DataFrame:
    """Return loops whose hub load exceeds ``capacity``, at any time of day."""
    loops = merged_visits.filter(_is_plausible_loop()).selectExpr(
        *VISIT_KEY, "arrival", "fused", f"{_HUB_LOAD} AS hub_load"
    )
    return loops.filter(col("hub_load") > capacity)


def _is_suspect(threshold: int = SUSPECT_COUNT) -> Column:
    return expr(f"(is_suspect_bus AND {_HUB_LOAD} > {threshold}) IS TRUE")


def _is_plausible_loop() -> Column:
    return col("is_hub") & ~_is_suspect()
