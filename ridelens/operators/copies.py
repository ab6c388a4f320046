"""Deduplicate pings by their data columns, regardless of source file."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    last,
    lit,
    row_number,
    struct,
)

from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.operators.shaping import union_all
from ridelens.operators.time_ranges import (
    EVENT_SECONDS_SQL,
    RANGE_COLUMN,
    repartition_by_slot_counts,
    repartition_by_salted_range,
)
from ridelens.schemas import PING_DATA_COLUMNS, PING_LINEAGE_COLUMNS
from ridelens.scratch import materialize


def deduplicate_pings(*batches: DataFrame) -> DataFrame:
    """Return one row per distinct ping across ``batches``, which must be ordered oldest first.

    Keeps the row from the latest batch, breaking ties by highest file name, then highest row number.
    An aggregate selects it, so any number of duplicates is combined map-side before the shuffle.
    ``latest_copies`` counts occurrences in the last batch, and ``earlier_copies`` those in earlier batches.
    ``is_unchanged`` is true if there was exactly one earlier occurrence, with the retained row's lineage.
    """
    pings = union_all(
        batch.withColumn("delivery", lit(index)) for index, batch in enumerate(batches)
    )
    is_latest = col("delivery") == len(batches) - 1
    same_lineage = " AND ".join(
        f"kept.{name} <=> oldest.{name}" for name in PING_LINEAGE_COLUMNS
    )
    return (
        pings.groupBy(*PING_DATA_COLUMNS)
        .agg(
            F.max(struct("delivery", *PING_LINEAGE_COLUMNS)).alias("kept"),
            F.min(struct("delivery", *PING_LINEAGE_COLUMNS)).alias("oldest"),
            count_if(~is_latest).alias("earlier_copies"),
            count_if(is_latest).alias("latest_copies"),
        )
        .selectExpr(
            *(f"kept.{name}" for name in PING_LINEAGE_COLUMNS),
            *PING_DATA_COLUMNS,
            "earlier_copies",
            "latest_copies",
            f"earlier_copies = 1 AND {same_lineage} AS is_unchanged",
        )
    )


def deduplicate_in_time_ranges(earlier: DataFrame, latest: DataFrame) -> DataFrame:
    """Deduplicate two batches of dated pings like ``deduplicate_pings``, partitioned like ``repartition_by_time``.

    Duplicates share an event time, so one shuffle serves both steps and one sort makes them adjacent. Only a
    very large burst of pings is first deduplicated in a separate shuffle.
    """
    combined = earlier.withColumn("is_latest", lit(False)).unionByName(
        latest.withColumn("is_latest", lit(True))
    )
    partitioned = repartition_by_slot_counts(combined)
    if partitioned is None:
        return repartition_by_salted_range(
            materialize(deduplicate_pings(earlier, latest))
        )
    # Lead with a high-cardinality numeric key so the sort resolves most comparisons on that key alone.
    latest_first_window = Window.partitionBy(
        "moment", RANGE_COLUMN, *PING_DATA_COLUMNS
    ).orderBy(*map(desc, ("is_latest", *PING_LINEAGE_COLUMNS)))
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = partitioned.withColumn("moment", expr(EVENT_SECONDS_SQL)).withColumns(
        {
            "place": row_number().over(latest_first_window),
            "earlier_copies": count_if(~col("is_latest")).over(unbounded_window),
            "latest_copies": count_if("is_latest").over(unbounded_window),
            **{
                f"oldest_{name}": last(name).over(unbounded_window)
                for name in PING_LINEAGE_COLUMNS
            },
        }
    )
    same_lineage = " AND ".join(
        f"{name} <=> oldest_{name}" for name in PING_LINEAGE_COLUMNS
    )
    audit_exprs = (
        "earlier_copies",
        "latest_copies",
        f"earlier_copies = 1 AND {same_lineage} AS is_unchanged",
    )
    return ranked.filter("place = 1").selectExpr(
        *PING_LINEAGE_COLUMNS, *PING_DATA_COLUMNS, *audit_exprs
    )


def find_new_pings(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming pings that are not already stored, preserving duplicates within ``incoming``.

    Only stored pings with an incoming bus and date can match, so the rest are filtered out before the shuffle.
    """
    bus_days = broadcast_if_small(incoming.select("bus_id", "event_date").distinct())
    candidates = _null_safe_filter_join(stored, bus_days, bus_days.columns, "left_semi")
    return _null_safe_filter_join(incoming, candidates, PING_DATA_COLUMNS, "left_anti")


def _null_safe_filter_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi- or anti-join using null-safe equality."""
    condition = expr(" AND ".join(f"own.{name} <=> other.{name}" for name in join_keys))
    return left.alias("own").join(right.alias("other"), condition, how)
