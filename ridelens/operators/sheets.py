"""Process legacy stop sheets exported from spreadsheets: one row per stop visit, with times as free text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, floor, struct, when

from ridelens.functions.clock import hour_of_day, timestamp_at
from ridelens.functions.parsing import time_of_day
from ridelens.operators.network import has_role, with_stop_roles
from ridelens.operators.pairing import (
    PAIRING_COLUMNS,
    fuse_pairs,
    missing_partner,
    reconciliation_aggregates,
)
from ridelens.operators.sequences import with_neighbours
from ridelens.schemas import RUN_DAY_KEY
from ridelens.standards import COMBINED_HUB_STOP, HUB_ROLES, SHEET_PAIR_GAP_SEC

# A row may have any number of pasted duplicates, so rows with the same arrival second are also split by row ID.
_SHEET_ROWS_PER_TASK = 2**16


def parse_sheet_times(sheets: DataFrame) -> DataFrame:
    """Add parsed times of day, timestamps and dwell time. A visit that spans midnight has a negative dwell time."""
    event_date = col("event_date")
    arrival = col("arrival")
    departure = col("departure")
    parsed_times = {
        name: time_of_day(f"{name}_text") for name in ("arrival", "departure")
    }
    return sheets.withColumns(parsed_times).withColumns(
        {
            "arrival_ts": timestamp_at(event_date, arrival),
            "departure_ts": timestamp_at(event_date, departure),
            "dwell_sec": when(event_date.isNotNull(), departure - arrival),
        }
    )


def fuse_sheet_pairs(
    sheets: DataFrame, profiles: DataFrame, max_gap_sec: int = SHEET_PAIR_GAP_SEC
) -> DataFrame:
    """Return the sheets' hub rows, merging each pair into one row at the combined stop.

    Rows without a run ID or a parseable arrival cannot be ordered and are dropped. Unpaired rows keep
    their stop, and ``problem`` flags those whose partner stop is missing altogether.
    """
    is_valid_hub_row = (
        has_role(*HUB_ROLES) & col("run_id").isNotNull() & col("arrival_ts").isNotNull()
    )
    sequenced = with_neighbours(
        parse_sheet_times(with_stop_roles(sheets, profiles)).filter(is_valid_hub_row),
        RUN_DAY_KEY,
        ("arrival", "row_id"),
        piece=hour_of_day(col("arrival")),
        previous=PAIRING_COLUMNS,
        following=(*PAIRING_COLUMNS, "boardings", "alightings", "departure_ts"),
        fine_piece=struct("arrival", floor(col("row_id") / _SHEET_ROWS_PER_TASK)),
    )
    is_fused = col("fused")
    return fuse_pairs(sequenced, max_gap_sec).select(
        "row_id",
        *RUN_DAY_KEY,
        "bus_id",
        when(is_fused, COMBINED_HUB_STOP).otherwise(col("stop_id")).alias("stop_id"),
        "boardings",
        "alightings",
        "arrival_ts",
        when(is_fused, col("following.departure_ts"))
        .otherwise(col("departure_ts"))
        .alias("departure_ts"),
        "fused",
        missing_partner().alias("problem"),
    )


def pairing_audit(fused_sheet: DataFrame) -> DataFrame:
    """Reconcile hub rows before and after merging, and count missing partners, per route."""
    missing_counts = [
        count_if(col("problem") == kind).alias(kind)
        for kind in ("a_without_b", "b_without_a")
    ]
    return fused_sheet.groupBy("route").agg(
        *reconciliation_aggregates(), *missing_counts
    )
