"""Trip segmentation and summaries. A trip is one pass of a run over the stops of one direction."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    get,
    inline,
    length,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from ridelens.functions.aggregates import percentiles
from ridelens.functions.clock import hour_of_day, timestamp_at
from ridelens.functions.literals import string_array_literal
from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.operators.hot_days import has_oversized_run, materialize_if_count_needed
from ridelens.operators.sequences import with_slices
from ridelens.operators.shaping import PER_ROUTE
from ridelens.schemas import RUN_DAY_KEY, VISIT_KEY
from ridelens.scratch import materialize
from ridelens.standards import (
    COMFORT_LOAD,
    HUB_ROLES,
    INBOUND,
    INBOUND_ROLES,
    STOP_ROLES,
)

RUN_DIRECTION = (*RUN_DAY_KEY, "direction")
TRIP_KEY = (*RUN_DIRECTION, "trip_no")
_VISIT_ORDER = ("arrival", "stop_id", "bus_id", "visit_seq")
_VISIT_FIELDS = (*_VISIT_ORDER, "boardings", "alightings", "stop_role")
_BLOCK_KEY = (*RUN_DIRECTION, "slice")

# Each stop of a direction is encoded as one of these letters, so a trip is a maximal sequence of distinct letters.
_STOP_LETTERS = "abcd"
_TRIP_PATTERN = r"(.)((?!\1).)?((?!\1|\2).)?((?!\1|\2|\3).)?"
_MAX_TRIP_STOPS = len(_STOP_LETTERS)

# A *state* is packed into one integer: trip number * _STOP_SET_COUNT + a bitmask of the stops that trip has served.
_STOP_SET_COUNT = 2 ** len(_STOP_LETTERS)


def split_into_trips(visits: DataFrame) -> DataFrame:
    """Return one row per trip, with its ``visits`` as an ordered array. Stops without a direction are dropped.

    A trip ends just before a stop that it has already served. Visits are collected into bounded-size blocks, and a single
    regex pass over a block's stops finds its trips. A block covers a run's whole day, unless that is too large.
    """
    visits = materialize_if_count_needed(
        visits.dropna(subset="direction").select(*RUN_DIRECTION, *_VISIT_FIELDS),
        "run_id",
    )
    blocks = (
        _build_sliced_blocks(visits)
        if has_oversized_run(visits)
        else _build_day_blocks(visits)
    )
    encoded_stops = _encode_stop_sequence()
    markers = split(regexp_replace(encoded_stops, _TRIP_PATTERN, "|$2$3$4"), "")
    starts = array_compact(
        transform(markers, lambda marker, index: when(marker == "|", index + 1))
    )
    trips = zip_with(
        starts,
        _extract_trips(encoded_stops),
        lambda start, trip: F.slice("visits", start, length(trip)),
    )
    return (
        blocks.select(
            *RUN_DIRECTION,
            "first_trip",
            "unfinished_trip",
            posexplode(trips).alias("place", "visits"),
        )
        .filter("first_trip + place IS DISTINCT FROM unfinished_trip")
        .selectExpr(*RUN_DIRECTION, "first_trip + place AS trip_no", "visits")
    )


def explode_trip_visits(trips: DataFrame) -> DataFrame:
    """Explode trips into one row per visit, each with its ``trip_no``."""
    return trips.select(*TRIP_KEY, inline("visits")).select(
        *VISIT_KEY,
        "direction",
        "trip_no",
        "stop_id",
        "arrival",
        "boardings",
        "alightings",
    )


def trip_summary(trips: DataFrame) -> DataFrame:
    """Return each trip's first and last arrival, its boardings, and whether it served all stops of its direction."""
    first_arrival = array_min("visits.arrival")
    last_arrival = array_max("visits.arrival")
    stop_count = size("visits")
    expected_stop_count = when(
        col("direction") == INBOUND, len(INBOUND_ROLES)
    ).otherwise(len(HUB_ROLES))
    boardings = sum(
        zeroifnull(get("visits.boardings", index))
        for index in range(len(INBOUND_ROLES))
    )
    return trips.select(
        *TRIP_KEY,
        timestamp_at(col("event_date"), first_arrival).alias("trip_start"),
        timestamp_at(col("event_date"), last_arrival).alias("trip_end"),
        boardings.alias("boardings"),
        stop_count.cast("bigint").alias("stops"),
        (stop_count == expected_stop_count).alias("is_complete"),
        hour_of_day(last_arrival).alias("hour"),
    )


def trip_load_profile(
    summary: DataFrame, by: Sequence[str] = PER_ROUTE, comfort_load: int = COMFORT_LOAD
) -> DataFrame:
    """Summarize boardings on complete trips by direction and hour, and compare the mean with ``comfort_load``."""
    return (
        summary.filter("is_complete")
        .groupBy(*by, "direction", "hour")
        .agg(
            count("*").alias("trips"),
            avg("boardings").alias("avg_boardings"),
            (avg("boardings") * 100 / comfort_load).alias("pct_of_comfort"),
            *percentiles(
                "boardings", median_boardings=0.5, p75_boardings=0.75, p90_boardings=0.9
            ),
        )
    )


def trip_completeness(summary: DataFrame, by: Sequence[str] = PER_ROUTE) -> DataFrame:
    """Count total and complete trips, and report the maximum boardings on a complete trip."""
    return summary.groupBy(*by).agg(
        count("*").alias("trips"),
        count_if("is_complete").alias("complete_trips"),
        F.max(when(col("is_complete"), col("boardings"))).alias(
            "max_complete_boardings"
        ),
    )


def _collect_sorted_visits(visits: DataFrame, block_key: Sequence[str]) -> DataFrame:
    return visits.groupBy(*block_key).agg(
        expr(f"sort_array(collect_list(struct({', '.join(_VISIT_FIELDS)}))) AS visits")
    )


def _build_day_blocks(visits: DataFrame) -> DataFrame:
    """Build one block per run, day and direction. Each starts at trip 0 and has no unfinished trip."""
    return _collect_sorted_visits(visits, RUN_DIRECTION).selectExpr(
        "*", "0L AS first_trip", "bigint(NULL) AS unfinished_trip"
    )


def _build_sliced_blocks(visits: DataFrame) -> DataFrame:
    """Build blocks by row count, regardless of timestamps. Each is extended back to the start of its first trip.

    A trip's start depends on all preceding trips, but the only state carried over is one of sixteen sets of served stops.
    Each block of a split day is therefore evaluated for every set, and only those results are combined in a single task.
    """
    blocks = materialize(
        _collect_sorted_visits(
            with_slices(visits, [*RUN_DIRECTION, *_VISIT_ORDER]), _BLOCK_KEY
        )
    )
    split_days = blocks.groupBy(*RUN_DIRECTION).count().filter("count > 1")
    boundary_states = materialize(
        _block_boundary_states(
            blocks.join(split_days, list(RUN_DIRECTION), "left_semi")
        )
    )
    return blocks.join(
        broadcast_if_small(boundary_states), list(_BLOCK_KEY), "left"
    ).selectExpr(
        *RUN_DIRECTION,
        "coalesce(concat(under_way, visits), visits) AS visits",
        "zeroifnull(first_trip) AS first_trip",
        "unfinished_trip",
    )


def _block_boundary_states(blocks: DataFrame) -> DataFrame:
    """Compute the trip state at each block's boundaries.

    ``under_way`` holds the earlier visits of the trip in progress at the start of the block, and ``first_trip`` is its number.
    ``unfinished_trip`` is the number of the trip carried over to the next block, or null for the last block.
    """
    last_visits = expr(
        f"slice(visits, -least(size(visits), {_MAX_TRIP_STOPS}), {_MAX_TRIP_STOPS}) AS last_visits"
    )
    block_summary = struct("slice", _state_transitions().alias("exits"), last_visits)
    day_summaries = blocks.groupBy(*RUN_DIRECTION).agg(
        sort_array(collect_list(block_summary)).alias("outline")
    )
    exit_states = day_summaries.select(
        *RUN_DIRECTION,
        inline(
            arrays_zip("outline", _prefix_scan_states("outline.exits").alias("exit"))
        ),
    )

    over_clause = f"OVER (PARTITION BY {', '.join(RUN_DIRECTION)} ORDER BY slice)"
    lag_exprs = (
        f"lag(last_visits, {offset}, array()) {over_clause}"
        for offset in range(_MAX_TRIP_STOPS, 0, -1)
    )
    served_count = f"bit_count(entry % {_STOP_SET_COUNT})"
    return (
        exit_states.select(*RUN_DIRECTION, "outline.*", "exit")
        .selectExpr(
            *_BLOCK_KEY,
            f"lag(exit, 1, 0) {over_clause} AS entry",
            f"concat({', '.join(lag_exprs)}) AS earlier",
            f"if(lead(slice) {over_clause} IS NULL, NULL, exit div {_STOP_SET_COUNT}) AS unfinished_trip",
        )
        .selectExpr(
            *_BLOCK_KEY,
            f"slice(earlier, size(earlier) - {served_count} + 1, {served_count}) AS under_way",
            f"entry div {_STOP_SET_COUNT} AS first_trip",
            "unfinished_trip",
        )
    )


def _encode_stop_sequence() -> Column:
    """Encode the stops in ``visits`` as a string with one letter per visit."""
    letters = [
        letter
        for roles in (INBOUND_ROLES, HUB_ROLES)
        for letter in _STOP_LETTERS[: len(roles)]
    ]
    letter_by_role = map_from_arrays(
        string_array_literal(STOP_ROLES), string_array_literal(letters)
    )
    return array_join(
        transform("visits.stop_role", lambda role: letter_by_role[role]), ""
    )


def _extract_trips(encoded_stops: Column) -> Column:
    return regexp_extract_all(encoded_stops, lit(_TRIP_PATTERN), 0)


def _state_transitions() -> Column:
    """Return the exit state of a block's ``visits`` for each possible set of previously served stops."""

    def encode_state(trips: Column) -> Column:
        last_trip = element_at(trips, -1)
        served_mask = sum(
            when(last_trip.contains(letter), 1 << bit).otherwise(0)
            for bit, letter in enumerate(_STOP_LETTERS)
        )
        return (size(trips).cast("bigint") - 1) * _STOP_SET_COUNT + served_mask

    prefixes = [
        "".join(letter for bit, letter in enumerate(_STOP_LETTERS) if mask >> bit & 1)
        for mask in range(_STOP_SET_COUNT)
    ]
    sequences = array_repeat(_encode_stop_sequence(), _STOP_SET_COUNT)
    return transform(
        zip_with(
            string_array_literal(prefixes),
            sequences,
            lambda prefix, seq: _extract_trips(concat(prefix, seq)),
        ),
        encode_state,
    )


def _prefix_scan_states(transitions_col: str) -> Column:
    """Resolve each block's exit state with a prefix scan over ``_state_transitions``, doubling the stride on each pass."""

    def compose(earlier: Column, later: Column) -> Column:
        return transform(
            earlier,
            lambda state: state
            - state % _STOP_SET_COUNT
            + later[(state % _STOP_SET_COUNT).cast("int")],
        )

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda states, i: when(i < stride, states).otherwise(
                compose(acc[i - stride], states)
            ),
        )

    exponents = expr(f"sequence(0, int(log2(size({transitions_col}))))")
    return aggregate(
        exponents,
        transitions_col,
        scan_step,
        lambda acc: transform(acc, lambda states: states[0]),
    )
