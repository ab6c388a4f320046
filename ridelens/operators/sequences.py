"""Skew-tolerant lag and lead, for when one route, stop, run or bus holds a large share of the rows.

A plain window processes a whole group in one task. These functions split each group into chunks
and resolve neighbours across chunk boundaries. They add a struct ``previous`` and/or a struct
``following`` with the requested columns of the neighbouring row, null where there is no such row.
``order`` must define a total ordering within a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    explode,
    floor,
    lag,
    lead,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
)

from ridelens.operators.hot_days import (
    days_fit_one_task,
    max_pings,
    materialize_if_count_needed,
)
from ridelens.operators.shaping import union_all
from ridelens.scratch import materialize

# A slice holds at most 2**15 rows.
_SLICE_BITS = 15


def with_slices(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort the rows globally and assign a ``slice`` ID to each bounded-size chunk of consecutive rows.

    Range boundaries are sampled and therefore non-deterministic, so materialize the result before reusing it.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumn(
        "slice", shiftright(monotonically_increasing_id(), _SLICE_BITS)
    )


def with_neighbouring_visits(
    visits: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    piece: Column,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Apply ``with_neighbours``, falling back to equal-size slices if a time chunk is skewed (e.g. by a frozen clock).

    Each ``piece`` must lie within one date. The chunk size check is skipped if the group's days are known to fit one task.
    """
    visits = materialize_if_count_needed(visits, *group)
    chunk_counts = visits.groupBy(*group, piece).count()
    if (
        days_fit_one_task(visits, *group)
        or chunk_counts.filter(F.col("count") > max_pings(visits)).isEmpty()
    ):
        return with_neighbours(visits, group, order, piece, previous, following)
    return with_neighbours_in_slices(visits, group, order, previous, following)


def with_neighbours_in_slices(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
) -> DataFrame:
    """Apply ``with_neighbours`` to chunks split by row count, at the cost of a range sort and a scratch table."""
    sliced = materialize(with_slices(df, [*group, *order]))
    return with_neighbours(
        sliced, group, order, F.col("slice"), previous, following
    ).drop("slice")


def with_neighbours(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    piece: Column,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    fine_piece: Column | None = None,
) -> DataFrame:
    """Find neighbours at any distance, using one full shuffle and one shuffle of the chunk boundary rows.

    ``piece`` is a non-null chunk key that identifies a contiguous range of the ordering, such as the hour.
    The first window runs within each chunk. Only the first and last row of a chunk can still lack a neighbour,
    so only those are shuffled again; boundary and interior rows are read from the same shuffle files.
    If a chunk may be too large for one task, ``fine_piece`` defines sub-chunks that are resolved first.
    """

    def fill_neighbours(input_df: DataFrame, window: WindowSpec) -> dict[str, Column]:
        neighbours = _neighbours(window, previous, following)
        return {
            name: coalesce(name, col) if name in input_df.columns else col
            for name, col in neighbours.items()
        }

    pending = df.drop("previous", "following")
    resolved = []
    for chunk_key in [piece] if fine_piece is None else [fine_piece, piece]:
        chunk_window = Window.partitionBy("_piece", *group).orderBy(*order)
        is_boundary = (row_number().over(chunk_window) == 1) | lead("_piece").over(
            chunk_window
        ).isNull()
        chunked = pending.withColumn("_piece", chunk_key).withColumns(
            {**fill_neighbours(pending, chunk_window), "_at_edge": is_boundary}
        )
        pending = chunked.filter("_at_edge").drop("_piece", "_at_edge")
        resolved.append(chunked.filter("NOT _at_edge").drop("_piece", "_at_edge"))
    return union_all(
        [
            pending.withColumns(
                fill_neighbours(pending, Window.partitionBy(*group).orderBy(*order))
            ),
            *resolved,
        ]
    )


def with_close_neighbours(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    reach: int,
    piece_length: int,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Find neighbours at most ``reach`` away in the first ``order`` column, in one shuffle.

    Each chunk spans ``piece_length``, and rows within ``reach`` of a boundary are replicated to the adjacent
    chunk. A neighbour that is further away than ``reach`` may be reported as missing.
    """
    position = F.col(order[0])
    own_chunk, first_chunk, last_chunk = (
        floor((position + offset) / piece_length) for offset in (0, -reach, reach)
    )
    window = Window.partitionBy(*group, "_piece").orderBy(*order)
    return (
        df.withColumn("_piece", explode(sequence(first_chunk, last_chunk)))
        .withColumns(_neighbours(window, previous, following))
        .filter(F.col("_piece") == own_chunk)
        .drop("_piece")
    )


def _neighbours(
    window: WindowSpec, previous: Sequence[str], following: Sequence[str]
) -> dict[str, Column]:
    specs = {"previous": (lag, previous), "following": (lead, following)}
    return {
        name: window_fn(struct(*cols)).over(window)
        for name, (window_fn, cols) in specs.items()
        if cols
    }
