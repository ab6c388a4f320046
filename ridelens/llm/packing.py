"""Vector best-fit packing of token pieces into training sequences.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first, each in the sequence that satisfies all three limits and minimizes the weighted norm
of residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Pieces are hash-partitioned into
shards of bounded size. Each shard has the same length distribution as the corpus, so packing shards independently
wastes very little capacity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from ridelens.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets
from ridelens.llm.batches import batch_by_row_count
from ridelens.llm.corpus import get_unused_column_name, materialize_and_cleanup


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the residual weights used to rank candidate sequences.

    ``attention`` is a fraction of the cost of a single document that fills the sequence. A piece that exceeds this
    limit by itself gets its own sequence. The defaults aim to minimize the sequence count: all three residuals are
    weighted equally, but the document and attention limits are loose.
    """

    tokens: int = 1024
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)

    def __post_init__(self) -> None:
        if min(self.limits()) < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive and weights must not be negative"
            )

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.documents, int(self.attention * self.tokens**2)]
        )

    def demand(self, length: int) -> np.ndarray:
        if not 1 <= length <= self.tokens:
            raise ValueError(
                f"a piece of {length} tokens does not fit a sequence of {self.tokens}"
            )
        return np.minimum([length, 1, length**2], self.limits())


def pack(
    pieces_df: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    shard_pieces: int = 32_768,
    expected_pieces: int | None = None,
) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` (contiguous from 0) to each piece from ``encode_to_pieces``.

    Each task buffers about ``shard_pieces`` rows, and never much more than twice that. The input is materialized and
    counted to determine the number of shards, unless an estimate is passed as ``expected_pieces``.

    Only ``doc_id``, ``piece`` and ``length`` are required. Other columns pass through, and existing ``sequence_id``
    and ``offset`` columns are overwritten. Duplicate rows and rows with a null ID are packed like any other row. Ties
    go to the lowest ID for equal-length pieces and to the earliest sequence for equally good fits, so the result is
    independent of input partitioning. Empty input returns an empty DataFrame.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset")
    if expected_pieces is None:
        pieces_df = materialize_and_cleanup(pieces_df)
        expected_pieces = pieces_df.count()
    num_shards = max(1, math.ceil(expected_pieces / shard_pieces))
    shard_col = get_unused_column_name(pieces_df)
    columns = pieces_df.columns

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for batch_group in batch_by_row_count(batches, 2 * shard_pieces):
            table = pa.Table.from_batches(batch_group).select(columns)
            order = pc.sort_indices(
                table, [("doc_id", "ascending"), ("piece", "ascending")]
            ).to_numpy()
            local_ids, offsets = np.empty((2, len(table)), np.int64)
            local_ids[order], offsets[order] = best_fit(
                table["length"].to_numpy()[order], capacity
            )
            global_ids = (num_sequences + local_ids) * num_shards + key[0].as_py()
            yield from table.append_column("sequence_id", [global_ids]).append_column(
                "offset", [offsets]
            ).to_batches()
            num_sequences += local_ids.max() + 1

    output_schema = (
        StructType(list(pieces_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    sharded_df = pieces_df.withColumn(
        shard_col, pmod(xxhash64("doc_id", "piece", "length"), lit(num_shards))
    )
    return sharded_df.groupBy(shard_col).applyInArrow(pack_shard, output_schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .withColumns(
            {"ids": ids, "doc_ids": col("parts.doc_id"), "offsets": col("parts.offset")}
        )
        .drop("parts")
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence ID and offset using best-fit decreasing.

    The best sequence for a piece remains the best for further pieces of that length until it is full. All pieces of
    the same length are therefore placed in one vectorized step, with the same result as placing them one at a time.
    """
    limits = capacity.limits()
    weights = np.array(capacity.weights) / limits.astype(float) ** 2
    residual = np.tile(limits, (len(lengths), 1))
    num_sequences = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for group in np.split(order, run_offsets(lengths[order])[1:-1]):
        demand = capacity.demand(int(lengths[group[0]]))
        candidates = np.flatnonzero(
            residual[: num_sequences + len(group), 0] >= demand[0]
        )
        feasible = candidates[(residual[candidates] >= demand).all(axis=1)]
        ranked = feasible[
            np.argsort(
                (residual[feasible] - demand).astype(float) ** 2 @ weights,
                kind="stable",
            )
        ]
        free_slots = (residual[ranked] // demand).min(axis=1)
        assigned_counts = np.diff(
            np.minimum(lengths_to_offsets(free_slots), len(group))
        )
        sequence_ids[group] = np.repeat(ranked, assigned_counts)
        offsets[group] = (
            limits[0]
            - residual[sequence_ids[group], 0]
            + concat_ranges(0, assigned_counts) * demand[0]
        )
        residual[ranked] -= assigned_counts[:, None] * demand
        num_sequences = max(num_sequences, sequence_ids[group].max() + 1)
    return sequence_ids, offsets
