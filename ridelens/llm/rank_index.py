"""A learned index that maps the rank of a boundary in a text to its offset.

Offsets grow almost linearly with rank, so a piecewise linear model with few segments predicts them within a small error
bound. Each residual is stored in one byte, which makes lookups exact (Boffa, Ferragina and Vinciguerra, "A Learned
Approach to Design Compressed Rank/Select Data Structures", 2022). Only integer arithmetic is used.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ridelens.llm.arrays import Ragged, concat_ranges, run_offsets, struct_array

RANK_INDEX = "struct<knots: binary, residuals: binary>"

_KNOT_DTYPE = np.dtype([("rank", "<i4"), ("offset", "<i4")])


@dataclass(frozen=True)
class RankIndex:
    """A batch of per-row indexes, each storing its ``knots`` (segment endpoints) and the ``residuals`` of its ranks."""

    knots: Ragged
    residuals: Ragged

    @classmethod
    def fit(cls, offsets: Ragged, max_error: int) -> "RankIndex":
        """Fit the index, starting with one segment per row and splitting any whose error exceeds ``max_error``.

        A segment is split at its point of maximum error, clamped to its middle half to keep the number of passes
        logarithmic. Each pass is vectorized over the pending segments of all rows. Rows must not be empty.
        """
        if not 0 <= max_error <= np.iinfo(np.int8).max:
            raise ValueError(
                f"a residual must fit one byte, so the error cannot be {max_error}"
            )
        values = offsets.values
        residuals = np.zeros(len(offsets.values), np.int64)
        low, high = offsets.offsets[:-1], offsets.offsets[1:] - 1
        is_knot = np.zeros(len(values), bool)
        is_knot[low] = is_knot[high] = True
        while (has_interior := high - low > 1).any():
            low, high = low[has_interior], high[has_interior]
            points = Ragged.of_lengths(
                concat_ranges(low + 1, high - low - 1), high - low - 1
            )
            endpoints = (
                np.repeat(coord, points.lengths)
                for coord in (low, values[low], high, values[high])
            )
            errors = values[points.values] - _interpolate(points.values, *endpoints)
            residuals[points.values] = errors

            abs_errors = np.abs(errors)
            split_errors = np.maximum(
                np.maximum.reduceat(abs_errors, points.offsets[:-1]), max_error + 1
            )
            peaks = np.flatnonzero(
                abs_errors == np.repeat(split_errors, points.lengths)
            )
            peaks = peaks[run_offsets(points.row_at(peaks))[:-1]]
            low, high = low[points.row_at(peaks)], high[points.row_at(peaks)]
            split_points = points.values[peaks].clip(
                low + (high - low) // 4, high - (high - low) // 4
            )
            is_knot[split_points] = True
            low, high = np.concatenate([low, split_points]), np.concatenate(
                [split_points, high]
            )

        knot_indices = np.flatnonzero(is_knot)
        residuals[knot_indices] = 0
        knots = np.empty(len(knot_indices), _KNOT_DTYPE)
        knots["rank"], knots["offset"] = (
            knot_indices - offsets.offsets[offsets.row_at(knot_indices)],
            values[knot_indices],
        )
        knots_by_row = Ragged(knots, np.searchsorted(knot_indices, offsets.offsets))
        return cls(knots_by_row, Ragged(residuals.astype(np.int8), offsets.offsets))

    @classmethod
    def of_arrow(cls, packed: pa.StructArray) -> "RankIndex":
        knots, residuals = packed.flatten()
        return cls(
            Ragged.of_records(knots, _KNOT_DTYPE),
            Ragged.of_records(residuals, np.dtype(np.int8)),
        )

    def to_arrow(self) -> pa.StructArray:
        return struct_array(
            knots=self.knots.to_binary(), residuals=self.residuals.to_binary()
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of offsets in each row."""
        return self.residuals.lengths

    def predict(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Estimate the offset of each (row, rank) pair by interpolation, without applying residuals."""
        row_starts = self.residuals.offsets
        knot_indices = self.knots.values["rank"] + row_starts[self.knots.rows()]
        offsets = self.knots.values["offset"]
        query_indices = row_starts[rows] + ranks
        left = np.searchsorted(knot_indices, query_indices, side="right") - 1
        right = np.minimum(left + 1, self.knots.offsets[rows + 1] - 1)
        return _interpolate(
            query_indices,
            knot_indices[left],
            offsets[left],
            knot_indices[right],
            offsets[right],
        )

    def lookup(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the exact offset of each (row, rank) pair."""
        return (
            self.predict(rows, ranks)
            + self.residuals.values[self.residuals.offsets[rows] + ranks]
        )


def _interpolate(
    x: np.ndarray, x0: np.ndarray, y0: np.ndarray, x1: np.ndarray, y1: np.ndarray
) -> np.ndarray:
    return y0 + (x - x0) * (y1 - y0) // np.maximum(x1 - x0, 1)
