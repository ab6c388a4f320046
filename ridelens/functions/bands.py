"""Labelled integer ranges for binning time of day and passenger load.

The ``value`` and ``clock`` arguments accept a column name or a SQL expression.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_position, col, expr

from ridelens.functions.literals import quoted, string_array_literal


@dataclass(frozen=True)
class Band:
    """A labelled half-open interval ``[start, end)``. None leaves that side unbounded."""

    label: str
    start: int | None
    end: int | None
    target_min: int | None = None

    def holds(self, value: str) -> str:
        """Build a SQL predicate that checks whether the value is in the band."""
        bounds = {">=": self.start, "<": self.end}
        return " AND ".join(
            f"{value} {op} {bound}" for op, bound in bounds.items() if bound is not None
        )


def assign_band(value: str, bands: Sequence[Band]) -> Column:
    """Return the label of the first band containing the value. Bands may have gaps; unmatched values return null."""
    return _map_bands(value, bands, (quoted(band.label) for band in bands))


def get_headway_target(clock: str, bands: Sequence[Band]) -> Column:
    """Return the headway target, in minutes, of the first band containing the time of day."""
    return _map_bands(clock, bands, (band.target_min for band in bands))


def band_labels(bands: Sequence[Band]) -> Column:
    return string_array_literal(band.label for band in bands)


def band_order(bands: Sequence[Band]) -> Column:
    """Return ``band_order``, the 1-based sort position of the row's ``band`` in reports."""
    return (
        array_position(band_labels(bands), col("band")).cast("int").alias("band_order")
    )


def count_per_band(value: str, bands: Sequence[Band]) -> list[Column]:
    """Return one count aggregate per band, aliased to the band's label."""
    return [expr(f"count_if({band.holds(value)}) AS `{band.label}`") for band in bands]


def _map_bands(value: str, bands: Sequence[Band], results: Iterable[object]) -> Column:
    when_clauses = " ".join(
        f"WHEN {band.holds(value)} THEN {result}"
        for band, result in zip(bands, results)
    )
    return expr(f"CASE {when_clauses} END")
