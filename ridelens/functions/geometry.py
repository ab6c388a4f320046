"""Planar geometry on ``latitude`` and ``longitude``, as SQL expressions.

Stops are only metres wide, so the earth's curvature is ignored and distances are in degrees.
"""

from dataclasses import dataclass


def has_position() -> str:
    """Build a predicate for finite coordinates. It also rejects NaN, which Spark orders above all numbers."""
    return "abs(latitude) < double('inf') AND abs(longitude) < double('inf')"


def planar_distance(delta_lat: str, delta_lon: str) -> str:
    """Build SQL for the Euclidean distance given latitude and longitude offsets."""
    return f"sqrt(({delta_lat}) * ({delta_lat}) + ({delta_lon}) * ({delta_lon}))"


@dataclass(frozen=True)
class Grid:
    """A spatial grid of square cells that turns a proximity search into an equi-join."""

    cells_per_degree: float

    def cell(self, coordinate: str) -> str:
        return f"floor(({coordinate}) * {self.cells_per_degree}d)"

    def home_cell(self) -> list[str]:
        """Build ``cell_lat`` and ``cell_lon`` expressions for the cell containing the row's position."""
        return [
            f"{self.cell('latitude')} AS cell_lat",
            f"{self.cell('longitude')} AS cell_lon",
        ]

    def cells_within(self, radius: float) -> list[str]:
        """Build ``cell_lat`` and ``cell_lon`` explode expressions covering all cells within ``radius`` of the row."""
        padded = (
            radius * 1.001
        )  # Pad the radius so floating-point error at a cell boundary cannot drop a match.
        return [
            f"explode(sequence({self.cell(f'{axis} - {padded}d')}, {self.cell(f'{axis} + {padded}d')})) AS {name}"
            for axis, name in (("latitude", "cell_lat"), ("longitude", "cell_lon"))
        ]
