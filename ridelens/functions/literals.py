"""Helpers for building SQL literals."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal in a single JVM call; ``lit`` needs several calls per element."""
    return expr(f"array({', '.join(map(quoted, values))})")
