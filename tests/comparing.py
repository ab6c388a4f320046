"""Compare query results as multisets of rows, with a tolerance for floating-point error."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(folder: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    actual_rows, expected_rows = (
        sorted(map(tuple, _collect_rows(data)), key=_sort_key)
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows where {len(expected_rows)} were expected"
    for row, expected_row in zip(actual_rows, expected_rows):
        is_equal = row == expected_row or (
            len(row) == len(expected_row) and all(map(_same_value, row, expected_row))
        )
        assert is_equal, f"got {row}, expected {expected_row}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    expected = connection.sql(sql)
    assert actual.dtypes == [
        (name, SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    expected_rows = expected.fetchall()
    assert expected_rows, "an empty result proves nothing"
    assert_same_rows(actual, expected_rows)


def _collect_rows(data: DataFrame | Iterable[tuple]) -> Iterable[tuple]:
    return data.collect() if isinstance(data, DataFrame) else data


def _sort_key(row: tuple) -> tuple:
    """Sort on non-float values first so that floating-point error does not affect row order."""
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        math.inf if math.isnan(value) else round(value, 7)
        for value in row
        if isinstance(value, float)
    ]


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
