"""Readers for the manually maintained CSV files that describe the network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from ridelens.locations import AnyPath
from ridelens.schemas import (
    HOLIDAYS,
    PATTERN_STOPS,
    ROUTE_PROFILES,
    STOP_INVENTORY,
    TEXT,
    schema,
)
from ridelens.sources.csv_dialect import READ_OPTIONS

# The fields used from the headerless pattern file, by zero-based index.
PATTERN_FIELDS = {
    0: "route",
    1: "route_name",
    2: "pattern_no",
    8: "stop_sequence",
    9: "stop_id",
    10: "stop_name",
    16: "longitude",
    17: "latitude",
    19: "direction_code",
}
PATTERN_FIELD_COUNT = 21


def read_pattern_file(spark: SparkSession, path: AnyPath) -> DataFrame:
    """Read the route pattern file and add a one-based ``line_no``, since stop matching depends on record order."""
    names = [
        PATTERN_FIELDS.get(index, f"unused_{index}")
        for index in range(PATTERN_FIELD_COUNT)
    ]
    column_types = {
        name: PATTERN_STOPS[name].dataType if name in PATTERN_STOPS.names else TEXT
        for name in names
    }
    records = spark.read.csv(str(path), schema=schema(**column_types), **READ_OPTIONS)
    if len(records.inputFiles()) > 1:
        raise ValueError(
            f"{path} must be a single file, since the order of its records matters"
        )
    # A single unsplit file is read as one partition, so the generated ids are zero-based record positions.
    return records.withColumn("line_no", monotonically_increasing_id() + 1).select(
        *PATTERN_STOPS.names
    )


def read_stop_inventory(spark: SparkSession, path: AnyPath) -> DataFrame:
    """Read the stop inventory, resolving columns by position and ignoring the header names."""
    return spark.read.csv(str(path), schema=STOP_INVENTORY, header=True, **READ_OPTIONS)


def read_route_profiles(spark: SparkSession, path: AnyPath) -> DataFrame:
    """Read the per-route settings. A malformed line is an error, since it would otherwise silently drop a route."""
    return _read_columns_by_name(spark, path, ROUTE_PROFILES)


def read_holidays(spark: SparkSession, path: AnyPath) -> DataFrame:
    """Read the days without regular service. Dates must be formatted as ``yyyy-MM-dd``."""
    return _read_columns_by_name(spark, path, HOLIDAYS)


def _read_columns_by_name(
    spark: SparkSession, path: AnyPath, expected: StructType
) -> DataFrame:
    """Read the expected columns by header name, ignoring column order, case and extra columns."""
    header = [
        name.lower()
        for name in spark.read.csv(str(path), header=True, **READ_OPTIONS).columns
    ]
    if missing := [name for name in expected.names if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    file_schema = schema(
        **{
            name: expected[name].dataType if name in expected.names else TEXT
            for name in header
        }
    )
    options = {
        **READ_OPTIONS,
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.csv(str(path), schema=file_schema, **options).select(
        *expected.names
    )
