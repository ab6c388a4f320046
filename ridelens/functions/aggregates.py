"""Aggregate and arithmetic expressions that follow the conventions shared by all reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    percentile,
    size,
    struct,
    when,
)

QUARTILES = (0.25, 0.5, 0.75)
IQR_MULTIPLIER = 1.5


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(column), lit(0))


def passenger_totals() -> list[Column]:
    """Sum ``boardings`` and ``alightings``, preserving the column names."""
    return [total(col_name).alias(col_name) for col_name in ("boardings", "alightings")]


def percentiles(
    column: Column | str, *, unit: int = 1, **quantiles: float
) -> list[Column]:
    """Compute exact, linearly interpolated percentiles, divided by ``unit`` and aliased by keyword name.

    All percentiles share one aggregate, which stores a count per distinct value. Use integer inputs
    (riders, seconds) to keep the aggregation buffer small regardless of group size.
    """
    values = percentile(column, list(quantiles.values()))
    return [(values[index] / unit).alias(name) for index, name in enumerate(quantiles)]


def upper_fence(q1: Column, q3: Column) -> Column:
    """Return Tukey's upper fence, above which a value is an outlier."""
    return q3 + IQR_MULTIPLIER * (q3 - q1)


def lower_fence(q1: Column, q3: Column) -> Column:
    return q1 - IQR_MULTIPLIER * (q3 - q1)


def argmax(key: str, value: Column) -> Column:
    """Return the non-null ``key`` with the maximum value, breaking ties by lowest key."""
    return F.min(when(col(key).isNotNull(), struct(-value, col(key))))[key]


def collect_distinct_dates() -> Column:
    """Collect the group's distinct dates. The set size is bounded by the date range, regardless of row count."""
    return collect_set("event_date")


def count_distinct_dates(date_sets: Column) -> Column:
    """Count the distinct dates in an array of ``collect_distinct_dates`` sets."""
    return size(array_distinct(flatten(date_sets))).cast("bigint")


def divide_up(dividend: Column, divisor: Column | int) -> Column:
    """Return the ceiling division of two integers, using decimals to avoid floating-point rounding errors."""
    return ceil(
        dividend.cast("decimal(19,0)") / lit(divisor).cast("decimal(12,0)")
    ).cast("bigint")
