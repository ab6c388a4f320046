"""Generic transformations for reshaping summary tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    explode,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from ridelens.functions.aggregates import count_distinct_dates

PER_ROUTE = ("route",)
PER_ROUTE_MONTH = ("route", "year_month")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def fill_grid(
    summary: DataFrame, by: Sequence[str], key: str, all_keys: Column
) -> DataFrame:
    """Densify a summary to one row per group and value of the array ``all_keys``, with nulls for missing keys.

    ``summary`` must have at most one row per group and key. A row with a null key is only a placeholder
    for its group, which avoids a second scan of the fact table to list the groups.
    """
    measures = [name for name in summary.columns if name not in (*by, key)]
    entry = when(col(key).isNotNull(), struct(key, struct(*measures)))
    return (
        summary.groupBy(*by)
        .agg(map_from_entries(collect_list(entry)).alias("present"))
        .withColumn(key, explode(all_keys))
        .withColumn("measures", try_element_at("present", col(key)))
        .select(*by, key, "measures.*")
    )


def top_ranked(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group costs no more than a small one.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def with_service_days(summary: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace the per-row ``dates`` of a small summary with ``days``, the distinct date count of the whole group."""
    days = count_distinct_dates(collect_set("dates").over(Window.partitionBy(*by)))
    return summary.withColumn("days", days).drop("dates")
