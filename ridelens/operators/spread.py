"""Distributions of integer measures: descriptive statistics, box plots and histograms.

Box plots and histograms need group-level statistics to classify a value. Rows are therefore
pre-aggregated to counts per distinct value, and windows run over those counts instead of the raw rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    percentile,
    sequence,
    stddev_samp,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ridelens.functions.aggregates import (
    QUARTILES,
    lower_fence,
    percentiles,
    total,
    upper_fence,
)


def value_counts(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Return the ``count`` of each non-null value in each group."""
    return df.dropna(subset=measure).groupBy(*by, measure).count()


def box_summary(df: DataFrame, measure: str, by: Sequence[str]) -> DataFrame:
    """Compute quartiles, whiskers (the extreme values within Tukey's fences) and the number of outliers."""
    value, count = col(measure), col("count")
    quartiles = percentile(value, list(QUARTILES), count).over(Window.partitionBy(*by))
    quartile_names = ("q1", "median", "q3")
    is_inlier = value.between(
        lower_fence(col("q1"), col("q3")), upper_fence(col("q1"), col("q3"))
    )
    return (
        value_counts(df, measure, by)
        .withColumns(
            {name: quartiles[index] for index, name in enumerate(quartile_names)}
        )
        .groupBy(*by)
        .agg(
            F.sum(count).alias("n"),
            *(F.max(name).alias(name) for name in quartile_names),
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            total(when(~is_inlier, count)).alias("outliers"),
        )
    )


def histogram(
    df: DataFrame, measure: str, by: Sequence[str], bins: int = 30, padding: int = 1
) -> DataFrame:
    """Return counts ``n`` in equal-width bins from each group's minimum to its maximum, which the last bin includes.

    If a group has a single distinct value, its range is extended by ``padding`` on both sides.
    """
    group_window = Window.partitionBy(*by)
    min_value = F.min(measure).over(group_window)
    max_value = F.max(measure).over(group_window)
    margin = when(min_value == max_value, padding).otherwise(0)
    low = col("low")
    span = col("span")
    bin_index = col("bin")
    return (
        value_counts(df, measure, by)
        .withColumns(
            {"low": min_value - margin, "span": max_value - min_value + 2 * margin}
        )
        .groupBy(
            *by,
            low,
            span,
            expr(f"int(least(({measure} - low) * {bins} div span, {bins - 1})) AS bin"),
        )
        .agg(F.sum("count").alias("n"))
        .groupBy(*by, low, span)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("filled"))
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            *by,
            bin_index,
            (low + span * bin_index / bins).alias("from_value"),
            (low + span * (bin_index + 1) / bins).alias("to_value"),
            zeroifnull(try_element_at("filled", bin_index)).alias("n"),
        )
    )


def aggregate_per_measure(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    agg_fn: Callable[[Column], list[Column]],
) -> DataFrame:
    """Apply the same aggregates to each measure, returning one row per group and ``measure``.

    Unpivoting after the aggregation avoids multiplying the input rows by the number of measures.
    """
    wide = df.groupBy(*by).agg(
        *(struct(*agg_fn(col(name).cast("bigint"))).alias(name) for name in measures)
    )
    return wide.unpivot(list(by), list(measures), "measure", "figures").select(
        *by, "measure", "figures.*"
    )


def description(value: Column) -> list[Column]:
    """Return aggregate expressions for count, mean, standard deviation, min, max and exact quartiles."""
    return [
        F.count(value).alias("n"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("min_value"),
        *percentiles(value, q1=0.25, median=0.5, q3=0.75),
        F.max(value).alias("max_value"),
    ]
