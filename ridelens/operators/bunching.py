"""Bus bunching: headway variability, and whether it differs between two periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    lit,
    percentile,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_samp,
    when,
)

from ridelens.functions.clock import MINUTE
from ridelens.functions.distributions import f_upper_tail
from ridelens.operators.spread import value_counts

ALL_HOURS = -1
MIN_HOURLY_HEADWAYS = 6

_PERIODS = ("before", "after")
_SAMPLE_KEY = ("route", "period", "hour")


def bunching_cv(headways: DataFrame) -> DataFrame:
    """Compute headway mean, variance and coefficient of variation per route and period, hourly and overall."""
    mean = avg("headway_sec")
    stddev = stddev_samp("headway_sec")
    return (
        _add_all_hours_rows(headways)
        .groupBy(*_SAMPLE_KEY)
        .agg(
            F.count("*").alias("headways"),
            (mean / MINUTE).alias("mean_min"),
            (var_samp("headway_sec") / MINUTE**2).alias("var_min"),
            (stddev / MINUTE).alias("std_min"),
            try_divide(stddev, mean).alias("cv"),
        )
    )


def headway_variance_test(
    headways: DataFrame, min_headways: int = MIN_HOURLY_HEADWAYS
) -> DataFrame:
    """Run the median-centred Levene's test (Brown and Forsythe, 1974) for equal variance before and after.

    Each route gets one row for all hours combined, and one per hour with at least ``min_headways`` in both
    periods. The statistic and p-value are null when the absolute deviations from the median have no variance.
    """
    stat_names = ("n", "mean", "var", "std", "cv")
    period_aggs = (
        F.max(when(col("period") == period, col("sample"))).alias(period)
        for period in _PERIODS
    )
    n_before = col("before.n")
    n_after = col("after.n")
    min_sample_size = when(col("hour") == ALL_HOURS, 1).otherwise(min_headways)
    dof = n_before + n_after - 2
    ss_between = (col("before.distance") - col("after.distance")) ** 2 / (
        1 / n_before + 1 / n_after
    )
    statistic = try_divide(
        dof * ss_between, col("before.distance_squares") + col("after.distance_squares")
    )
    return (
        _sample_statistics(headways)
        .groupBy("route", "hour")
        .agg(*period_aggs)
        .filter((n_before >= min_sample_size) & (n_after >= min_sample_size))
        .select(
            "route",
            "hour",
            *(
                col(f"{period}.{name}").alias(f"{name}_{period}")
                for name in stat_names
                for period in _PERIODS
            ),
            statistic.alias("statistic"),
            f_upper_tail(statistic, dof).alias("p_value"),
        )
    )


def _add_all_hours_rows(headways: DataFrame) -> DataFrame:
    return headways.withColumn("hour", explode(array("hour", lit(ALL_HOURS))))


def _sample_statistics(headways: DataFrame) -> DataFrame:
    """Summarise headways (minutes) and their absolute deviations from the median (seconds) per period and hour.

    The window functions run over value counts, and a sample has at most a few thousand distinct headways.
    """
    sample_window = Window.partitionBy(*_SAMPLE_KEY)
    headway_sec = col("headway_sec")
    abs_deviation = col("distance")
    count = col("count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * count).over(sample_window) / F.sum(count).over(
            sample_window
        )

    def sum_squared_deviations(value: Column, mean_col: str) -> Column:
        return F.sum(count * (value - col(mean_col)) ** 2)

    mean = F.max("mean") / MINUTE
    variance = (
        try_divide(sum_squared_deviations(headway_sec, "mean"), F.sum(count) - 1)
        / MINUTE**2
    )
    return (
        value_counts(_add_all_hours_rows(headways), "headway_sec", _SAMPLE_KEY)
        .withColumn(
            "distance",
            F.abs(
                headway_sec - percentile(headway_sec, 0.5, count).over(sample_window)
            ),
        )
        .withColumns(
            {
                "mean": weighted_mean(headway_sec),
                "mean_distance": weighted_mean(abs_deviation),
            }
        )
        .groupBy(*_SAMPLE_KEY)
        .agg(
            struct(
                F.sum(count).alias("n"),
                mean.alias("mean"),
                variance.alias("var"),
                sqrt(variance).alias("std"),
                try_divide(sqrt(variance), mean).alias("cv"),
                F.max("mean_distance").alias("distance"),
                sum_squared_deviations(abs_deviation, "mean_distance").alias(
                    "distance_squares"
                ),
            ).alias("sample")
        )
    )
