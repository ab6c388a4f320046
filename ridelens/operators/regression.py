"""Estimate run time changes with an OLS regression of run minutes on period, hour and their interaction.

The model is saturated (one parameter per period and hour), so the fitted values are the cell means and every
coefficient is a difference of means. A single aggregation therefore fits all routes and legs at once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    format_string,
    inline,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from ridelens.functions.clock import MINUTE
from ridelens.functions.distributions import t_critical, t_two_sided

ERROR_BAR_WIDTH = 1.96
MIN_DISPLAYED_P_VALUE = 0.000001

_MODEL_KEY = ("route", "leg")


def intervention_regression(
    run_times: DataFrame, confidence: float = 0.95
) -> DataFrame:
    """Return the coefficient, standard error, t-value, p-value and confidence interval per route, leg and term.

    The earliest hour is the baseline and has the terms ``intercept`` and ``post``; every other hour has
    ``hour`` and ``post:hour``. Hours observed in only one period cannot be compared and are excluded.
    Inferential statistics are null if the residual variance is zero. Each row also has its hour's two period means.
    """
    model_window = Window.partitionBy(*_MODEL_KEY)
    degrees_of_freedom = F.sum(col("before.n") + col("after.n") - 2).over(model_window)
    residual_sum_squares = F.sum(
        col("before.squared_error") + col("after.squared_error")
    ).over(model_window)
    fitted = _cell_statistics(run_times).withColumns(
        {
            "base": min_by(struct("hour", "before", "after"), "hour").over(
                model_window
            ),
            "df": degrees_of_freedom,
            "variance": when(
                residual_sum_squares > 0,
                try_divide(residual_sum_squares, degrees_of_freedom),
            ),
        }
    )
    # The critical value is expensive and constant within a model, so compute it only on the baseline row.
    is_baseline = col("hour") == col("base.hour")
    fitted = fitted.withColumn(
        "critical", when(is_baseline, t_critical(col("df"), confidence))
    )

    coef = col("coef")
    std_err = sqrt(col("variance") * col("weight"))
    margin = col("critical") * std_err
    return (
        fitted.withColumn("critical", F.max("critical").over(model_window))
        .select("*", inline(_regression_terms(is_baseline)))
        .select(
            *_MODEL_KEY,
            "term",
            "hour",
            coef,
            "df",
            std_err.alias("std_err"),
            (coef / std_err).alias("t_value"),
            t_two_sided(coef / std_err, col("df")).alias("p_value"),
            (coef - margin).alias("ci_low"),
            (coef + margin).alias("ci_high"),
            col("before.mean").alias("mean_before"),
            col("after.mean").alias("mean_after"),
        )
    )


def hourly_effects(regression: DataFrame) -> DataFrame:
    """Return the interaction terms with error bars and formatted p-values for plotting.

    ``coef`` is the hour's change minus the baseline hour's change; ``change_min`` is the hour's own change.
    """
    coef, p_value = col("coef"), col("p_value")
    margin = ERROR_BAR_WIDTH * col("std_err")
    p_text = when(p_value > MIN_DISPLAYED_P_VALUE, format_string("%.6f", p_value)).when(
        p_value <= MIN_DISPLAYED_P_VALUE, f"<{MIN_DISPLAYED_P_VALUE:.6f}"
    )
    return regression.filter(col("term") == "post:hour").select(
        *_MODEL_KEY,
        "hour",
        coef,
        "std_err",
        p_value,
        p_text.alias("p_text"),
        (coef - margin).alias("bar_low"),
        (coef + margin).alias("bar_high"),
        "mean_before",
        "mean_after",
        (col("mean_after") - col("mean_before")).alias("change_min"),
    )


def _cell_statistics(run_times: DataFrame) -> DataFrame:
    """Compute each period's count, mean and squared error in minutes, per model and hour observed in both periods."""

    def aggregate_period(period: str) -> Column:
        run_sec = when(col("period") == period, col("run_sec"))
        # Merging partial variances of identical values can leave floating-point error, so force zero in that case.
        variance = when(F.min(run_sec) < F.max(run_sec), var_pop(run_sec)).otherwise(0)
        return struct(
            count(run_sec).alias("n"),
            (avg(run_sec) / MINUTE).alias("mean"),
            (variance * count(run_sec) / MINUTE**2).alias("squared_error"),
        ).alias(period)

    cells = run_times.groupBy(*_MODEL_KEY, "hour").agg(
        aggregate_period("before"), aggregate_period("after")
    )
    return cells.filter((col("before.n") > 0) & (col("after.n") > 0))


def _regression_terms(is_baseline: Column) -> Column:
    """Build an hour's two terms. Each adds and subtracts cell means, so its variance is the sum of their variances."""

    def build_contrast(
        term: str, positive_cells: list[str], negative_cells: list[str]
    ) -> Column:
        positive_sum, negative_sum = (
            sum(col(f"{cell}.mean") for cell in cells)
            for cells in (positive_cells, negative_cells)
        )
        weight = sum(1 / col(f"{cell}.n") for cell in positive_cells + negative_cells)
        return struct(
            lit(term).alias("term"),
            (positive_sum - negative_sum).alias("coef"),
            weight.alias("weight"),
        )

    baseline_terms = array(
        build_contrast("intercept", ["before"], []),
        build_contrast("post", ["after"], ["before"]),
    )
    hour_terms = array(
        build_contrast("hour", ["before"], ["base.before"]),
        build_contrast("post:hour", ["after", "base.before"], ["before", "base.after"]),
    )
    return when(is_baseline, baseline_terms).otherwise(hour_terms)
