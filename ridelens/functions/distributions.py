"""Tail probabilities and quantiles of Student's t, evaluated in the JVM.

The special functions come from Apache Commons Math, which ships with Spark. They are called via
reflection, which is fine for small tables of test results but would be slow on fact tables.
"""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    exp,
    lit,
    log1p,
    reflect,
    sequence,
    sqrt,
    try_divide,
    when,
)

_BETA_JAVA_CLASS = "org.apache.commons.math3.special.Beta"
_NEWTON_STEPS = 16


def f_upper_tail(statistic: Column, df: Column) -> Column:
    """Return the upper-tail probability of the F(1, df) distribution, or null if the statistic is null."""
    half = lit(0.5)
    # For a tiny statistic, df / (df + statistic) rounds to 1 in floating point, so use the complement instead.
    via_complement = 1 - _call_beta_function(
        "regularizedBeta", try_divide(statistic, df + statistic), half, df / 2
    )
    direct_tail = _call_beta_function(
        "regularizedBeta", try_divide(df, df + statistic), df / 2, half
    )
    return when(statistic < 1, via_complement).when(statistic >= 1, direct_tail)


def t_two_sided(t_value: Column, df: Column) -> Column:
    """Return the two-sided p-value of a t statistic."""
    return f_upper_tail(t_value * t_value, df)


def t_critical(df: Column, confidence: float = 0.95) -> Column:
    """Return the two-sided critical t value for the confidence level, or null unless ``df`` is positive.

    Newton's method starts at the normal quantile, which is always an underestimate. The tail is convex,
    so the iterations converge from below without overshooting.
    """
    alpha = 1 - confidence

    def newton_step(estimate: Column, _: Column) -> Column:
        return estimate + (t_two_sided(estimate, df) - alpha) / (
            2 * _t_density(estimate, df)
        )

    initial_estimate = lit(NormalDist().inv_cdf(1 - alpha / 2))
    return when(
        df > 0,
        aggregate(sequence(lit(1), lit(_NEWTON_STEPS)), initial_estimate, newton_step),
    )


def _t_density(t_value: Column, df: Column) -> Column:
    log_kernel = -(df + 1) / 2 * log1p(t_value * t_value / df)
    return exp(log_kernel - _call_beta_function("logBeta", df / 2, lit(0.5))) / sqrt(df)


def _call_beta_function(method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    return reflect(lit(_BETA_JAVA_CLASS), lit(method_name), *double_args).cast("double")
