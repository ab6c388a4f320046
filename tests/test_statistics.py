"""Check results with no SQL equivalent by brute force: a design matrix, numerical integration and exact counts."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from ridelens.operators import bunching, fleet, regression
from ridelens.queries import fleet as fleet_queries
from ridelens.queries import roadworks, service
from ridelens.queries.definitions import build_query_sql
from ridelens.schemas import INT, TEXT, schema
from tests.builders import table, values
from tests.comparing import assert_same_rows, connect

RUN_TIMES_SCHEMA = schema(route=TEXT, leg=TEXT, period=TEXT, hour=INT, run_sec=INT)
NODES, WEIGHTS = np.polynomial.legendre.leggauss(200)


def t_two_sided_p_value(t_value: float, df: int) -> float:
    """Integrate the t density for a two-sided p-value. Substituting t = sqrt(df) tan(angle) gives a power of cosine."""

    def integrate_from(start: float) -> float:
        half_width = (math.pi / 2 - start) / 2
        return (
            half_width * WEIGHTS @ np.cos(start + half_width * (NODES + 1)) ** (df - 1)
        )

    return float(
        integrate_from(math.atan(abs(t_value) / math.sqrt(df))) / integrate_from(0)
    )


def t_critical_value(df: int) -> float:
    low, high = 0.0, 20.0
    while high - low > 1e-13:
        middle = (low + high) / 2
        low, high = (
            (middle, high) if t_two_sided_p_value(middle, df) > 0.05 else (low, middle)
        )
    return low


def fit_reference_ols(runs: list[tuple[str, int, int]]) -> list[tuple]:
    hours = sorted(
        set.intersection(
            *(
                {hour for period, hour, _ in runs if period == label}
                for label in ("before", "after")
            )
        )
    )
    if not hours:
        return []
    post, hour, minutes = np.array(
        [
            (period == "after", hour, sec / 60)
            for period, hour, sec in runs
            if hour in hours
        ]
    ).T
    design = {("intercept", hours[0]): np.ones_like(post), ("post", hours[0]): post}
    for level in hours[1:]:
        design |= {
            ("hour", level): 1.0 * (hour == level),
            ("post:hour", level): post * (hour == level),
        }
    matrix = np.column_stack(list(design.values()))
    coefs = np.linalg.lstsq(matrix, minutes)[0]
    df = len(minutes) - len(design)
    squared_error = np.sum((minutes - matrix @ coefs) ** 2)
    if squared_error < 1e-12:
        return [
            (*term, float(coef), df, *[None] * 5) for term, coef in zip(design, coefs)
        ]
    std_errors = np.sqrt(np.diag(np.linalg.inv(matrix.T @ matrix)) * squared_error / df)
    t_crit = t_critical_value(df)
    return [
        (
            *term,
            coef,
            df,
            se,
            coef / se,
            t_two_sided_p_value(coef / se, df),
            coef - t_crit * se,
            coef + t_crit * se,
        )
        for term, coef, se in zip(design, coefs.tolist(), std_errors.tolist())
    ]


def compute_reference_levene(before: list[int], after: list[int]) -> tuple:
    deviations = [
        np.abs(np.array(sample) - np.median(sample)) for sample in (before, after)
    ]
    df = len(before) + len(after) - 2
    ss_between = sum(
        len(group) * (group.mean() - np.concatenate(deviations).mean()) ** 2
        for group in deviations
    )
    ss_within = sum(np.sum((group - group.mean()) ** 2) for group in deviations)
    cvs = [
        float(np.std(sample, ddof=1) / np.mean(sample)) if len(sample) > 1 else None
        for sample in (before, after)
    ]
    result = (
        (
            float(df * ss_between / ss_within),
            t_two_sided_p_value(math.sqrt(df * ss_between / ss_within), df),
        )
        if ss_within
        else (None, None)
    )
    return len(before), len(after), *cvs, *result


def create_run_times_df(spark, minutes: dict[tuple[str, int], list[int]]):
    rows = (
        (period, hour, 60 * value)
        for (period, hour), sample in minutes.items()
        for value in sample
    )
    return table(
        spark,
        RUN_TIMES_SCHEMA,
        (dict(zip(RUN_TIMES_SCHEMA.names, ("R", "inbound", *row))) for row in rows),
    )


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_regression_matches_reference_ols(spark, folder):
    runs = defaultdict(list)
    run_times = connect(folder).sql(build_query_sql("segment_run_times"))
    for route, leg, *run in run_times.project(
        "route, leg, period, hour, run_sec"
    ).fetchall():
        runs[route, leg].append(run)
    expected = [
        (*model_key, *term)
        for model_key, sample in runs.items()
        for term in fit_reference_ols(sample)
    ]
    assert any(term[-1] is not None for term in expected)
    assert_same_rows(roadworks.intervention_regression(spark, str(folder)), expected)


def test_hourly_effect_is_relative_to_baseline_hour(spark):
    minutes = {("before", 5): [9], ("before", 6): [4, 6], ("before", 7): [6, 8]}
    minutes |= {("after", 6): [5, 7], ("after", 7): [10, 12]}
    effects = regression.hourly_effects(
        regression.intervention_regression(create_run_times_df(spark, minutes))
    )
    assert_same_rows(
        effects,
        [("R", "inbound", 7, 3.0, 2.0, 0.208, "0.208000", -0.92, 6.92, 7.0, 11.0, 4.0)],
    )


def test_tiny_p_value_is_formatted_as_upper_bound(spark):
    minutes = {key: [4, 5] * 20 for key in product(("before", "after"), (6, 7))} | {
        ("after", 7): [14, 15] * 20
    }
    effects = regression.hourly_effects(
        regression.intervention_regression(create_run_times_df(spark, minutes))
    )
    assert values(effects, "p_text") == ["<0.000001"]


@pytest.mark.parametrize("copies", [1, 3])
def test_inference_statistics_are_null_without_residual_variance(spark, copies):
    minutes = {("before", 6): [4] * copies, ("after", 6): [7] * copies}
    terms = regression.intervention_regression(create_run_times_df(spark, minutes))
    assert values(terms, "term", "coef", "std_err", "p_value", "ci_low") == [
        ("intercept", 4, None, None, None),
        ("post", 3, None, None, None),
    ]


def test_floating_point_error_from_partial_aggregation_is_not_treated_as_variance(
    spark,
):
    constant_run_times = spark.range(0, 29_400, numPartitions=3).selectExpr(
        "string(id % 100) AS route",
        "'inbound' AS leg",
        "if(id div 100 % 2 = 0, 'before', 'after') AS period",
        "6 AS hour",
        "int(200 + id % 100) AS run_sec",
    )
    assert (
        regression.intervention_regression(constant_run_times)
        .dropna(subset="std_err")
        .isEmpty()
    )


def test_variance_test_matches_reference_levene(spark, folder):
    samples = defaultdict(lambda: {"before": [], "after": []})
    for route, period, hour, headway in (
        connect(folder).sql(build_query_sql("hub_headways")).fetchall()
    ):
        for key in (hour, -1):
            samples[route, key][period].append(headway)
    expected = [
        (route, hour, *compute_reference_levene(**samples_by_period))
        for (route, hour), samples_by_period in samples.items()
        if min(map(len, samples_by_period.values())) > (0 if hour == -1 else 5)
    ]
    assert any(row[1] != -1 for row in expected)
    assert_same_rows(roadworks.headway_variance_test(spark, str(folder)), expected)


def test_hourly_headway_spread_matches_bunching_cv(spark, awkward_folder):
    after_df = roadworks.hourly_headway_spread(spark, str(awkward_folder)).select(
        "route",
        "hour",
        *(f"{name}_after" for name in ("n", "mean", "var", "std", "cv")),
    )
    expected = (
        roadworks.bunching_cv(spark, str(awkward_folder))
        .filter("period = 'after'")
        .drop("period")
    )
    assert_same_rows(after_df, expected.join(after_df, ["route", "hour"], "left_semi"))


@pytest.mark.parametrize(
    ("before", "after", "statistic"),
    [([1, 2, 3], [2, 4, 6], 0.8), ([1, 2], [2, 9], None)],
)
def test_variance_statistic_matches_hand_computed_value(
    spark, before, after, statistic
):
    minutes = {("before", 6): before, ("after", 6): after}
    headways = create_run_times_df(spark, minutes).withColumnRenamed(
        "run_sec", "headway_sec"
    )
    assert_same_rows(
        bunching.headway_variance_test(headways).select("hour", "statistic"),
        [(-1, statistic)],
    )


def test_approx_percentiles_are_within_rank_error(spark, sample_folder):
    samples = defaultdict(list)
    headways = connect(sample_folder).sql(build_query_sql("headways"))
    for *key, minutes in headways.project(
        "route, stop_id, service_hour, headway_min"
    ).fetchall():
        samples[tuple(key)].append(minutes)
    estimates = service.approx_headway_percentiles(spark, str(sample_folder)).collect()
    assert {row[:3]: row.headways for row in estimates} == {
        key: len(sample) for key, sample in samples.items()
    }
    for row in estimates:
        sorted_sample = sorted(samples[row[:3]])
        n = row.headways
        for quantile, estimate in zip((0.5, 0.75, 0.9), row[4:]):
            low = max(math.floor((quantile - 0.01) * n), 1)
            high = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert sorted_sample[low - 1] <= estimate <= sorted_sample[high - 1]


def test_approx_fleet_counts_are_close_to_exact_counts(spark, folder):
    exact_counts = connect(folder).sql(
        f"""SELECT route, coalesce(month, 'all'), count(*), count(DISTINCT bus_id), count(DISTINCT run_id),
                   count(DISTINCT (event_date, run_id, trip_id)) FILTER (trip_id IS NOT NULL)
            FROM (SELECT *, strftime(event_date, '%Y-%m') AS month FROM ({build_query_sql("route_pings")}))
            GROUP BY route, ROLLUP (month)"""
    )
    estimates = sorted(fleet_queries.approx_fleet_counts(spark, str(folder)).collect())
    for estimate, expected in zip(
        estimates, sorted(exact_counts.fetchall()), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_fleet_sketches_are_accurate_at_high_cardinality(spark):
    pings_df = spark.range(400_000).selectExpr(
        "'R' AS route",
        "date_add('2026-01-01', int(id % 80)) AS event_date",
        "id div 3 AS bus_id",
        "id AS run_id",
        "'1' AS trip_id",
    )
    totals = fleet.approx_fleet_counts(pings_df).filter("year_month = 'all'").first()
    assert (totals.buses, totals.runs, totals.trips) == pytest.approx(
        (133_334, 400_000, 400_000), rel=0.03
    )
