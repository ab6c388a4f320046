"""Queries that compare service before and after a road change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ridelens.operators import bunching, regression, roadworks, spread
from ridelens.operators.roadworks import RoadChange
from ridelens.operators.visits import (
    between_dates,
    labelled_visits,
    materialize_labelled_visits,
)
from ridelens.plans import roadworks_study
from ridelens.queries.inputs import load_pings_and_network
from ridelens.scratch import new_scratch_folder

LANE_CLOSURE = RoadChange(
    start=date(2026, 2, 25), change=date(2026, 3, 26), end=date(2026, 4, 24)
)


def roadworks_impact_study(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Estimate the road change's effect on run times in each hour, relative to the baseline hour."""
    results = roadworks_study.roadworks_impact_study(
        *load_pings_and_network(spark, folder), new_scratch_folder(spark), study
    )
    return results["hourly_effects"]


def segment_run_times(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Return individual run times to and from the hub, before and after the change."""
    return roadworks.segment_run_times(_load_study_visits(spark, folder, study), study)


def run_time_histogram(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Count run times in 30 equal-width bins per leg and period."""
    run_times = segment_run_times(spark, folder, study)
    return roadworks.minutes_histogram(
        run_times, "run_sec", roadworks.PER_LEG_PERIOD, count_as="runs"
    )


def run_time_box_summary(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Compute box plot statistics of run time in seconds, per leg, period and hour."""
    return spread.box_summary(
        segment_run_times(spark, folder, study),
        "run_sec",
        [*roadworks.PER_LEG_PERIOD, "hour"],
    )


def travel_time_before_after(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Build the travel time report for the weeks before and after the change."""
    pings, network = load_pings_and_network(spark, folder)
    return roadworks.travel_time_before_after(
        materialize_labelled_visits(study.split(pings), network), study
    )


def intervention_regression(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Regress run time on period, hour and their interaction for each route and leg."""
    terms = regression.intervention_regression(segment_run_times(spark, folder, study))
    return terms.drop("mean_before", "mean_after")


def hub_headway_histogram(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Count hub headways in 30 equal-width bins per period. High counts in the lowest bins indicate bunching."""
    headways = _hub_headways(spark, folder, study)
    return roadworks.minutes_histogram(
        headways, "headway_sec", roadworks.PER_PERIOD, count_as="headways"
    )


def bunching_cv(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Compute the coefficient of variation of hub headways before and after the change, by hour and overall."""
    return bunching.bunching_cv(_hub_headways(spark, folder, study))


def headway_variance_test(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Test whether the variance of hub headways changed, by hour and overall."""
    test_results = bunching.headway_variance_test(_hub_headways(spark, folder, study))
    return test_results.select(
        "route",
        "hour",
        "n_before",
        "n_after",
        "cv_before",
        "cv_after",
        "statistic",
        "p_value",
    )


def hourly_headway_spread(
    spark: SparkSession, folder: str, study: RoadChange = LANE_CLOSURE
) -> DataFrame:
    """Return the hourly variance test results with each period's mean, variance and standard deviation."""
    test_results = bunching.headway_variance_test(_hub_headways(spark, folder, study))
    return test_results.filter(col("hour") != bunching.ALL_HOURS)


def _hub_headways(spark: SparkSession, folder: str, study: RoadChange) -> DataFrame:
    return roadworks.hub_headways(_load_study_visits(spark, folder, study), study)


def _load_study_visits(
    spark: SparkSession, folder: str, study: RoadChange
) -> DataFrame:
    pings, network = load_pings_and_network(spark, folder)
    return labelled_visits(between_dates(pings, study.start, study.end), network)
