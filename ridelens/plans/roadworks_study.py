"""Assess whether, and in which hours, a road change affected run times and bunching."""

from pyspark.sql import DataFrame

from ridelens.locations import AnyPath
from ridelens.operators import bunching, regression, roadworks
from ridelens.operators.network import Network
from ridelens.operators.roadworks import RoadChange
from ridelens.operators.visits import materialize_labelled_visits
from ridelens.scratch import materialize_all, scratch_scope
from ridelens.sources.results import Results, publish


@scratch_scope()
def roadworks_impact_study(
    pings: DataFrame, network: Network, output: AnyPath, road_change: RoadChange
) -> Results:
    """Publish the travel times, the regression for both legs and the bunching tests, and return them keyed by name."""
    visits = materialize_labelled_visits(road_change.split(pings), network)
    intermediates = {
        "regression": regression.intervention_regression(
            roadworks.segment_run_times(visits, road_change)
        ),
        "headways": roadworks.hub_headways(visits, road_change),
    }
    regression_terms, headways = materialize_all(intermediates).values()
    tables = {
        "hourly_effects": regression.hourly_effects(regression_terms),
        "regression": regression_terms,
        "travel_time_before_after": roadworks.travel_time_before_after(
            visits, road_change
        ),
        "bunching_cv": bunching.bunching_cv(headways),
        "headway_variance_test": bunching.headway_variance_test(headways),
    }
    return publish(tables, output)
