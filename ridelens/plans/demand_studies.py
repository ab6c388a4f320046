"""Demand and service planning studies. Each publishes its tables and returns them keyed by name."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ridelens.functions.clock import in_months
from ridelens.locations import AnyPath
from ridelens.months import Month
from ridelens.operators import (
    crowding,
    demand,
    fleet,
    flow,
    headway,
    quality,
    service_review,
    trips,
)
from ridelens.operators.network import Network, has_role
from ridelens.operators.shaping import PER_ROUTE_MONTH
from ridelens.operators.visits import (
    between_dates,
    service_days_only,
    materialize_labelled_visits,
    stop_visits,
    weekdays_only,
    with_year_month,
)
from ridelens.scratch import materialize, materialize_all, scratch_scope
from ridelens.sources.results import Results, publish, publish_by_month
from ridelens.standards import HUB_ROLES


@scratch_scope()
def monthly_service_review(
    pings: DataFrame,
    network: Network,
    output: AnyPath,
    months: Sequence[Month] | None = None,
) -> Results:
    """Publish the hourly weekday service review and supporting planning tables, computed independently per month."""
    if months is not None:
        pings = pings.filter(in_months(col("event_date"), months))
    keys = PER_ROUTE_MONTH
    visits = with_year_month(materialize_labelled_visits(weekdays_only(pings), network))
    intermediates = {
        "trips": trips.split_into_trips(visits),
        "headways": headway.headway_vs_target(visits, keys),
    }
    all_trips, headways = materialize_all(intermediates).values()
    tables = {
        "hourly_review": service_review.hourly_review(visits, all_trips, headways),
        "demand_profile": demand.demand_profile(visits, by=keys).drop("q1", "q3"),
        "weekday_profile": demand.weekday_profile(visits, keys),
        "stop_hour_matrix": demand.stop_hour_matrix(visits, network.profiles, keys),
        "trip_load_profile": trips.trip_load_profile(
            with_year_month(trips.trip_summary(all_trips)), keys
        ),
        "load_class_matrix": crowding.load_class_matrix(
            with_year_month(crowding.trip_pair_loads(all_trips)), keys
        ),
        "headway_vs_target": headways,
        "volume_fleet_size": fleet.volume_fleet_size(visits, keys),
    }
    return publish_by_month(tables, output, months)


@scratch_scope()
def peak_hours_study(
    pings: DataFrame,
    network: Network,
    output: AnyPath,
    start_date: date,
    end_date: date,
) -> Results:
    """Publish each route's peak, high and off-peak hours, pooling weekdays from ``start_date`` to ``end_date``."""
    visits = materialize_labelled_visits(
        weekdays_only(between_dates(pings, start_date, end_date)), network
    )
    tables = {
        "peak_hours": demand.demand_profile(visits, time="hour"),
        "sample": quality.sample_overview(visits),
    }
    return publish(tables, output)


@scratch_scope()
def hub_peak_study(pings: DataFrame, network: Network, output: AnyPath) -> Results:
    """Publish the required departures per half hour, based on typical and high-demand days at the hub stops."""
    visits = materialize_labelled_visits(pings, network).filter(has_role(*HUB_ROLES))
    daily_totals = flow.daily_bucket_totals(visits)
    tables = {
        "required_buses": fleet.required_buses(flow.typical_day(daily_totals)),
        "daily_totals": daily_totals,
        "peak_buckets": flow.peak_buckets(visits),
        "cumulative_flow": flow.cumulative_flow(visits),
    }
    return publish(tables, output)


@scratch_scope()
def ridership_trends(
    pings: DataFrame, network: Network, output: AnyPath, holidays: DataFrame
) -> Results:
    """Publish boardings per service day and per month, excluding weekends and holidays."""
    daily = materialize(
        demand.daily_ridership(stop_visits(service_days_only(pings, holidays), network))
    )
    return publish(
        {
            "daily": demand.ridership_trends(daily),
            "monthly": demand.ridership_summary(daily),
        },
        output,
    )
