"""Tests for headways, hub pairs, capacity, travel time, trips and fleet sizing against hand-computed results."""

from datetime import timedelta

import pytest

from ridelens.functions.clock import at
from ridelens.operators import (
    capacity,
    compliance,
    fleet,
    flow,
    headway,
    outliers,
    spread,
    travel_time,
    trips,
)
from ridelens.operators.pairing import merge_stop_pairs
from ridelens.standards import AFTERNOON_PEAK
from tests.builders import (
    ANNEX_A,
    ANNEX_B,
    HUB_A,
    HUB_B,
    LOT,
    MONDAY,
    TERMINAL,
    values,
    visit,
    visits,
)

TUESDAY = MONDAY + timedelta(days=1)


def test_headway_report_excludes_service_gaps_and_includes_empty_bands(spark):
    arrivals = visits(
        spark, *(visit(TERMINAL, at(6, minute)) for minute in (10, 12, 15, 20, 42))
    )
    report = values(
        headway.headway_report(arrivals),
        "headways",
        "met",
        "p50",
        "p75",
        "p90",
        by=["band_order"],
    )
    assert report.pop(1) == pytest.approx((3, 2 / 3, 3, 4, 4.6))
    assert report == [(0, None, None, None, None)] * 6


def test_hour_after_midnight_belongs_to_previous_service_date(spark):
    visits_df = visits(
        spark,
        visit(LOT, at(23, 58)),
        *(visit(LOT, at(0, minute), event_date=TUESDAY) for minute in (3, 8))
    )
    assert values(
        headway.headways(visits_df), "headway_min", "service_date", "service_hour"
    ) == [(5, MONDAY, 24)]


def test_headways_compare_time_of_day_across_service_dates_within_month(spark):
    later_date = MONDAY + timedelta(days=9)
    next_month = MONDAY + timedelta(days=30)
    visits_df = visits(
        spark,
        visit(LOT, at(6, 20)),
        visit(LOT, at(6, 23), event_date=later_date),
        visit(LOT, at(6, 25), event_date=next_month),
    )
    assert values(headway.headways(visits_df), "event_date", "headway_sec") == [
        (later_date, 180)
    ]
    compliance_df = compliance.daily_compliance(
        compliance.daily_stop_summaries(visits_df)
    )
    assert values(compliance_df, "event_date", "band", "met") == [
        (later_date, "6-7a", 1.0)
    ]


@pytest.mark.parametrize(
    ("second_arrival", "between", "expected"),
    [
        (at(16, 5), [], [(True, 35, 720)]),
        (at(16, 5, 1), [], [(False, 20, 60), (False, 15, 119)]),
        (
            at(16, 5),
            [visit(LOT, at(16), bus_id=2)],
            [(False, 20, 60), (False, 15, 120)],
        ),
    ],
)
def test_hub_visits_merge_only_when_adjacent_and_within_time_limit(
    spark, second_arrival, between, expected
):
    first = visit(HUB_A, at(15, 55), departure=at(15, 56), boardings=20)
    second = visit(HUB_B, second_arrival, departure=at(16, 7), boardings=15)
    hub_visits = merge_stop_pairs(visits(spark, first, *between, second)).filter(
        "stop_id = 999"
    )
    assert (
        values(hub_visits, "fused", "boardings", "dwell_sec", by=["arrival"])
        == expected
    )


def test_only_counts_above_threshold_from_faulty_counter_are_suspect(spark):
    counts = [(13, 60), (13, 61), (13, None), (14, 61)]
    merged_df = merge_stop_pairs(
        visits(
            spark, *(visit(HUB_A, at(6), bus_id=bus, boardings=n) for bus, n in counts)
        )
    )
    assert values(capacity.suspect_counts(merged_df), "bus_id", "boardings") == [
        (13, 61)
    ]
    assert sum(values(capacity.capacity_report(merged_df), "loops")) == 3


def test_capacity_report_counts_loops_by_load_class_and_band(spark):
    loops = [visit(HUB_A, at(6), alightings=load) for load in (30, 31, 50, 51, 65, 66)]
    report = capacity.capacity_report(
        merge_stop_pairs(visits(spark, visit(HUB_A, at(4)), *loops))
    )
    rows = values(
        report, "loops", "p0_30", "p31_50", "p51_65", "p66_plus", by=["band_order"]
    )
    assert rows.pop(1) == (6, 1, 2, 2, 1)
    assert rows == [(0, 0, 0, 0, 0)] * 6


def test_travel_minutes_round_half_even_to_one_decimal(spark):
    arrivals = [
        (TERMINAL, at(7)),
        (HUB_A, at(7, 6, 15)),
        (HUB_B, at(7, 9)),
        (TERMINAL, at(7, 16, 9)),
    ]
    visits_df = visits(spark, *(visit(*arrival) for arrival in arrivals))
    report = travel_time.travel_time_report(
        travel_time.leg_run_times(merge_stop_pairs(visits_df))
    )
    assert values(report, "band", "loops", "inbound_min", "outbound_min") == [
        ("7-10a", 1, 6.2, 7.2)
    ]


def test_trip_segmentation_resets_seen_stops_for_each_trip(spark):
    stops = [TERMINAL, LOT, TERMINAL, ANNEX_A, LOT, ANNEX_B, TERMINAL, TERMINAL, LOT]
    trips_df = trips.split_into_trips(
        visits(
            spark, *(visit(stop, at(8, minute)) for minute, stop in enumerate(stops))
        )
    )
    assert values(trips.explode_trip_visits(trips_df), "trip_no", by=["arrival"]) == [
        0,
        0,
        1,
        1,
        1,
        1,
        2,
        3,
        3,
    ]
    assert values(trips.trip_summary(trips_df), "is_complete", by=["trip_no"]) == [
        False,
        True,
        False,
        False,
    ]


def test_outlier_context_includes_next_hub_visit(spark):
    normal_visits = [
        visit(HUB_A, at(15, count), boardings=count) for count in (1, 2, 3, 4)
    ]
    outlier_visit = visit(HUB_A, at(15, 30), boardings=100)
    df = visits(
        spark,
        *normal_visits,
        outlier_visit,
        visit(HUB_B, at(15, 32)),
        visit(HUB_B, at(15, 50))
    )
    flagged_df = outliers.flag_above_fences(
        df, "boardings", AFTERNOON_PEAK, outliers.iqr_fences(df, "boardings")
    )
    assert values(
        outliers.outliers_in_context(flagged_df),
        "visit_seq",
        "fence",
        "is_outlier",
        "follows_outlier",
    ) == [
        (5, 7, True, False),
        (6, 0, False, True),
    ]


def test_single_value_histogram_is_centred_on_value(spark):
    bins = spread.histogram(
        visits(spark, visit(LOT, 0, boardings=5)), "boardings", ["route"], bins=2
    )
    assert values(bins, "from_value", "to_value", "n") == [(4, 5, 0), (5, 6, 1)]


def test_required_buses_increase_when_demand_exceeds_planned_load(spark):
    demand = visits(
        spark,
        *(
            visit(HUB_A, at(hour), boardings=riders)
            for hour, riders in enumerate((0, 51, 52))
        )
    )
    fleet_sizes = fleet.required_buses(
        flow.typical_day(flow.daily_bucket_totals(demand))
    )
    assert values(fleet_sizes, "required_buses", "headway_min", by=["bucket"]) == [
        (0, 30),
        (1, 30),
        (2, 15),
    ]
