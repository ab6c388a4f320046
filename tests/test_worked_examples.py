"""Small synthetic test cases with hand-computed results, covering ties, nulls, inclusive bounds and division by zero."""

from datetime import timedelta

import pytest

from ridelens.functions.clock import at
from ridelens.operators import demand, flow, outliers, rankings, service_review
from ridelens.operators.matching import match_stops
from ridelens.operators.roadworks import RoadChange
from ridelens.operators.stop_upkeep import unlisted_stop_clusters
from ridelens.plans import audits, crowding_studies, demand_studies
from ridelens.plans.roadworks_study import roadworks_impact_study
from ridelens.schemas import HOLIDAYS
from ridelens.standards import AFTERNOON_PEAK
from tests.builders import (
    ANNEX_A,
    DUMMY_OUT,
    HUB_A,
    HUB_B,
    LOT,
    MONDAY,
    OTHER,
    TERMINAL,
    ping,
    pings,
    table,
    values,
    visit,
    visits,
)
from tests.comparing import assert_same_rows

TUESDAY, WEDNESDAY, SATURDAY, NEXT_MONDAY = (
    MONDAY + timedelta(days=days) for days in (1, 2, 5, 7)
)


def test_cumulative_flow_skips_bucket_with_null_counts(spark):
    visits_df = visits(
        spark,
        visit(HUB_A, at(8), boardings=10, alightings=1),
        visit(HUB_B, at(8, 30) - 1, boardings=None, alightings=3),
        visit(HUB_A, at(8, 30), boardings=None, alightings=5),
        visit(HUB_A, at(9), boardings=2, alightings=3),
    )
    assert_same_rows(
        flow.cumulative_flow(visits_df).drop("route"),
        [
            ("08:00", 10, 4, 6, 10.0, 2.0, 8.0, 10, 6, 8.0),
            ("08:30", 0, 5, -5, None, 5.0, None, 10, 1, None),
            ("09:00", 2, 3, -1, 2.0, 3.0, -1.0, 12, 0, 7.0),
        ],
    )


def test_peak_bucket_quartile_thresholds_are_inclusive(spark):
    """The upper quartiles of boardings, alightings and absolute net flow are 4, 4 and 3; the lower net quartile is 1."""
    counts = [(1, 1), (2, 5), (3, 4), (4, 2), (9, None)]
    visit_rows = [
        visit(HUB_A, at(hour), boardings=boardings, alightings=alightings)
        for hour, (boardings, alightings) in enumerate(counts)
    ]
    columns = "abs_net", "high_boardings", "high_alightings", "high_net", "low_net"
    assert values(
        flow.peak_buckets(visits(spark, *visit_rows)), *columns, by=["bucket"]
    ) == [
        (0, False, False, False, True),
        (3, False, True, True, False),
        (1, False, True, False, True),
        (2, True, False, False, False),
        (9, True, False, True, False),
    ]


def test_stop_hour_matrix_distinguishes_missing_visit_from_null_count(spark, network):
    visits_df = visits(
        spark,
        *(visit(TERMINAL, at(5, minute), boardings=2) for minute in (0, 59)),
        visit(LOT, at(5), boardings=None),
        visit(ANNEX_A, at(6) - 1, boardings=7),
        visit(ANNEX_A, at(6), boardings=8),
        visit(OTHER, at(6), boardings=9),
    )
    assert values(
        demand.stop_hour_matrix(visits_df, network.profiles),
        "stop_order",
        "stop_role",
        "h05",
        "h06",
    ) == [
        (1, "terminal", 4, None),
        (2, "lot", 0, None),
        (3, "annex_a", None, 8),
        (4, "annex_b", None, None),
        (5, "hub_a", None, None),
        (6, "hub_b", None, None),
    ]


def test_weekday_profile_averages_over_all_dates_of_each_weekday(spark):
    visits_df = visits(
        spark,
        visit(LOT, at(8), boardings=9),
        visit(LOT, at(17), boardings=None, event_date=NEXT_MONDAY),
        visit(LOT, at(8), boardings=4, event_date=TUESDAY),
    )
    assert values(
        demand.weekday_profile(visits_df),
        "weekday",
        "bucket",
        "boardings",
        "days",
        "avg_boardings",
    ) == [
        ("Monday", "08:00", 9, 2, 4.5),
        ("Monday", "17:00", 0, 2, 0.0),
        ("Tuesday", "08:00", 4, 1, 4.0),
    ]


def test_top_runs_count_lot_boardings_from_eight_until_ten_exclusive(spark):
    visits_df = visits(
        spark,
        visit(LOT, at(8), boardings=3, bus_id=2),
        visit(TERMINAL, at(10) - 1, boardings=2, bus_id=2),
        *(
            visit(stop, visit_time, boardings=50)
            for stop, visit_time in [(LOT, at(10)), (LOT, at(8) - 1), (HUB_A, at(9))]
        ),
        visit(LOT, at(9), boardings=5, event_date=TUESDAY),
        visit(LOT, at(9), boardings=5, bus_id=4),
        *(visit(LOT, at(9), boardings=None, bus_id=bus) for bus in range(10, 20)),
    )
    assert values(rankings.top_runs(visits_df), "rank", "bus_id", "boardings") == [
        *[(1, 2, 5), (2, 4, 5), (3, 1, 5)],
        *((rank, rank + 6, 0) for rank in range(4, 11)),
    ]


def test_top_loads_use_inclusive_bounds_and_break_ties_by_latest_date(spark):
    loads = [
        (at(8), 51),
        (at(11) - 1, 75),
        (at(11), 60),
        (at(9), 76),
        (at(9), 50),
        (at(9), None),
    ]
    visit_rows = [visit(LOT, visit_time, max_load=load) for visit_time, load in loads]
    ranked_df = rankings.top_loads(
        visits(spark, *visit_rows, visit(LOT, at(9), max_load=51, event_date=TUESDAY))
    )
    assert values(ranked_df.filter("list_name = 'all'"), "visit_seq", by=["rank"]) == [
        4,
        2,
        3,
        7,
        1,
        5,
    ]
    assert values(
        ranked_df.filter("list_name = 'morning'"), "visit_seq", by=["rank"]
    ) == [2, 7, 1]


def test_outlier_rate_denominator_includes_all_dates_with_hub_visits(spark):
    """For 0, 2, 2, 2, 4, 4, 4, 7 and 8, Q1 is 2 and Q3 is 4, so the upper IQR fence is 7."""
    visits_df = visits(
        spark,
        *(
            visit(HUB_A, at(9), boardings=count, event_date=TUESDAY)
            for count in (0, 2, 2, 2, 4, 4, 4)
        ),
        visit(HUB_A, at(14), boardings=7),
        visit(HUB_A, at(16), boardings=8),
        visit(HUB_B, at(16), boardings=None),
        visit(HUB_B, at(16) + 1, boardings=None),
    )
    flagged_df = outliers.flag_above_fences(
        visits_df,
        "boardings",
        AFTERNOON_PEAK,
        outliers.iqr_fences(visits_df, "boardings"),
    )
    assert values(
        outliers.outlier_rates(flagged_df),
        "stop_role",
        "bucket",
        "visits",
        "outliers",
        "per_day",
    ) == [
        ("all", "all", 3, 1, 0.5),
        ("hub_a", "14:00", 1, 0, 0.0),
        ("hub_a", "16:00", 1, 1, 0.5),
        ("hub_a", "all", 2, 1, 0.5),
        ("hub_b", "16:00", 1, 0, 0.0),
        ("hub_b", "all", 1, 0, 0.0),
    ]


def test_diagonally_adjacent_cells_form_one_unlisted_stop_cluster(spark, network):
    def make_unmatched_ping(cell_row, cell_col, **overrides):
        coordinates = {
            "latitude": (cell_row + 0.5) / 2000,
            "longitude": (cell_col + 0.5) / 2000,
        }
        return ping(LOT, 0, **{"boardings": 1, **coordinates, **overrides})

    adjacent_pings = [make_unmatched_ping(-1, 5, source_row=0)] * 2 + [
        make_unmatched_ping(0, 4),
        make_unmatched_ping(1, 3, event_date=TUESDAY),
    ]
    ignored_pings = [
        make_unmatched_ping(2, 3, boardings=0),
        make_unmatched_ping(0, 0, latitude=0.0, longitude=0.0),
        ping(LOT, 0, boardings=1),
    ]
    clusters_df = unlisted_stop_clusters(
        match_stops(
            pings(spark, *adjacent_pings, make_unmatched_ping(3, 3), *ignored_pings),
            network,
        )
    )
    assert_same_rows(
        clusters_df,
        [
            ("R", -1, 5, 3, 3, 2, 0.00025, 0.00225),
            ("R", 3, 3, 1, 1, 1, 0.00175, 0.00175),
        ],
    )


def test_trend_requires_two_distinct_ridership_values(spark):
    points = {
        "line": [(1, 9), (2, 5), (3, 4)],
        "flat": [(1, 5), (2, 5)],
        "upright": [(2, 4), (2, 6)],
    }
    rows = [
        (name, "2026-03", hour, float(x), float(y))
        for name in points
        for hour, (x, y) in enumerate(points[name])
    ]
    review_df = spark.createDataFrame(
        rows, ["route", "year_month", "hour", "avg_boardings", "median_headway"]
    )
    assert_same_rows(
        service_review.ridership_headway_trend(review_df).drop("year_month"),
        [
            ("line", 3, -2.5, 11.0, -5 / 28**0.5, 2, 0),
            ("flat", 2, 0.0, 5.0, None, 1, 0),
            ("upright", 2, None, None, None, 0, 1),
        ],
    )


@pytest.fixture
def afternoons(spark):
    """Return hub pings with 10, 20 and 39 boardings on Monday afternoon, 40 on Tuesday and 5 on Saturday morning."""
    counts = [(MONDAY, 10), (MONDAY, 20), (MONDAY, 39), (TUESDAY, 40)]
    rows = [
        ping(HUB_A, at(14), event_date=day, boardings=boardings, bus_id=boardings)
        for day, boardings in counts
    ]
    return pings(
        spark, *rows, ping(HUB_A, at(9), event_date=SATURDAY, boardings=5, alightings=1)
    )


def test_crowding_studies_auxiliary_tables(afternoons, network, tmp_path):
    rates_df = crowding_studies.afternoon_crowding_study(afternoons, network, tmp_path)[
        "rates"
    ]
    assert values(rates_df, "visits", "outliers", "per_day") == [(4, 2, 2 / 3)] * 3
    fences_df = crowding_studies.afternoon_fence_study(afternoons, network, tmp_path)[
        "fences"
    ]
    assert_same_rows(fences_df, [("R", "hub_a", 17.5, 39.25, 21.75, 71.875)])


def test_demand_studies_auxiliary_tables(spark, afternoons, network, tmp_path):
    totals_df = demand_studies.hub_peak_study(afternoons, network, tmp_path)[
        "daily_totals"
    ].drop("route")
    assert_same_rows(
        totals_df,
        [
            (MONDAY, "14:00", 69, 0),
            (TUESDAY, "14:00", 40, 0),
            (SATURDAY, "09:00", 5, 1),
        ],
    )
    sample_df = demand_studies.peak_hours_study(
        afternoons, network, tmp_path, MONDAY, SATURDAY
    )["sample"]
    assert_same_rows(sample_df, [("R", 4, MONDAY, TUESDAY, 109, 0, 109, 100.0)])
    holidays_df = table(spark, HOLIDAYS, [{"holiday_date": TUESDAY}] * 2)
    monthly_df = demand_studies.ridership_trends(
        afternoons, network, tmp_path, holidays_df
    )["monthly"]
    assert_same_rows(monthly_df, [("R", "2026-03", 69, 1, 69.0)])


def test_weekend_holiday_counts_as_weekend(spark):
    counts = {MONDAY: 6, TUESDAY: 10, WEDNESDAY: None, SATURDAY: 100}
    visits_df = visits(
        spark,
        *(
            visit(LOT, 0, event_date=day, boardings=boardings)
            for day, boardings in counts.items()
        ),
    )
    daily_df = demand.daily_ridership(visits_df)
    holidays_df = table(
        spark, HOLIDAYS, [{"holiday_date": day} for day in (TUESDAY, TUESDAY, SATURDAY)]
    )
    assert_same_rows(
        demand.service_day_ridership(daily_df, holidays_df),
        [("R", "2026-03", 6, 2, 3.0, 100, 10, 116)],
    )


def test_usage_audit_counts_each_ping_under_first_matching_reason(
    spark, network, tmp_path
):
    cases = [
        {"run_id": None, "bus_id": None},
        {"run_id": 200, "bus_id": None},
        {"run_id": 200},
    ]
    cases += [
        {"bus_id": None, "latitude": None},
        {"latitude": float("nan")},
        {"latitude": 0.0, "longitude": 0.0},
        {},
    ]
    pings_df = pings(
        spark, *(ping(LOT, 0, **overrides) for overrides in cases), ping(DUMMY_OUT, 0)
    )
    tables = audits.ping_usage_audit(pings_df, network, tmp_path)
    assert_same_rows(tables["ping_usage_counts"], [(MONDAY, 8, 1, 2, 1, 1, 1, 1, 1, 1)])
    assert_same_rows(tables["unrouted_runs"], [(200, [MONDAY], 2)])


def test_roadworks_study_auxiliary_tables(spark, network, tmp_path):
    """Two trips depart each hour, at :00 and :20. Each travel time is one minute from the mean for its date and hour."""
    travel_minutes = {
        (MONDAY, 8): (4, 6),
        (MONDAY, 9): (5, 7),
        (WEDNESDAY, 8): (6, 8),
        (WEDNESDAY, 9): (10, 12),
    }
    rows = [
        ping(
            stop,
            at(hour, 20 * trip + offset_minutes),
            event_date=day,
            bus_id=trip,
            run_id=101 + 2 * hour + trip,
        )
        for (day, hour), durations in travel_minutes.items()
        for trip, duration in enumerate(durations)
        for stop, offset_minutes in ((TERMINAL, 0), (HUB_A, duration))
    ]
    tables = roadworks_impact_study(
        pings(spark, *rows), network, tmp_path, RoadChange(MONDAY, TUESDAY, WEDNESDAY)
    )
    expected_terms = [
        ("intercept", 5.0, 1.0),
        ("post", 2.0, 2**0.5),
        ("hour", 1.0, 2**0.5),
        ("post:hour", 3.0, 2.0),
    ]
    assert_same_rows(
        tables["regression"].select("term", "coef", "std_err"), expected_terms
    )
    effects_df = tables["hourly_effects"].select(
        "hour", "p_text", "bar_low", "bar_high", "change_min"
    )
    assert_same_rows(effects_df, [(9, "0.208000", -0.92, 6.92, 5.0)])
    # Headways of 22, 39, 22 and 22, 42, 22 minutes deviate from their medians by 0, 17, 0 and 0, 20, 0.
    variance_test_df = tables["headway_variance_test"].select(
        "hour", "n_before", "n_after", "statistic"
    )
    assert_same_rows(
        variance_test_df, [(-1, 3, 3, 4 * 1.5 / (2 / 3 * (17**2 + 20**2)))]
    )
