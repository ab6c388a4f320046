"""Tests for transforming raw records into stop visits, with hand-computed expected results."""

from datetime import timedelta

from ridelens.functions.clock import at
from ridelens.operators.cleaning import clean_pings, reject_counts
from ridelens.operators.matching import match_stops
from ridelens.operators.visits import sessionize_pings, stop_visits
from tests.builders import (
    ANNEX_B,
    DUMMY_IN,
    DUMMY_OUT,
    LOT,
    MONDAY,
    TERMINAL,
    ping,
    pings,
    raw_record,
    raw_records,
    values,
)

RAW_TIMESTAMP = "260302080000"


def test_boardings_are_null_unless_both_door_counts_are_valid(spark):
    door_counts = [("3", "2"), ("3", ""), ("x", "1")]
    records = (
        raw_record(
            RAW_TIMESTAMP, stop_front_door_entry=front, stop_back_door_entry=back
        )
        for front, back in door_counts
    )
    raw_df = raw_records(spark, *records)
    assert values(clean_pings(raw_df), "boardings", by=["source_row"]) == [
        5,
        None,
        None,
    ]


def test_each_record_is_valid_or_has_one_reject_reason(spark):
    raw_df = raw_records(
        spark,
        raw_record(RAW_TIMESTAMP, event_type="16"),
        raw_record(
            RAW_TIMESTAMP,
            run_id=None,
            dest_sign_route_text=" ",
            stop_back_door_exit="ERR",
        ),
        raw_record("bad"),
        raw_record("000101000000"),
        raw_record("bad", event_type="17"),
        raw_record("bad", event_type=""),
        raw_record("bad", run_id="x", dest_sign_route_text=""),
    )
    assert values(clean_pings(raw_df), "source_row") == [1, 2, 3, 4]
    assert tuple(reject_counts(raw_df, 2026).first()) == ("f", 7, 1, 1, 1, 1, 1, 2, 1)


def test_route_run_id_bounds_are_exclusive(spark, network):
    pings_df = pings(
        spark,
        *(ping(TERMINAL, 0, run_id=run_id) for run_id in (100, 101, 199, 200, None))
    )
    assert values(match_stops(pings_df, network), "run_id") == [101, 199]


def test_first_listed_stop_takes_precedence_over_nearer_stop(spark, network):
    pings_df = pings(
        spark,
        *(
            ping(TERMINAL, 0, latitude=latitude)
            for latitude in (30.04045, 30.0406, 30.045, None)
        )
    )
    assert values(
        match_stops(pings_df, network), "stop_id", "is_dummy", by=["source_row"]
    ) == [
        (ANNEX_B, False),
        (DUMMY_IN, True),
        (None, False),
        (None, False),
    ]


def test_session_ends_on_stop_change_or_one_hour_gap(spark, network):
    pings_df = pings(
        spark,
        ping(TERMINAL, at(8)),
        ping(DUMMY_OUT, at(8, 30)),
        ping(TERMINAL, at(8, 59, 59)),
        ping(TERMINAL, at(9, 59, 59)),
        ping(LOT, at(9, 59, 59)),
        ping(LOT, at(10), event_date=MONDAY + timedelta(days=1)),
    )
    assert values(
        sessionize_pings(pings_df, network), "visit_seq", by=["source_row"]
    ) == [1, 1, 2, 3, 1]


def test_visit_uses_max_count_widest_time_span_and_last_destination_sign(
    spark, network
):
    pings_df = pings(
        spark,
        ping(
            LOT,
            at(6, 10, 5),
            boardings=3,
            enter_stop_window_time=at(6, 10),
            dest_sign_route_text="Z",
        ),
        ping(LOT, at(6, 10, 5), boardings=4, dest_sign_route_text="R"),
        ping(LOT, at(6, 10, 25), boardings=5, exit_stop_window_time=at(6, 10, 40)),
        ping(LOT, at(6, 10, 50), run_id=102),
    )
    assert values(
        stop_visits(pings_df, network),
        "run_id",
        "visit_seq",
        "boardings",
        "dwell_sec",
        "dest",
        "minute",
    ) == [
        (101, 1, 5, 40, "R", 10),
        (102, 1, None, 0, None, 10),
    ]
