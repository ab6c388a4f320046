import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from ridelens import standards
from ridelens.functions import clock, distributions, parsing
from ridelens.functions.aggregates import divide_up
from ridelens.functions.bands import assign_band
from ridelens.functions.clock import TimeWindow, at
from ridelens.months import Month


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on literals and maps each input to its result."""

    def evaluate(function, inputs):
        arguments = [
            value if isinstance(value, tuple) else (value,) for value in inputs
        ]
        return dict(
            zip(
                inputs,
                spark.range(1)
                .select(*(function(*map(lit, row)) for row in arguments))
                .first(),
            )
        )

    return evaluate


@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.whole_number,
            {
                "7": 7,
                " -7 ": -7,
                "+7.00": 7,
                "007": 7,
                str(2**63 - 1): 2**63 - 1,
                str(-(2**63)): -(2**63),
            },
            [
                "",
                " ",
                "2.5",
                "7.",
                ".0",
                "1e2",
                "NaN",
                "7\n",
                "\t7",
                "7 7",
                "٧",
                "7L",
                "-",
                str(2**63),
            ],
        ),
        (
            parsing.decimal_number,
            {"2.5": 2.5, " -44.89313 ": -44.89313, "+3": 3.0},
            [
                "",
                "NaN",
                "Infinity",
                "1e2",
                ".5",
                "5.",
                "2.5d",
                "2.5\n",
                "1,5",
                "1.2.3",
                "+-1",
            ],
        ),
        (
            parsing.device_time,
            {
                "260308023005": datetime(2026, 3, 8, 2, 30, 5),
                "240229235959": datetime(2024, 2, 29, 23, 59, 59),
                "690101000000": datetime(2069, 1, 1),
            },
            [
                "260229000000",
                "260431000000",
                "261301000000",
                "260401240000",
                "260401066000",
                "260401063060",
            ],
        ),
        (
            parsing.device_time,
            {},
            ["26040106300", " 60401063005", "260401063005\n", "20260401063005"],
        ),
        (
            parsing.iso_clock,
            {"06:30:05": at(6, 30, 5)},
            ["6:30:05", "24:00:00", "06:30"],
        ),
        (
            parsing.time_of_day,
            {
                "7:05": at(7, 5),
                " 23:59:59 ": 86_399,
                "12:10 am": 600,
                "12:00:05 PM": at(12, 0, 5),
                "1:00 pM": at(13),
            },
            [
                "24:00",
                "7:5",
                "7:61",
                "0:10 AM",
                "13:00 PM",
                "7:05PM",
                "7:05  PM",
                "0.3125",
                "########",
            ],
        ),
    ],
)
def test_parsers_accept_only_well_formed_input(spark, parser, readable, unreadable):
    expected = {**readable, **dict.fromkeys([None, *unreadable])}
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert dict(input_df.select("text", parser("text")).collect()) == expected


def test_times_outside_headway_bands_map_to_null(spark):
    expected = {
        369: None,
        370: "6-7a",
        410: "6-7a",
        411: None,
        1430: "10p-12a",
        1431: None,
    }
    bands = dict(
        spark.range(1440)
        .select("id", assign_band("id * 60 + 59", standards.HEADWAY_BANDS))
        .collect()
    )
    assert expected.items() <= bands.items()


@pytest.mark.parametrize(
    ("closed", "ends"),
    [("left", [True, False]), ("right", [False, True]), ("both", [True, True])],
)
def test_time_window_boundaries(apply, closed, ends):
    assert list(apply(TimeWindow(10, 20, closed).holds, [9, 10, 20, 21]).values()) == [
        False,
        *ends,
        False,
    ]


def test_timestamp_in_dst_gap_is_preserved(apply):
    local_time = (date(2026, 3, 8), at(2, 30))
    assert apply(clock.timestamp_at, [local_time]) == {
        local_time: datetime(2026, 3, 8, 2, 30)
    }


def test_formats_time_buckets_and_time_of_day(apply):
    buckets = {0: "00:00", 1799: "00:00", 1800: "00:30", 86_399: "23:30"}
    assert apply(clock.bucket_of, buckets) == buckets
    assert apply(clock.format_clock, [5, 86_399]) == {5: "00:00:05", 86_399: "23:59:59"}


def test_divide_up_is_exact_beyond_float_precision(apply):
    expected = {
        (0, 51): 0,
        (51, 51): 1,
        (52, 51): 2,
        (-52, 51): -1,
        (3 * 2**60 + 1, 3): 2**60 + 1,
    }
    assert apply(divide_up, expected) == expected


def test_t_distribution_matches_closed_forms(apply):
    t_values = [0.0, 1e-9, 0.5, -1.0, 3.0, 1e4]
    expected = {(t, 1): 1 - 2 * math.atan(abs(t)) / math.pi for t in t_values}
    expected |= {(t, 2): 1 - abs(t) / math.sqrt(2 + t * t) for t in t_values}
    assert apply(distributions.t_two_sided, expected) == pytest.approx(
        expected, abs=1e-12
    )


def test_t_critical_values(apply):
    closed_forms = {
        1: math.tan(0.475 * math.pi),
        2: 0.95 * math.sqrt(2 / (1 - 0.95**2)),
    }
    expected = {**closed_forms, 10: 2.228138852, 10**6: 1.959966357}
    assert apply(distributions.t_critical, expected) == pytest.approx(
        expected, abs=2e-9
    )
    assert apply(distributions.t_critical, [0]) == {0: None}


@pytest.mark.parametrize(
    ("year", "month"),
    [
        ("2026", "05"),
        ("26", "5"),
        ("26", "13"),
        ("26", "00"),
        (26, "05"),
        ("2６", "05"),
    ],
)
def test_month_parse_rejects_invalid_year_or_month(year, month):
    with pytest.raises(ValueError):
        Month.parse(year, month)


def test_month_range_spans_year_boundary():
    months = Month.parse("25", "12").through(Month(2026, 2))
    assert [month.label for month in months] == ["2025-DEC", "2026-JAN", "2026-FEB"]
    with pytest.raises(ValueError):
        Month(2026, 2).through(Month(2026, 1))
