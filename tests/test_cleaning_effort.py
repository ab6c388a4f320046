"""Test that device timestamp parsing validates dates without using Spark timestamp types. All data is synthetic."""

from datetime import datetime

import pyarrow as pa

from ridelens.functions import parsing
from ridelens.operators.cleaning import clean_pings, is_in_year
from tests.builders import MONDAY, raw_record, raw_records, values


def test_cleaning_plan_has_no_timestamp_expressions(spark):
    records = (
        raw_record("260302080910", departure_time="260303000001"),
        raw_record("260230080910"),
        raw_record("ERR"),
    )
    cleaned_df = clean_pings(raw_records(spark, *records)).filter(is_in_year(2026))
    assert "timestamp" not in cleaned_df._jdf.queryExecution().analyzed().toString()
    assert values(cleaned_df, "event_date", "event_time", "departure_time") == [
        (MONDAY, 29_350, 1)
    ]


def test_device_timestamp_parses_only_valid_dates_and_times(spark):
    def parse_reference(ts):
        try:
            dt = datetime(
                2000 + int(ts[:2]),
                *(int(ts[start : start + 2]) for start in range(2, 12, 2)),
            )
        except ValueError:
            return None, None
        return dt.date(), dt.hour * 3600 + dt.minute * 60 + dt.second

    dates = (
        f"{year:02d}{month:02d}{day:02d}"
        for year in range(100)
        for month in range(14)
        for day in range(33)
    )
    timestamps = [f"{day}235958" for day in dates] + [
        "260302240000",
        "260302006000",
        "260302000060",
        "260302000000",
    ]
    df = spark.createDataFrame(pa.table({"stamp": timestamps}))
    parsed = df.select(
        "stamp", parsing.parse_device_date("stamp"), parsing.device_clock("stamp")
    ).collect()
    assert {ts: (day, seconds) for ts, day, seconds in parsed} == {
        ts: parse_reference(ts) for ts in timestamps
    }
