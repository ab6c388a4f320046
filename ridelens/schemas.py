"""Explicit schemas for everything the library reads, so that no job depends on schema inference.

A time of day is stored as integer seconds since midnight. Times are local and have no time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME_OF_DAY = IntegerType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PINGS = schema(
    source_file=TEXT,
    source_row=LONG,
    event_date=DATE,
    bus_id=LONG,
    run_id=LONG,
    dest_sign_route_text=TEXT,
    block_id=TEXT,
    trip_id=TEXT,
    route_id=TEXT,
    stop_sequence=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    heading=DOUBLE,
    operator_id=TEXT,
    odometer_distance=DOUBLE,
    timepoint_id=TEXT,
    event_type=LONG,
    event_time=TIME_OF_DAY,
    boardings=LONG,
    alightings=LONG,
    passenger_load=LONG,
    trip_start_time=TIME_OF_DAY,
    departure_time=TIME_OF_DAY,
    enter_stop_window_time=TIME_OF_DAY,
    exit_stop_window_time=TIME_OF_DAY,
)

# Lineage columns identify a record's source. They break ties when ordering by time and are not part of its data.
PING_LINEAGE_COLUMNS = ("source_file", "source_row")
PING_DATA_COLUMNS = tuple(
    name for name in PINGS.names if name not in PING_LINEAGE_COLUMNS
)
PING_TIME_COLUMNS = (
    "event_time",
    "trip_start_time",
    "departure_time",
    "enter_stop_window_time",
    "exit_stop_window_time",
)

# Required columns in a device file, all read as strings.
DEVICE_COLUMNS = (
    *PING_TIME_COLUMNS,
    "stop_front_door_entry",
    "stop_back_door_entry",
    "stop_front_door_exit",
    "stop_back_door_exit",
    "event_type",
    "bus_id",
    "run_id",
    "latitude",
    "longitude",
    "passenger_load",
    "stop_sequence",
    "dest_sign_route_text",
    "block_id",
    "trip_id",
    "route_id",
    "operator_id",
    "timepoint_id",
    "heading",
    "odometer_distance",
)
RAW_PINGS = schema(
    source_file=TEXT, source_row=LONG, **dict.fromkeys(DEVICE_COLUMNS, TEXT)
)

BUS_ARCHIVES = schema(
    file_name=TEXT, uploaded_at=TimestampNTZType(), zip_bytes=BinaryType()
)

VISITS = schema(
    route=TEXT,
    bus_id=LONG,
    event_date=DATE,
    visit_seq=LONG,
    run_id=LONG,
    stop_id=LONG,
    boardings=LONG,
    alightings=LONG,
    max_load=LONG,
    dest=TEXT,
    arrival=TIME_OF_DAY,
    departure=TIME_OF_DAY,
    dwell_sec=INT,
    hour=INT,
    minute=INT,
)
BUS_DAY_KEY = ("route", "bus_id", "event_date")
RUN_DAY_KEY = ("route", "event_date", "run_id")
VISIT_KEY = (*BUS_DAY_KEY, "visit_seq", "run_id")

VISIT_EXPORTS = schema(
    row_id=LONG,
    route=TEXT,
    event_date=DATE,
    bus_id=LONG,
    run_id=LONG,
    stop_id=LONG,
    boardings=LONG,
    alightings=LONG,
    arrival_text=TEXT,
    departure_text=TEXT,
)

ROUTE_PROFILES = schema(
    route=TEXT,
    run_low=LONG,
    run_high=LONG,
    terminal=LONG,
    lot=LONG,
    annex_a=LONG,
    annex_b=LONG,
    hub_a=LONG,
    hub_b=LONG,
    dummy_in=LONG,
    dummy_out=LONG,
    suspect_bus=LONG,
)

STOP_INVENTORY = schema(
    stop_id=LONG,
    stop_name=TEXT,
    timepoint_name=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    heading=LONG,
)

PATTERN_STOPS = schema(
    line_no=LONG,
    route=TEXT,
    route_name=TEXT,
    pattern_no=LONG,
    stop_sequence=LONG,
    stop_id=LONG,
    stop_name=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    direction_code=TEXT,
)

HOLIDAYS = schema(holiday_date=DATE, holiday_name=TEXT)

# Tables maintained by streaming jobs.
FLEET_ACTIVITY = schema(
    route=TEXT,
    event_date=DATE,
    window_start=TimestampNTZType(),
    pings=LONG,
    buses=LONG,
    runs=LONG,
    max_load=LONG,
)
OVERLOAD_ALERTS = schema(
    **{name: VISITS[name].dataType for name in VISIT_KEY},
    arrival=TIME_OF_DAY,
    fused=BooleanType(),
    hub_load=LONG
)
STOP_DAYS = schema(
    route=TEXT,
    event_date=DATE,
    stop_id=LONG,
    band=TEXT,
    headways=LONG,
    headways_met=LONG,
    first_arrival=TIME_OF_DAY,
    last_arrival=TIME_OF_DAY,
)
HEADWAY_COMPLIANCE = schema(
    route=TEXT, event_date=DATE, band=TEXT, headways=LONG, headways_met=LONG, met=DOUBLE
)
