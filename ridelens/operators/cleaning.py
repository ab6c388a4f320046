"""Parse and filter raw text records from device files into typed pings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_add, when

from ridelens.functions import parsing
from ridelens.schemas import (
    TIME_OF_DAY,
    DEVICE_COLUMNS,
    DOUBLE,
    LONG,
    PING_DATA_COLUMNS,
    PINGS,
    TEXT,
)
from ridelens.standards import FIRST_DIAGNOSTIC_EVENT

_PARSERS = {
    TEXT: parsing.non_empty,
    LONG: parsing.whole_number,
    DOUBLE: parsing.decimal_number,
    TIME_OF_DAY: parsing.device_clock,
}
_DOOR_COUNT_COLUMNS = {
    "boardings": ("stop_front_door_entry", "stop_back_door_entry"),
    "alightings": ("stop_front_door_exit", "stop_back_door_exit"),
}


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse raw records into the ping schema. Malformed values become null.

    Non-device columns, such as lineage, pass through unchanged.
    """
    passthrough_cols = [
        name for name in raw_records.columns if name not in DEVICE_COLUMNS
    ]
    return raw_records.select(
        *passthrough_cols,
        *(_parse_column(name).alias(name) for name in PING_DATA_COLUMNS),
    )


def is_service_record() -> Column:
    """Return a predicate matching parsed, non-diagnostic records that have a run or a head sign."""
    return ~_is_diagnostic() & ~_is_unassigned()


def clean_pings(raw_records: DataFrame) -> DataFrame:
    """Parse raw records and filter to service records. Duplicates and records with a null date are retained."""
    return parse_records(raw_records).filter(is_service_record())


def is_in_year(year: int) -> Column:
    """Return a predicate matching pings dated in ``year``. Devices reset their date after a power loss."""
    return F.year("event_date") == year


def reject_counts(raw_records: DataFrame, year: int) -> DataFrame:
    """Count each file's records by status: ``storable``, or the first matching rejection reason.

    ``null_counts`` is the number of storable records with null boardings or alightings (a failed door counter).
    """
    status_rules = {
        "no_type": col("event_type").isNull(),
        "diagnostic": _is_diagnostic(),
        "unassigned": _is_unassigned(),
        "no_date": col("event_date").isNull(),
        "other_year": ~is_in_year(year),
        "storable": lit(True),
    }
    status = col("verdict")
    has_null_count = col("boardings").isNull() | col("alightings").isNull()
    return (
        parse_records(raw_records)
        .withColumn(
            "verdict",
            coalesce(
                *(when(condition, name) for name, condition in status_rules.items())
            ),
        )
        .groupBy("source_file")
        .agg(
            count("*").alias("records"),
            *(count_if(status == name).alias(name) for name in status_rules),
            count_if((status == "storable") & has_null_count).alias("null_counts"),
        )
    )


def _parse_column(name: str) -> Column:
    if name == "event_date":
        return parsing.parse_device_date("event_time")
    if name in _DOOR_COUNT_COLUMNS:
        return try_add(*map(parsing.whole_number, _DOOR_COUNT_COLUMNS[name]))
    return _PARSERS[PINGS[name].dataType](name)


def _is_diagnostic() -> Column:
    return col("event_type") >= FIRST_DIAGNOSTIC_EVENT


def _is_unassigned() -> Column:
    return col("run_id").isNull() & col("dest_sign_route_text").isNull()
