"""Test data builders for a single route. Rows have defaults, so tests specify only the relevant columns."""

import csv
import io
import zipfile
from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ridelens import schemas
from ridelens.operators.network import Network, with_stop_roles

MONDAY = date(2026, 3, 2)

TERMINAL, LOT, ANNEX_A, ANNEX_B, HUB_A, HUB_B, DUMMY_IN, DUMMY_OUT, OTHER = range(1, 10)
PROFILE = {
    "route": "R",
    "run_low": 100,
    "run_high": 200,
    "terminal": TERMINAL,
    "lot": LOT,
    "annex_a": ANNEX_A,
    "annex_b": ANNEX_B,
    "hub_a": HUB_A,
    "hub_b": HUB_B,
    "dummy_in": DUMMY_IN,
    "dummy_out": DUMMY_OUT,
    "suspect_bus": 13,
}

# All stops share a longitude. The geofences of the last annex and the inbound dummy stop overlap.
LONGITUDE = -45.0
LATITUDES = {**{stop: 30 + stop / 100 for stop in range(1, 10)}, DUMMY_IN: 30.0408}


def arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def values(df: DataFrame, *columns: str, by: Sequence[str] = ()) -> list:
    """Collect ``columns`` as tuples, or scalars for a single column, sorted on ``by`` (default: ``columns``)."""
    rows = df.orderBy(*(by or columns)).select(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def network(spark: SparkSession) -> Network:
    patterns = [{"line_no": stop, "route": "R", "stop_id": stop} for stop in LATITUDES]
    inventory = [
        {"stop_id": stop, "latitude": lat, "longitude": LONGITUDE}
        for stop, lat in LATITUDES.items()
    ]
    return Network(
        table(spark, schemas.ROUTE_PROFILES, [PROFILE]),
        table(spark, schemas.PATTERN_STOPS, patterns),
        table(spark, schemas.STOP_INVENTORY, inventory),
    )


def ping(stop: int, event_time: int, **columns: object) -> dict:
    defaults = {
        "source_file": "f",
        "event_date": MONDAY,
        "bus_id": 1,
        "run_id": 101,
        "event_type": 3,
    }
    return {
        **defaults,
        "latitude": LATITUDES[stop],
        "longitude": LONGITUDE,
        "event_time": event_time,
        **columns,
    }


def pings(spark: SparkSession, *rows: dict) -> DataFrame:
    return table(
        spark,
        schemas.PINGS,
        ({"source_row": i, **row} for i, row in enumerate(rows, start=1)),
    )


def visit(stop: int, arrival: int, **columns: object) -> dict:
    defaults = {
        "route": "R",
        "bus_id": 1,
        "event_date": MONDAY,
        "run_id": 101,
        "boardings": 0,
        "alightings": 0,
    }
    row = {
        **defaults,
        "stop_id": stop,
        "arrival": arrival,
        "departure": arrival,
        "hour": arrival // 3600,
        **columns,
    }
    return {"dwell_sec": row["departure"] - arrival, **row}


def visits(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a visits DataFrame with stop roles, assigning ``visit_seq`` in argument order."""
    numbered_rows = ({"visit_seq": i, **row} for i, row in enumerate(rows, start=1))
    return with_stop_roles(
        table(spark, schemas.VISITS, numbered_rows),
        table(spark, schemas.ROUTE_PROFILES, [PROFILE]),
    )


def raw_record(event_time: str, stop: int = TERMINAL, **columns: str | None) -> dict:
    door_defaults = {name: "0" for name in schemas.DEVICE_COLUMNS if "_door_" in name}
    defaults = {
        **door_defaults,
        "event_type": "3",
        "bus_id": "1",
        "run_id": "101",
        "longitude": str(LONGITUDE),
    }
    return {
        **defaults,
        "latitude": str(LATITUDES[stop]),
        "event_time": event_time,
        **columns,
    }


def raw_records(spark: SparkSession, *rows: dict) -> DataFrame:
    numbered_rows = (
        {"source_file": "f", "source_row": i, **row}
        for i, row in enumerate(rows, start=1)
    )
    return table(spark, schemas.RAW_PINGS, numbered_rows)


def device_text(
    *records: dict,
    columns: Sequence[str] = schemas.DEVICE_COLUMNS,
    line_end: str = "\n",
) -> str:
    buffer = io.StringIO()
    headers = [[name.upper() for name in columns], ["TEXT"] * len(columns)]
    csv.writer(buffer, lineterminator=line_end).writerows(
        headers + [map(record.get, columns) for record in records]
    )
    return buffer.getvalue()


def zip_archive(*members: str | bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, member in enumerate(members):
            archive.writestr(f"{len(members) - i}.txt", member)
    return buffer.getvalue()


def device_archive(*records: dict) -> bytes:
    return zip_archive(device_text(*records))
