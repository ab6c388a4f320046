"""Small synthetic tables with a high density of edge cases that are rare in real data.

Times fall on a coarse grid so that ties and boundary values are common. The data includes overlapping and very large
run ranges, buses that share a run, duplicates, outlier and non-finite positions, and null and negative counts.
"""

import math
import random
from collections.abc import Iterator
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from ridelens import schemas
from tests import builders
from tests.builders import LATITUDES, LONGITUDE, PROFILE

PROFILES = [
    PROFILE,
    {
        **PROFILE,
        "route": "Ř 2",
        "run_low": 102,
        "run_high": 2**62,
        "hub_a": 6,
        "hub_b": 5,
        "suspect_bus": None,
    },
    {**PROFILE, "route": "rare", "run_low": -300, "run_high": 1},
    {**PROFILE, "route": "no runs", "run_low": 102, "run_high": 101},
]
DATES = [
    date(2026, month, day)
    for month, days in {
        2: (24, 25, 28),
        3: (2, 3, 8, 25, 26, 27, 31),
        4: (1, 17, 24, 25),
    }.items()
    for day in days
]
LOOP_STOPS = (1, 2, 3, 4, 7, 5, 6, 8, 9)
COUNTS = (None, -1, 0, 0, 1, 2, 3, 5, 8, 15, 20, 30, 31, 32, 33, 35, 38, 39, 61, 255)
HEAD_SIGNS = (None, None, "R", " ", 'FULL, TAKE "NEXT"', "DÉTOUR →", "two\nlines")
NUMBER_STRINGS = (
    None,
    "",
    "x",
    "NaN",
    "7.0",
    "2.5",
    " 3 ",
    "+4",
    "-1",
    "1e3",
    ".5",
    "5.",
    "16",
    "17",
    "٣",
    "9" * 20,
)
TIMESTAMP_STRINGS = (
    None,
    "",
    "260230120000",
    "260301240000",
    "260301120060",
    "2603011200",
    "000101000000",
    "260308023000",
)
TIME_STRINGS = (
    None,
    "",
    "24:00",
    "7:61",
    "0:10 AM",
    "12:10 am",
    "12:00:05 PM",
    "13:00 PM",
    " 7:05 ",
    "7:05PM",
    "0.31",
)


def write_tables(folder: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    tables = {
        "route_profiles": (schemas.ROUTE_PROFILES, PROFILES),
        "pattern_stops": (schemas.PATTERN_STOPS, _generate_pattern_stops(rng)),
        "stop_inventory": (schemas.STOP_INVENTORY, _generate_stop_inventory(rng)),
        "holidays": (
            schemas.HOLIDAYS,
            [{"holiday_date": day} for day in (DATES[4], DATES[4], DATES[5])],
        ),
        "pings": (schemas.PINGS, _generate_pings(rng)),
        "raw_pings": (schemas.RAW_PINGS, _generate_raw_pings(rng)),
        "visit_exports": (schemas.VISIT_EXPORTS, _generate_visit_exports(rng)),
        "bus_archives": (schemas.BUS_ARCHIVES, _generate_bus_archives()),
    }
    for name, (schema, rows) in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        pq.write_table(builders.arrow_table(schema, rows), folder / f"{name}.parquet")


def _generate_pattern_stops(rng: random.Random) -> Iterator[dict]:
    pairs = [
        (route, stop)
        for route in ("R", "Ř 2", "rare", "r", None)
        for stop in (*LOOP_STOPS, *LOOP_STOPS, 10, 11, 99, None)
    ]
    rng.shuffle(pairs)
    return (
        {"line_no": 3 * line, "route": route, "stop_id": stop}
        for line, (route, stop) in enumerate(pairs)
    )


def _generate_stop_inventory(rng: random.Random) -> Iterator[dict]:
    latitudes = {
        **LATITUDES,
        10: math.nan,
        11: None,
        12: math.inf,
        13: 1e300,
        14: 2e300,
        15: 1e300,
    }
    for stop, latitude in latitudes.items():
        yield {
            "stop_id": stop,
            "stop_name": rng.choice(HEAD_SIGNS),
            "latitude": latitude,
            "longitude": LONGITUDE,
        }
    for stop in rng.sample(range(100, 1000), 150):
        lat, lon = (rng.randrange(-30, 30) * 0.00021 for _ in range(2))
        yield {"stop_id": stop, "latitude": lat, "longitude": lon}


def _generate_pings(rng: random.Random) -> Iterator[dict]:
    yield builders.ping(
        builders.OTHER, 7200, run_id=-7, source_file="lonely", source_row=1
    )
    for day in DATES:
        first_shift_start = rng.choice(
            (0, 17_400, 21_600, 28_200, 49_800, 49_800, 56_400, 84_000)
        )
        for bus in (1, 2, 13, None):
            for shift, shift_start in enumerate(
                (first_shift_start, rng.choice((27_000, 50_400)))
            ):
                for source_row, ping in enumerate(
                    _generate_shift_pings(rng, shift_start + 180 * rng.randrange(4))
                ):
                    ping.update(
                        event_date=day,
                        bus_id=bus,
                        source_file=f"{bus}-{day}-{shift}",
                        source_row=source_row,
                    )
                    yield from [ping] * rng.choice((1, 1, 1, 1, 2))
                    if rng.random() < 0.1:
                        yield {
                            **ping,
                            "source_file": rng.choice("Zaé𝔷ｚ") + ping["source_file"],
                        }


def _generate_shift_pings(rng: random.Random, event_time: int) -> Iterator[dict]:
    run_id = rng.choice((101, 102, 103, 104, 2**40))
    for stop in LOOP_STOPS * 4:
        event_time += (
            rng.choice((0, 30, 30, 60, 60, 60, 120, 180, 300, 600))
            if rng.random() < 0.98
            else 3600
        )
        for _ in range(rng.choice((0, 1, 1, 1, 2, 2, 3))):
            event_time += rng.choice((0, 0, 0, 30))
            ping = builders.ping(
                stop, event_time % 86_400, dest_sign_route_text=rng.choice(HEAD_SIGNS)
            )
            ping["run_id"] = (
                run_id
                if rng.random() < 0.95
                else rng.choice((None, 100, 101, 102, 200))
            )
            ping["trip_id"] = rng.choice((None, "1", "2", "2 "))
            ping["latitude"] += rng.choice(
                (0,) * 12 + (0.00035, -0.00045, 0.0007, 0.0012, math.nan, math.inf)
            )
            ping.update(
                {name: rng.choice(COUNTS) for name in ("boardings", "alightings")}
            )
            ping["passenger_load"] = rng.choice((None, 0, 20, 50, 51, 75, 76))
            for name, offset in (
                ("enter_stop_window_time", -30),
                ("departure_time", 30),
                ("exit_stop_window_time", 60),
            ):
                ping[name] = (
                    (event_time + offset) % 86_400 if rng.random() < 0.15 else None
                )
            yield ping


def _generate_raw_pings(rng: random.Random) -> Iterator[dict]:
    for i in range(600):
        record = builders.raw_record(
            f"260{rng.randrange(2, 5)}2{rng.randrange(9)}1{i % 10}0559"
        )
        for name in rng.sample(schemas.DEVICE_COLUMNS, 8):
            record[name] = rng.choice(
                TIMESTAMP_STRINGS
                if name in schemas.PING_TIME_COLUMNS
                else NUMBER_STRINGS + HEAD_SIGNS
            )
        yield from [
            {**record, "source_file": rng.choice(("a", "A", "a ")), "source_row": i}
        ] * (1 + i % 2)


def _generate_visit_exports(rng: random.Random) -> Iterator[dict]:
    for row_id in range(500):
        times = [
            f"{rng.choice((7, 8))}:{rng.randrange(0, 60, 5):02d}" for _ in range(20)
        ] + list(TIME_STRINGS)
        yield {
            "row_id": row_id,
            "route": rng.choice(("R", "R", "Ř 2", "r")),
            "event_date": rng.choice((None, DATES[0], DATES[5], DATES[5])),
            "bus_id": rng.choice((None, 1, 1, 1, 2)),
            "run_id": rng.choice((None, 101, 101, 7)),
            "stop_id": rng.choice((None, 1, 5, 5, 6, 6)),
            "boardings": rng.choice(COUNTS),
            "arrival_text": rng.choice(times),
            "departure_text": rng.choice(times),
        }


def _generate_bus_archives() -> Iterator[dict]:
    stems = (
        "260428",
        "260429",
        "x1260602",
        "260603",
        "260431",
        "60501",
        "260501 (1)",
        "２６０５０１",
    )
    for name in (
        *(f"{stem}.txt.zip" for stem in stems),
        "260501.TXT.ZIP",
        "260501.txt.zip.tmp",
        "260501.txt.zip\n",
    ):
        yield {
            "file_name": name,
            "zip_bytes": None if name.startswith("x") else name.encode(),
        }
