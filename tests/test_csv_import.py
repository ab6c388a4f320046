"""Test importing historical CSV files. All file contents, including the malformed ones, are synthetic."""

import csv
import io
from datetime import date
from pathlib import Path

import pytest

from ridelens.locations import Location
from ridelens.months import Month
from ridelens.plans.csv_import import import_csv, read_ledger
from ridelens.sources import ping_csv
from ridelens.sources.ping_store import PingStore
from tests.builders import LOT, MONDAY, ping, pings, values
from tests.comparing import assert_same_rows
from tests.faults import Stopped, another_run, stop_before_move

MARCH, APRIL = Month(2026, 3), Month(2026, 4)
HEADER = "DATE,EVENT_TIME,EVENT_TYPE,NOTE\n"
SINGLE_LINE_TEXTS = [
    'FULL, TAKE "NEXT"',
    '"',
    '""',
    "back\\",
    '\\"',
    " padded ",
    "#1",
    "\ufeffé\ufffd",
]
MULTILINE_TEXTS = ["a\nb", "a\r\nb", "a\rb", "\n", "line\n" * 60]


def records(*seconds: int, day: date = MONDAY, note: str = "x") -> str:
    return "".join(f"{day},00:00:{second:02d},3,{note}\n" for second in seconds)


def write(folder: Path, contents: dict[str, str | bytes]) -> Path:
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return folder


@pytest.fixture
def stored(spark, tmp_path):
    return lambda *columns: values(
        PingStore(spark, tmp_path / "store").read(), *(columns or ["event_time"])
    )


def test_imports_valid_files_and_records_every_file_in_ledger(spark, stored, tmp_path):
    edge_case_names = [
        "_b.csv",
        ".c.csv",
        "sent 08:15.csv",
        "[1] {a,b} %41+é.csv",
        "_old/x=1/.d/plain",
        "SUCCESS/_SUCCESS",
    ]
    skipped_files = {
        "latin.csv": (
            (HEADER + records(*range(50)) + records(50, note="café")).encode("latin-1"),
            "not_utf8",
        ),
        "wide.csv": ((HEADER + records(51)).encode("utf-16"), "not_utf8"),
        "headless.csv": (records(52) + HEADER + records(53), "missing_columns"),
        "returns only.csv": ((HEADER + records(54)).replace("\n", "\r"), "bad_header"),
        "empty.csv": (b"", "empty"),
        "blank.csv": ("\r\n \n", "empty"),
        "_SUCCESS": (b"", "marker"),
    }
    valid_files = {
        name: HEADER + records(second, second) + ",00:00:59,3,undated\n"
        for second, name in enumerate(edge_case_names)
    }
    folder = write(
        tmp_path / "up %41",
        valid_files | {name: content for name, (content, _) in skipped_files.items()},
    )
    assert import_csv(spark, folder, tmp_path / "store") == [MARCH]

    lineage = [
        (second, f"file:{folder}/{name}", row)
        for second, name in enumerate(edge_case_names)
        for row in (1, 2)
    ]
    assert stored("event_time", "source_file", "source_row") == lineage
    expected_entries = [(name, "stored", 3, 2) for name in valid_files]
    expected_entries += [
        (name, status, 0, 0) for name, (_, status) in skipped_files.items()
    ]
    ledger_df = read_ledger(spark, tmp_path / "store").select(
        "path", "status", "records", "pings"
    )
    assert_same_rows(
        ledger_df,
        [(f"file:{folder}/{name}", *rest) for name, *rest in expected_entries],
    )


def test_reimported_file_replaces_only_its_own_rows(spark, stored, tmp_path):
    def import_file(depot: str, content: str | bytes) -> list[Month]:
        return import_csv(
            spark,
            write(tmp_path / depot, {"2026-MAR.csv": content}),
            tmp_path / "store",
        )

    import_file("depot", HEADER + records(1) + records(2, day=APRIL.first_day))
    import_file("depot2", HEADER + records(3))
    assert stored() == [1, 2, 3]
    assert import_file("depot", HEADER + records(4, day=MARCH.last_day)) == [MARCH]
    assert stored() == [3, 4]
    import_file("depot2", (HEADER + records(5, note="café")).encode("latin-1"))
    assert stored() == [3, 4]
    assert values(read_ledger(spark, tmp_path / "store"), "status", by=["path"]) == [
        "stored",
        "not_utf8",
    ]


@pytest.mark.parametrize("stop_at", ["store/year=", "_imports/ledger"])
def test_import_recovers_from_interruption_and_is_idempotent(
    spark, stored, tmp_path, stop_at
):
    args = (
        spark,
        write(tmp_path / "csv", {"a.csv": HEADER + records(1, 1, 2)}),
        tmp_path / "store",
    )
    with stop_before_move(0, stop_at), pytest.raises(Stopped):
        import_csv(*args)
    with another_run():
        assert import_csv(*args) == [MARCH]
    files = sorted(tmp_path.glob("store/year=*/month=*/*"))
    assert import_csv(*args) == [MARCH]
    assert (
        stored() == [1, 1, 2]
        and sorted(tmp_path.glob("store/year=*/month=*/*")) == files
    )


def test_parsed_rows_are_independent_of_split_size(spark, setting, tmp_path):
    def build_csv(signs: list[str], line_ending: str) -> str:
        buffer = io.StringIO()
        header = [
            "",
            "DEST_SIGN_ROUTE_TEXT",
            "DATE",
            "EVENT_TIME",
            "EVENT_TYPE",
            "TRIP_ID",
        ]
        rows = ([i, sign, MONDAY, "08:00:00", 3, sign] for i, sign in enumerate(signs))
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [[], header, [], *rows]
        )
        return f'\ufeff{buffer.getvalue()} {line_ending}9,6" sign,{MONDAY},08:00:00,3{line_ending}'

    signs = {
        "one line": SINGLE_LINE_TEXTS * 4,
        "breaks": (SINGLE_LINE_TEXTS + MULTILINE_TEXTS) * 2,
    }
    contents = {
        f"2026-03 {name} {len(eol)}": build_csv(signs[name], eol)
        for name in signs
        for eol in ("\n", "\r\n")
    }
    expected = [
        (name, row, sign, 3, None if sign == '6" sign' else sign)
        for name in contents
        for row, sign in enumerate([*signs[name[8:-2]], '6" sign'], 1)
    ]
    write(tmp_path, contents)
    for split_bytes in (1 << 20, 211):
        setting("spark.sql.files.maxPartitionBytes", split_bytes)
        pings_df = ping_csv.read_months(spark, tmp_path, [MARCH])
        setting("spark.sql.files.maxPartitionBytes", 1 << 27)
        actual_df = pings_df.select(
            "source_file", "source_row", "dest_sign_route_text", "event_type", "trip_id"
        )
        assert_same_rows(actual_df, expected)
    assert len(pings_df.inputFiles()) > 3 * len(contents)


def test_imports_only_latest_version_of_overwritten_export(spark, stored, tmp_path):
    for second in (1, 2):
        with another_run():
            ping_csv.write_months(pings(spark, ping(LOT, second)), tmp_path / "csv")
    assert Location(spark, tmp_path / "csv/_changes").entries()
    import_csv(spark, tmp_path / "csv", tmp_path / "store")
    assert stored() == [2]
