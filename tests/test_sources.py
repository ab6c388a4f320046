"""Tests for archive and CSV sources. All file contents, including the corrupt ones, are synthetic."""

import csv
import gzip
import io
import math
from datetime import date
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelens import schemas, scratch
from ridelens.locations import Location
from ridelens.months import Month
from ridelens.operators.network import check_pattern_stops
from ridelens.queries import ingest
from ridelens.sources import archives, csv_blocks, ping_csv
from ridelens.sources.tables import Tables
from tests import unzipping
from tests.builders import (
    LOT,
    PROFILE,
    device_archive,
    device_text,
    ping,
    pings,
    raw_record,
    table,
    values,
    zip_archive,
)
from tests.comparing import assert_same_rows

RECORD = raw_record("260501080000")
MULTILINE_TEXTS = ["a\nb", "a\r\nb", "a\rb", "\n"]
QUOTING_TEXTS = ['FULL, TAKE "NEXT"', '"', '""', "back\\", '\\"']
EDGE_CASE_TEXTS = [
    *MULTILINE_TEXTS,
    *QUOTING_TEXTS,
    " ",
    " padded ",
    "#1",
    "\t\x00\x1a",
    "\ufeffŽ→𝔷",
    "NaN",
    "x" * 200_000,
]


def unpack(spark, contents: dict[str, bytes | None], **options):
    rows = [
        {"file_name": name, "zip_bytes": content} for name, content in contents.items()
    ]
    return archives.unpack(table(spark, schemas.BUS_ARCHIVES, rows), **options)


def test_archive_columns_are_resolved_by_name_and_text_is_preserved(spark):
    records = [
        {**RECORD, "dest_sign_route_text": text, "spare": "1"}
        for text in EDGE_CASE_TEXTS
    ]
    text = device_text(
        *records, columns=["spare", *reversed(schemas.DEVICE_COLUMNS)], line_end="\r\n"
    )
    records_df = archives.records(
        unpack(spark, {"a": zip_archive(text, b"\xff second member")})
    )
    assert values(records_df, "dest_sign_route_text", "run_id", by=["source_row"]) == [
        (text, "101") for text in EDGE_CASE_TEXTS
    ]


def test_parses_ragged_rows_and_skips_empty_lines(spark):
    text = "\n" + device_text() + "\n1,2\n\n" + ",".join("3" * 30) + '\n,\n4,"torn'
    records_df = archives.records(
        unpack(spark, {"a": zip_archive(text), "no records": device_archive()})
    )
    assert values(
        records_df, "source_row", "event_time", "trip_start_time", "odometer_distance"
    ) == [
        (1, "1", "2", None),
        (2, "3", "3", "3"),
        (3, None, None, None),
        (4, "4", "torn", None),
    ]


def test_unreadable_archive_reports_error_and_yields_no_records(spark):
    valid_zip = device_archive(*[RECORD] * 20_000)
    unpacked = unpack(
        spark,
        {
            "good": valid_zip,
            "null": None,
            "empty": b"",
            "cut": valid_zip[:-30],
            "flipped": valid_zip[:500]
            + bytes([valid_zip[500] ^ 0xFF])
            + valid_zip[501:],
            "plain": device_text(RECORD).encode(),
            "hollow": zip_archive(),
            "latin": zip_archive(device_text(*[RECORD] * 20_000).encode() + b"\xe9"),
            "narrow": zip_archive(
                device_text(RECORD, columns=schemas.DEVICE_COLUMNS[1:])
            ),
        },
    )
    assert_same_rows(
        archives.records(unpacked).groupBy("source_file").count(), [("good", 20_000)]
    )
    assert {
        name: error.split(":")[0]
        for name, error in archives.select_unreadable(unpacked).collect()
    } == {
        **dict.fromkeys(["null", "empty"], "no content"),
        **dict.fromkeys(["cut", "flipped", "plain"], "not an intact zip"),
        "hollow": "no member",
        "latin": "not UTF-8",
        "narrow": "missing columns",
    }


def test_bare_carriage_return_is_preserved_in_field(spark):
    text = device_text() + '1,H\rX\n2,ends\r\r\n\r\n3,mid"quote,"a"b\r\n4,\r'
    records_df = archives.records(unpack(spark, {"a": zip_archive(text)}))
    assert values(
        records_df, "source_row", "event_time", "trip_start_time", "departure_time"
    ) == [
        (1, "1", "H\rX", None),
        (2, "2", "ends\r", None),
        (3, "3", 'mid"quote', "ab"),
        (4, "4", "\r", None),
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.sampled_from([*'aé ,"\n', '""', "\r\n"]), max_size=25).map("".join),
    st.integers(1, 9),
)
def test_block_parsing_matches_csv_module_for_any_block_size(text, size):
    expected = [
        [field or None for field in [*row, "", ""][:3]]
        for row in csv.reader(io.StringIO(text, ""))
        if row
    ]
    blocks = csv_blocks.split_into_blocks(
        csv_blocks.read_utf8_chunks(io.BytesIO(text.encode()), size)
    )
    columns = (csv_blocks.Block(block.data).columns([0, 1, 2]) for block in blocks)
    assert [
        [field.as_py() for field in row] for block in columns for row in zip(*block)
    ] == expected


def test_large_archive_yields_same_rows_when_read_in_blocks(spark):
    large_zip = device_archive(
        *({**RECORD, "trip_id": text} for text in EDGE_CASE_TEXTS * 3)
    )
    contents = {
        "large": large_zip,
        "cut": large_zip[:-30],
        "one record": device_archive(RECORD),
    }
    assert_same_rows(unpack(spark, contents, block_bytes=500), unpack(spark, contents))


def test_sample_archives_match_reference_reader(spark, sample_folder):
    records, unreadable = unzipping.read_archives(
        sample_folder / "bus_archives.parquet"
    )
    assert_same_rows(
        ingest.read_archives(spark, str(sample_folder)),
        [record.values() for record in records],
    )
    assert values(
        ingest.unreadable_archives(spark, str(sample_folder)), "file_name"
    ) == sorted(unreadable)


def test_read_folder_selects_files_within_month_overlap_window(spark, tmp_path):
    included = ["260502.txt.zip", "bus 7 [%41] 260330.txt.zip"]
    excluded = [
        "b260329.txt.zip",
        "b260503.txt.zip",
        "b260431.txt.zip",
        "b260401.TXT.ZIP",
        "b260401.txt.zip.tmp",
    ]
    for name in included + excluded:
        (tmp_path / name).write_bytes(b"content")
    (tmp_path / "empty + %41 260401.txt.zip").touch()
    file_names = values(
        archives.read_folder(spark, tmp_path, Month(2026, 4)), "file_name"
    )
    assert file_names == [*included, "empty + %41 260401.txt.zip"]


def test_upload_open_failure_is_reported(spark, tmp_path):
    for name in ("gone260501.txt.zip", "here260501.txt.zip"):
        (tmp_path / name).write_bytes(device_archive(RECORD))
    folder = Location(spark, tmp_path)
    uploads = archives.list_uploads(folder)
    (tmp_path / "gone260501.txt.zip").unlink()
    archives_df = archives.open_uploads(uploads, folder)
    assert values(archives.records(archives.unpack(archives_df)), "source_file") == [
        "here260501.txt.zip"
    ]
    assert [
        error.split(":")[0]
        for error in values(archives.validate_archives(archives_df), "problem")
    ] == ["cannot be opened"]
    pytest.raises(FileNotFoundError, archives.list_uploads, folder / "mistyped")


def test_monthly_csv_round_trip_is_lossless(spark, tmp_path):
    rows = [
        ping(LOT, 86_399 - second, dest_sign_route_text=text)
        for second, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        ping(LOT, 0, bus_id=2**63 - 1, heading=value)
        for value in (1e-9, 0.1 + 0.2, math.nan, -math.inf)
    ]
    march_df = pings(spark, *rows)
    other_df = pings(
        spark, ping(LOT, 0, event_date=date(2026, 4, 1)), ping(LOT, 0, event_date=None)
    )
    assert ping_csv.write_months(march_df.union(other_df), tmp_path) == [
        Month(2026, 3),
        Month(2026, 4),
    ]

    (tmp_path / "2026-APR/would be refused if it were opened.csv").write_text(
        "no,header\n"
    )
    result_df = ping_csv.read_months(spark, tmp_path, [Month(2026, 2), Month(2026, 3)])
    assert_same_rows(
        result_df.select(*schemas.PING_DATA_COLUMNS),
        march_df.select(*schemas.PING_DATA_COLUMNS),
    )
    assert all(
        path.startswith("2026-MAR/") for path in values(result_df, "source_file")
    )
    assert ping_csv.read_months(spark, tmp_path, [Month(2026, 2)]).isEmpty()


def test_monthly_csv_is_sorted_by_time_across_part_files(spark, setting, tmp_path):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    day_hours = [(day, hour) for day in (9, 10, 1) for hour in (23, 9, 10)]
    rows = (
        ping(LOT, hour * 3600, event_date=date(2026, 3, day)) for day, hour in day_hours
    )
    ping_csv.write_months(pings(spark, *rows), tmp_path)
    part_files = sorted((tmp_path / "2026-MAR").glob("part-*"))
    records = (
        record
        for path in part_files
        for record in csv.DictReader(path.read_text().splitlines())
    )
    written_times = [(record["event_date"], record["event_time"]) for record in records]
    assert len(part_files) > 1
    assert written_times == [
        (f"2026-03-{day:02d}", f"{hour:02d}:00:00") for day, hour in sorted(day_hours)
    ]


@pytest.mark.parametrize(
    ("suffix", "packed"), [("csv", bytes), ("csv.gz", gzip.compress)]
)
def test_reads_single_csv_file_from_external_tool(spark, tmp_path, suffix, packed):
    header = ",".join(["DATE", *map(str.upper, schemas.PING_DATA_COLUMNS[1:])])
    record = "2026-03-02,7,1501.0,R,,,,,30.5,,,,,,3,06:30:05,2.0,,,,,,06:31:00"
    (tmp_path / f"2026-MAR-fleet.{suffix}").write_bytes(
        packed(f"{header}\r\n{record}\r\n".encode("utf-8-sig"))
    )
    df = ping_csv.read_months(spark, tmp_path, [Month(2026, 3)])
    assert values(df, "run_id", "boardings", "event_time", "exit_stop_window_time") == [
        (1501, 2, 23_405, 23_460)
    ]


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    (tmp_path / "2026-MAR.csv").write_text(
        "NOTE,EVENT_TYPE,RUN_ID,EVENT_TIME,DATE\nx,3,7,00:01:00,2026-03-02\n"
    )
    (tmp_path / "2026-APR.csv").write_text("EVENT_TYPE,RUN_ID\n3,7\n")
    march_df = ping_csv.read_months(spark, tmp_path, [Month(2026, 3)])
    assert values(march_df, "event_date", "event_time", "run_id", "bus_id") == [
        (date(2026, 3, 2), 60, 7, None)
    ]
    with pytest.raises(ValueError, match="2026-APR.csv.*DATE, EVENT_TIME"):
        ping_csv.read_months(spark, tmp_path, [Month(2026, 4)])


def test_csv_larger_than_input_split_preserves_embedded_newlines(
    spark, setting, tmp_path
):
    setting("spark.sql.files.maxPartitionBytes", 2000)
    sign_texts = [*MULTILINE_TEXTS, *QUOTING_TEXTS, "line\n" * 60, "\ufeffé"] * 20
    with open(tmp_path / "2026-MAR.csv", "w", newline="", encoding="utf-8") as file:
        header = ["DEST_SIGN_ROUTE_TEXT", "DATE", "EVENT_TIME", "EVENT_TYPE"]
        csv.writer(file).writerows(
            [header, *([text, "2026-03-02", "08:00:00", 3] for text in sign_texts)]
        )
    df = ping_csv.read_months(spark, tmp_path, [Month(2026, 3)])
    assert values(df, "dest_sign_route_text", by=["source_row"]) == sign_texts
    assert values(df, "source_row") == list(range(1, len(sign_texts) + 1))


def test_route_profile_columns_are_resolved_by_header(spark, tmp_path):
    columns = ["note", *reversed(PROFILE)]
    lines = [
        ",".join(columns).upper(),
        ",".join(str(PROFILE.get(name, "x")) for name in columns),
    ]
    (tmp_path / "route_profiles.csv").write_text("\n".join(lines))
    (tmp_path / "holidays.csv").write_text("day,holiday_name\n2026-01-01,New Year\n")
    assert Tables(spark, tmp_path).route_profiles.first().asDict() == PROFILE
    with pytest.raises(ValueError, match="holiday_date"):
        Tables(spark, tmp_path).holidays.collect()


def test_stop_files_preserve_row_order_and_text(spark, tmp_path):
    (tmp_path / "pattern_stops.csv").write_text(
        'Z,"Two\nlines",1,,,,,,1,75,,,,,,,,,,IB,75\n r ,,1,,,,,,2,20,,,,,,,,,,IB,20\n,,,,,,,,,,,,,,,,,,,,\n'
    )
    inventory = 'ID,NAME,POINT,LONG,LAT,HEADING\n75,"LOT ""É"", EAST",,-45.5,30.25,90\n'
    (tmp_path / "stop_inventory.csv").write_text(inventory, encoding="utf-8")
    tables = Tables(spark, tmp_path)
    assert_same_rows(
        check_pattern_stops(tables.pattern_stops, tables.stop_inventory),
        [
            (1, "Z", 75, True, 'LOT "É", EAST', -45.5, 30.25),
            (2, " r ", 20, False, None, None, None),
            (3, None, None, False, None, None, None),
        ],
    )


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_data(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope():
        inner_dir = scratch.new_scratch_folder(spark)
        (inner_dir / "note").write_text("")
    assert str(inner_dir).startswith(scratch.get_checkpoint_dir(spark))
    assert not inner_dir.exists()
    assert outer_df.count() == 3


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(mock_spark)
