"""Tests that the ping store and the jobs that write to it are idempotent and recover from interruptions."""

from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from ridelens.locations import ManagedFolder
from ridelens.months import Month
from ridelens.operators.visits import stop_visits
from ridelens.plans import ingest, report, visit_table
from ridelens.plans.csv_import import import_csv
from ridelens.schemas import VISITS
from ridelens.sources.dated_table import DatePartitionedTable
from ridelens.sources.ping_store import MergeCounts, PingStore
from ridelens.sources.safe_folder import IncompleteWriteError
from ridelens.streaming.ingest import ingest_archives
from tests.builders import (
    HUB_A,
    LOT,
    MONDAY,
    TERMINAL,
    device_archive,
    ping,
    pings,
    raw_record,
    values,
)
from tests.comparing import assert_same_rows
from tests.faults import Stopped, stop_before_move

JANUARY = date(2026, 1, 5)
APRIL = date(2026, 4, 6)


def files(folder: Path) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with a duplicated ping in each of January and March, and a single ping in April."""
    duplicates = [
        ping(LOT, 10, event_date=day, source_file="z")
        for day in (JANUARY, JANUARY, MONDAY, MONDAY)
    ]
    ping_store = PingStore(spark, tmp_path / "store")
    ping_store.table.append(
        pings(spark, *duplicates, ping(LOT, 20, event_date=APRIL, source_file="z"))
    )
    return ping_store


@pytest.fixture
def uploads(tmp_path):
    """Create synthetic device archives for April to June, including a re-sent, an empty and a truncated file."""
    may_archive = device_archive(
        raw_record("260504080000", HUB_A, stop_front_door_entry="9"),
        raw_record("250504080000"),
    )
    contents = {
        "b260428.txt.zip": device_archive(raw_record("260428080000")),
        "b260430.txt.zip": device_archive(
            raw_record("260430235900"), raw_record("260501000100"), raw_record("bad")
        ),
        "b260504.txt.zip": may_archive,
        "resend_b260504.txt.zip": may_archive,
        "b260505.txt.zip": b"",
        "b260506.txt.zip": may_archive[:40],
        "b260610.txt.zip": device_archive(raw_record("260610080000")),
    }
    folder = tmp_path / "uploads"
    folder.mkdir()
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return folder


def test_merge_keeps_last_duplicate_and_leaves_other_months_unchanged(
    spark, store, tmp_path
):
    january_files = files(tmp_path / "store/year=2026/month=1")
    duplicates = [ping(LOT, 10, source_file=name) for name in "bba"]
    incoming_df = pings(spark, *duplicates, ping(LOT, 10, dest_sign_route_text=" "))
    for expected_new in (1, 0):
        counts = store.merge(incoming_df)
        assert counts == {
            Month(2026, 3): MergeCounts(
                rows_before=2, rows_incoming=4, rows_saved=2, rows_new=expected_new
            )
        }
        assert counts[Month(2026, 3)].duplicates_removed == 4
        assert values(store.read([Month(2026, 3)]), "source_file", "source_row") == [
            ("b", 2),
            ("f", 4),
        ]
    assert files(tmp_path / "store/year=2026/month=1") == january_files
    assert spark.read.parquet(str(tmp_path / "store")).count() == 5


def test_month_partition_is_sorted_by_time_across_files(
    spark, store, setting, tmp_path
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    store.merge(
        pings(
            spark,
            *(
                ping(LOT, n * 7919 % 86_400, event_date=date(2026, 3, n % 28 + 1))
                for n in range(200)
            ),
        )
    )
    part_files = sorted((tmp_path / "store/year=2026/month=3").glob("part-*"))
    rows = [
        row for path in part_files for row in pq.ParquetFile(path).read().to_pylist()
    ]
    timestamps = [(row["event_date"], row["event_time"]) for row in rows]
    assert len(part_files) > 1
    assert timestamps == sorted(timestamps)


@pytest.mark.parametrize("moves", range(6))
def test_merge_interrupted_at_any_rename_loses_no_data(spark, store, moves):
    late_df = pings(spark, ping(LOT, 30), ping(LOT, 40, event_date=APRIL))
    with stop_before_move(moves), pytest.raises(Stopped):
        store.merge(late_df)
    if moves == 0:
        assert values(store.read(), "event_time") == [10, 10, 10, 10, 20]
    else:
        pytest.raises(IncompleteWriteError, store.read)
    store.merge(late_df)
    assert values(store.read(), "event_time") == [10, 10, 10, 20, 30, 40]


def test_repeated_merges_leave_no_backup_files(spark, store, tmp_path):
    for second in range(20):
        store.merge(pings(spark, ping(LOT, 100 + second)))
    assert store.read([Month(2026, 3)]).count() == 21
    assert not files(tmp_path / "store/_changes")


def test_merge_never_deletes_externally_written_files(spark, store, tmp_path):
    pings(spark, ping(LOT, 30)).write.mode("append").parquet(
        str(tmp_path / "store/year=2026/month=3")
    )
    march_contents = set(files(tmp_path / "store/year=2026/month=3").values())
    for second in (40, 50):
        store.merge(
            pings(spark, ping(LOT, second), ping(LOT, second, event_date=APRIL))
        )
    (backup_dir,) = tmp_path.glob("store/_changes/*/old/year=2026/*")
    assert set(files(backup_dir).values()) == march_contents


def test_interrupted_cleanup_loses_no_data(spark, store):
    with mock.patch.object(
        ManagedFolder, "discard", side_effect=Stopped
    ), pytest.raises(Stopped):
        store.merge(pings(spark, ping(LOT, 30)))
    assert values(store.read(), "event_time") == [10, 10, 10, 20, 30]
    store.merge(pings(spark, ping(LOT, 40)))
    assert values(store.read(), "event_time") == [10, 10, 10, 20, 30, 40]


def test_all_ingest_jobs_handle_special_characters_in_paths(spark, network, tmp_path):
    names = ["_b", ".b", "resent 08:15 b", "[1] b", "%41 100% b", "_depot/.old/b"]
    uploads = tmp_path / "up loads %41"
    (uploads / "_depot/.old").mkdir(parents=True)
    for bus, name in enumerate(names):
        record = raw_record("260505080000", bus_id=str(bus), stop_front_door_entry="1")
        (uploads / f"{name}260505.txt.zip").write_bytes(device_archive(record))
    ingest.ingest_month(spark, "26", "05", uploads, tmp_path / "a")
    ingest.backfill(spark, Month(2026, 5), Month(2026, 5), uploads, tmp_path / "b")
    report_df = report.close_month(
        spark, "26", "05", uploads, tmp_path / "c", network, tmp_path / "reports"
    )
    ingest_archives(
        spark, uploads, tmp_path / "d", 2026, files_per_batch=4
    ).awaitTermination()
    assert values(report_df.filter("section = 'total'"), "value") == [len(names)]
    for name in "abcd":
        source_files = values(
            PingStore(spark, tmp_path / name).read(), "source_file", by=["bus_id"]
        )
        assert source_files == [f"{Path(name).name}260505.txt.zip" for name in names]


def test_csv_import_preserves_duplicates_and_is_idempotent(spark, store, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/march.csv").write_text(
        "EVENT_TYPE,EVENT_TIME,DATE\n" + "3,00:00:07,2026-03-02\n" * 2
    )
    (tmp_path / "csv/undated.csv").write_text("EVENT_TYPE,EVENT_TIME\n3,00:00:08\n")
    for _ in range(2):
        assert import_csv(spark, tmp_path / "csv", tmp_path / "store") == [
            Month(2026, 3)
        ]
        assert values(store.read([Month(2026, 3)]), "event_time") == [7, 7, 10, 10]
    rejected_df = spark.read.parquet(str(tmp_path / "store/_unreadable/csv-import"))
    assert_same_rows(rejected_df, [("undated.csv", "missing columns: DATE")])


def test_read_raises_for_missing_store_path(spark, tmp_path):
    pytest.raises(FileNotFoundError, PingStore(spark, tmp_path / "nowhere").read)


def test_replace_rejects_rows_outside_target_partitions(spark, store):
    with pytest.raises(ValueError, match="outside"):
        store.table.replace(pings(spark, ping(LOT, 1)), [APRIL])
    assert store.read().count() == 5


def test_ingest_includes_overlap_and_reports_unreadable_files(
    spark, uploads, tmp_path, caplog
):
    for _ in range(2):
        merge_counts = ingest.ingest_month(spark, "26", "05", uploads, tmp_path / "new")
        assert list(merge_counts) == [Month(2026, 4), Month(2026, 5)]
        assert values(
            PingStore(spark, tmp_path / "new").read(), "event_date", "source_file"
        ) == [
            (date(2026, 4, 30), "b260430.txt.zip"),
            (date(2026, 5, 1), "b260430.txt.zip"),
            (date(2026, 5, 4), "resend_b260504.txt.zip"),
        ]
    unreadable_df = spark.read.parquet(str(tmp_path / "new/_unreadable/2026-05"))
    assert values(unreadable_df, "file_name") == ["b260505.txt.zip", "b260506.txt.zip"]
    assert "b260506.txt.zip: not an intact zip" in caplog.text


def test_ingest_is_noop_for_month_without_files(spark, uploads, store, tmp_path):
    assert ingest.ingest_month(spark, "26", "09", uploads, tmp_path / "store") == {}
    assert store.read().count() == 5


@pytest.mark.parametrize(
    ("year", "month", "overlap"),
    [("2026", "05", 2), ("26", "13", 2), ("26", "05", -1), ("26", "05", 1.5)],
)
def test_ingest_rejects_invalid_arguments_before_writing(
    spark, uploads, tmp_path, year, month, overlap
):
    with pytest.raises(ValueError):
        ingest.ingest_month(spark, year, month, uploads, tmp_path / "new", overlap)
    assert not (tmp_path / "new").exists()


def test_interrupted_backfill_resumes_with_incomplete_months(spark, uploads, tmp_path):
    arguments = spark, Month(2026, 4), Month(2026, 6), uploads, tmp_path / "new"
    with stop_before_move(1, "new/year=2026/month=5"), pytest.raises(Stopped):
        ingest.backfill(*arguments)
    assert ingest.backfill(*arguments) == [Month(2026, 5), Month(2026, 6)]
    assert ingest.backfill(*arguments) == []
    assert [
        day.day
        for day in values(PingStore(spark, tmp_path / "new").read(), "event_date")
    ] == [28, 30, 1, 4, 10]


def test_report_fails_on_partially_written_store(
    spark, network, uploads, store, tmp_path
):
    report_args = tmp_path / "store", network, tmp_path / "reports"
    with stop_before_move(0, "store/year=2026/month=5"), pytest.raises(Stopped):
        report.close_month(spark, "26", "05", uploads, *report_args)
    with pytest.raises(IncompleteWriteError):
        report.monthly_report(spark, "26", "05", *report_args)
    assert not (tmp_path / "reports").exists()
    assert values(
        report.close_month(spark, "26", "05", uploads, *report_args).filter(
            "section = 'total'"
        ),
        "value",
    ) == [9]


def test_late_pings_split_a_stored_visit(spark, network, tmp_path):
    store = PingStore(spark, tmp_path / "store")
    visit_args = (tmp_path / "store", network, tmp_path / "visits")
    store.merge(
        pings(
            spark,
            ping(LOT, 10, boardings=2),
            ping(LOT, 30, boardings=3),
            ping(LOT, 10, event_date=JANUARY),
        )
    )
    visit_table.build_visits(spark, *visit_args)
    january_files = files(tmp_path / "visits/year=2026/month=1")

    late_df = pings(
        spark,
        ping(TERMINAL, 20, source_file="late"),
        ping(LOT, 5, event_date=APRIL, source_file="late"),
    )
    changes_df = visit_table.refresh_visits(spark, late_df, *visit_args)
    assert_same_rows(changes_df, [("R", MONDAY, 1, 3, 3, 5), ("R", APRIL, 0, 1, 0, 0)])
    assert visit_table.refresh_visits(spark, late_df, *visit_args).isEmpty()
    assert files(tmp_path / "visits/year=2026/month=1") == january_files

    next_batch_df = pings(spark, ping(HUB_A, 90, source_file="later"))
    with stop_before_move(0, "visits/year="), pytest.raises(Stopped):
        visit_table.refresh_visits(spark, next_batch_df, *visit_args)
    visit_table.refresh_visits(spark, next_batch_df, *visit_args)
    assert_same_rows(
        DatePartitionedTable(spark, tmp_path / "visits", VISITS).read(),
        stop_visits(store.read(), network),
    )
