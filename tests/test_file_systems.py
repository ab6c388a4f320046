"""Test file access through the Spark session's Hadoop file systems. All device files are synthetic."""

import zlib
from pathlib import Path
from unittest import mock

import pytest

from ridelens import locations
from ridelens.locations import Location
from ridelens.months import Month
from ridelens.plans import ingest
from ridelens.plans.csv_import import import_csv
from ridelens.sources import file_scans, listing
from ridelens.sources.ping_store import PingStore
from tests.builders import device_archive, raw_record, values

MAY = Month(2026, 5)


def upload(folder: Path, name: str, second: int) -> Path:
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(device_archive(raw_record(f"2605050000{second:02d}")))
    return folder / name


def set_readable(file: Path, is_readable: bool) -> None:
    """Write a valid or invalid Hadoop checksum for a small local file. An invalid checksum makes every read fail."""
    checksum = zlib.crc32(file.read_bytes()) ^ (not is_readable)
    file.with_name(f".{file.name}.crc").write_bytes(
        b"crc\0" + (4096).to_bytes(4) + checksum.to_bytes(4)
    )


def test_ingest_and_csv_import_support_viewfs_paths(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.depots.link./data", tmp_path.as_uri()
    )
    for second, name in enumerate(["b", "_b", ".old/[1] %41+b"], 1):
        upload(tmp_path / "uploads", f"{name}260505.txt.zip", second)
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/_may.csv").write_text(
        "DATE,EVENT_TIME,EVENT_TYPE\n2026-05-05,00:00:04,3\n"
    )
    uploads_uri, csv_uri, store_uri = (
        f"viewfs://depots/data/{name}" for name in ("uploads", "csv", "store")
    )
    ingest.ingest_month(spark, "26", "05", uploads_uri, store_uri)
    import_csv(spark, csv_uri, store_uri)
    assert values(PingStore(spark, store_uri).read(), "event_time") == [1, 2, 3, 4]


def test_retries_transient_read_failure(spark, tmp_path):
    flaky_file = upload(tmp_path / "uploads", "a260505.txt.zip", 1)
    upload(tmp_path / "uploads", "b260505.txt.zip", 2)
    set_readable(flaky_file, False)
    with mock.patch.object(
        file_scans,
        "time",
        **{"sleep.side_effect": lambda _: set_readable(flaky_file, True)},
    ) as mock_time:
        counts = ingest.ingest_month(
            spark, "26", "05", tmp_path / "uploads", tmp_path / "store"
        )
    assert mock_time.sleep.call_count == 1 and counts[MAY].rows_incoming == 2
    assert spark.read.parquet(str(tmp_path / "store/_unreadable/2026-05")).isEmpty()


def test_backfill_retries_month_for_read_failure_but_not_for_corrupt_archive(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(file_scans, "RETRY_PAUSES", [0])
    args = spark, MAY, MAY, tmp_path / "uploads", tmp_path / "store"
    unreadable_file = upload(tmp_path / "uploads", "a260505.txt.zip", 1)
    (tmp_path / "uploads/b260505.txt.zip").write_bytes(b"no zip")
    set_readable(unreadable_file, False)
    assert ingest.backfill(*args) == [MAY]
    set_readable(unreadable_file, True)
    assert ingest.backfill(*args) == [MAY]
    assert ingest.backfill(*args) == []
    assert values(PingStore(spark, tmp_path / "store").read(), "event_time") == [1]


def test_paginated_listing_returns_all_files(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(locations, "_ENTRIES_PER_PAGE", 7)
    monkeypatch.setattr(listing, "_FILES_PER_WRITE", 40)
    assert listing.list_files(Location(spark, tmp_path)).isEmpty()
    paths = sorted(
        f"{prefix}{i}" for i in range(30) for prefix in ("f", f"_{i}/", f"d/.{i}/a:")
    )
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    files_df = listing.list_files(Location(spark, tmp_path))
    assert values(files_df, "path", "size") == [(path, len(path)) for path in paths]


@pytest.mark.parametrize(("files", "sizes"), [(0, []), (6, [3, 3]), (7, [3, 3, 1])])
def test_pagination_has_no_trailing_empty_page(
    spark, monkeypatch, tmp_path, files, sizes
):
    monkeypatch.setattr(locations, "_ENTRIES_PER_PAGE", 3)
    for i in range(files):
        (tmp_path / str(i)).touch()
    assert list(map(len, Location(spark, tmp_path).pages())) == sizes


def test_watcher_reports_changed_folders_until_acknowledged(spark, tmp_path):
    for name in ("april/a", "may/b"):
        upload(tmp_path, name, 1)
    watcher = listing.FolderWatcher(Location(spark, tmp_path))
    assert (
        values(watcher.look(), "path")
        == values(watcher.look(), "path")
        == ["april/a", "may/b"]
    )
    watcher.settle()
    assert watcher.look() is None
    (tmp_path / "may/b").write_bytes(b"sent again")
    assert values(watcher.look(), "path") == ["may/b"]
