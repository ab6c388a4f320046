"""Tests that writes to the ping store and visit table are incremental and clean up obsolete files where allowed."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from ridelens.locations import ManagedFolder
from ridelens.months import Month
from ridelens.operators import hot_days
from ridelens.operators.visits import stop_visits
from ridelens.plans import visit_table
from ridelens.plans.compaction import compact_store, disk_report
from ridelens.schemas import VISITS
from ridelens.sources.dated_table import DatePartitionedTable
from ridelens.sources.ping_store import MergeCounts, PingStore
from tests.builders import HUB_A, LATITUDES, LOT, MONDAY, TERMINAL, ping, pings, values
from tests.comparing import assert_same_rows
from tests.faults import Stopped, another_run, stop_before_move

MARCH, APRIL = Month(2026, 3), date(2026, 4, 6)


def make_ping_on_day(day: int, second: int, **columns: object) -> dict:
    return ping(
        LOT, second, event_date=date(2026, 3, day), source_row=second, **columns
    )


def list_part_files(folder: Path) -> set[str]:
    return {path.name for path in folder.rglob("part-*")}


def parse_part_file_days(file_names: set[str]) -> list[int]:
    return sorted(int(name.split("-")[1]) for name in file_names)


def read_stored_event_times(folder: Path) -> list[tuple[int, int]]:
    tables = (
        pq.ParquetFile(path).read()
        for path in sorted(folder.glob("year=2026/month=3/part-*"))
    )
    return [
        (row["event_date"].day, row["event_time"])
        for table in tables
        for row in table.to_pylist()
    ]


@pytest.fixture
def store(spark, tmp_path):
    """Return a store with two pings on each of three days in March, merged by a previous run."""
    with another_run():
        PingStore(spark, tmp_path).merge(
            pings(
                spark,
                *(
                    make_ping_on_day(day, second)
                    for day in (2, 9, 10)
                    for second in (10, 30)
                )
            )
        )
    return PingStore(spark, tmp_path)


def test_late_ping_rewrites_only_the_file_for_its_date(spark, store, tmp_path):
    files_before = list_part_files(tmp_path)
    counts = store.merge(
        pings(
            spark,
            make_ping_on_day(9, 20),
            make_ping_on_day(9, 30),
            make_ping_on_day(10, 10),
        )
    )
    assert counts == {
        MARCH: MergeCounts(rows_before=6, rows_incoming=3, rows_saved=7, rows_new=1)
    }
    assert files_before - list_part_files(tmp_path / "year=2026") == list_part_files(
        tmp_path / "_changes"
    )
    assert parse_part_file_days(list_part_files(tmp_path / "_changes")) == [9]
    assert read_stored_event_times(tmp_path) == [
        (2, 10),
        (2, 30),
        (9, 10),
        (9, 20),
        (9, 30),
        (10, 10),
        (10, 30),
    ]


def test_merging_duplicates_is_noop_unless_source_file_differs(spark, store, tmp_path):
    files_before = list_part_files(tmp_path)
    assert (
        store.merge(pings(spark, make_ping_on_day(2, 10), make_ping_on_day(2, 10)))[
            MARCH
        ].duplicates_removed
        == 2
    )
    assert list_part_files(tmp_path) == files_before
    store.merge(pings(spark, make_ping_on_day(2, 10, source_file="a")))
    assert values(store.read(), "source_file") == ["a", *"fffff"]


def test_merge_also_deduplicates_previously_appended_dates(spark, store, tmp_path):
    store.append(
        pings(
            spark,
            make_ping_on_day(2, 10),
            make_ping_on_day(20, 5),
            make_ping_on_day(20, 5),
        )
    )
    assert store.merge(pings(spark, make_ping_on_day(25, 1))) == {
        MARCH: MergeCounts(9, 1, 8, 1)
    }
    assert parse_part_file_days(list_part_files(tmp_path / "_changes")) == [2]
    assert parse_part_file_days(list_part_files(tmp_path / "year=2026")) == [
        2,
        9,
        10,
        20,
        25,
    ]


def test_index_lets_readers_skip_counting_pings_per_bus_day(
    spark, store, setting, tmp_path
):
    def find_oversized_dates() -> list | None:
        with mock.patch.object(hot_days, "materialize", lambda df: df):
            with mock.patch.object(type(store.read()), "isEmpty", return_value=False):
                oversized_df = hot_days.oversized_days(
                    store.read().filter("event_time > 0").select("bus_id", "event_date")
                )
        return oversized_df and values(oversized_df, "event_date")

    setting(hot_days.MAX_PINGS_SETTING, 2)
    assert find_oversized_dates() is None
    store.add_new(pings(spark, make_ping_on_day(2, 20)))
    assert find_oversized_dates() == [MONDAY]
    setting(hot_days.MAX_PINGS_SETTING, 3)
    assert find_oversized_dates() is None
    pings(spark, make_ping_on_day(2, 21)).write.mode("append").parquet(
        str(tmp_path / "year=2026/month=3")
    )
    assert find_oversized_dates() == [MONDAY]


def test_compaction_restores_sort_order_and_removes_orphaned_files(spark, tmp_path):
    store = PingStore(spark, tmp_path)
    store.append(
        pings(
            spark,
            make_ping_on_day(2, 30, boardings=4),
            *[ping(LOT, 1, event_date=APRIL, source_row=1)] * 2
        )
    )
    with stop_before_move(0), pytest.raises(Stopped):
        store.merge(pings(spark, make_ping_on_day(2, 50)))
    with mock.patch.object(
        ManagedFolder, "discard", side_effect=Stopped
    ), pytest.raises(Stopped):
        store.merge(pings(spark, make_ping_on_day(2, 40)))
    store.add_new(pings(spark, make_ping_on_day(2, 35, alightings=1)))
    assert values(disk_report(store), "year_month", "pings", "rows_on_disk") == [
        ("2026-03", 3, 6),
        ("2026-04", 2, 2),
    ]

    expected_rows = store.read().collect()
    with stop_before_move(2), pytest.raises(Stopped):
        compact_store(spark, tmp_path)
    for _ in range(2):
        assert_same_rows(
            compact_store(spark, tmp_path),
            [("2026-03", 3, 4, 1, 3), ("2026-04", 2, 0, 0, 2)],
        )
    assert_same_rows(store.read(), expected_rows)
    assert read_stored_event_times(tmp_path) == [(2, 30), (2, 35), (2, 40)]


def test_compaction_reports_but_retains_files_from_previous_run(
    spark, store, tmp_path, caplog
):
    store.merge(pings(spark, make_ping_on_day(9, 20)))
    assert_same_rows(compact_store(spark, tmp_path), [("2026-03", 7, 0, 0, 9)])
    (backup_dir,) = tmp_path.glob("_changes/*")
    assert str(backup_dir) in caplog.text and parse_part_file_days(
        list_part_files(backup_dir)
    ) == [9]


def test_relocating_a_stop_rebuilds_only_affected_months(spark, network, tmp_path):
    def rebuild_and_verify(updated_network):
        changes = visit_table.rebuild_visits(
            spark, tmp_path / "store", updated_network, tmp_path / "visits"
        ).collect()
        assert_same_rows(
            DatePartitionedTable(spark, tmp_path / "visits", VISITS).read(),
            stop_visits(store.read(), updated_network),
        )
        return changes

    store = PingStore(spark, tmp_path / "store")
    loop_pings = (
        ping(TERMINAL, 10, boardings=2),
        ping(LOT, 20, boardings=5),
        ping(TERMINAL, 30, boardings=3),
    )
    store.append(pings(spark, *loop_pings, ping(HUB_A, 10, event_date=APRIL)))
    visit_table.build_visits(spark, tmp_path / "store", network, tmp_path / "visits")
    unaffected_files = list_part_files(tmp_path / "store") | list_part_files(
        tmp_path / "visits/year=2026/month=4"
    )

    shifted_latitude = when(col("stop_id") == LOT, LATITUDES[LOT] + 0.002).otherwise(
        col("latitude")
    )
    shifted_network = replace(
        network, inventory=network.inventory.withColumn("latitude", shifted_latitude)
    )
    assert_same_rows(
        rebuild_and_verify(shifted_network),
        [("R", "2026-03", TERMINAL, 2, 1, 5, 3), ("R", "2026-03", LOT, 1, 0, 5, 0)],
    )
    files_after = list_part_files(tmp_path)
    assert (
        rebuild_and_verify(shifted_network) == []
        and list_part_files(tmp_path) == files_after > unaffected_files
    )

    with stop_before_move(1, "visits/_changes"), pytest.raises(Stopped):
        rebuild_and_verify(network)
    assert len(rebuild_and_verify(shifted_network)) == 2
