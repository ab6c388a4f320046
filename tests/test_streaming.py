"""Tests that streaming results match batch results regardless of arrival order, batching and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridelens import schemas
from ridelens.functions.clock import at
from ridelens.queries.definitions import build_query_sql
from ridelens.sources import dated_table
from ridelens.sources.ping_store import PingStore
from ridelens.streaming import monitors
from ridelens.streaming.batches import stream_pings
from ridelens.streaming.ingest import ingest_archives
from tests.builders import (
    HUB_A,
    HUB_B,
    LOT,
    MONDAY,
    arrow_table,
    device_archive,
    ping,
    raw_record,
    values,
)
from tests.comparing import assert_matches_sql, connect
from tests.faults import stop_before_move


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def deliver(spark, network, feed, tmp_path):
    """Return a function that writes a ping file to the feed, runs a monitor on it and returns the output table."""

    def run_batch(monitor, *rows):
        file_name = f"{len(list(feed.iterdir()))}.parquet"
        numbered_rows = (
            {**row, "source_file": file_name, "source_row": row_number}
            for row_number, row in enumerate(rows)
        )
        pq.write_table(arrow_table(schemas.PINGS, numbered_rows), feed / file_name)
        return monitor(stream_pings(spark, feed, 1), network, tmp_path / "out").result()

    return run_batch


@pytest.mark.parametrize(
    ("monitor", "expected", "extra_columns"),
    [
        (monitors.stop_visits, "stop_visits", []),
        (monitors.activity, "fleet_activity", ["event_date"]),
        (monitors.overload_alerts, "overloaded_loops", []),
        (monitors.headway_compliance, "daily_headway_compliance", []),
    ],
)
def test_monitor_matches_sql_after_unordered_overlapping_batches_and_restart(
    spark,
    awkward_folder,
    awkward_tables,
    feed,
    tmp_path,
    monitor,
    expected,
    extra_columns,
):
    shuffled_pings = pq.read_table(awkward_folder / "pings.parquet")
    midpoint = len(shuffled_pings) // 2
    pq.write_table(shuffled_pings[: midpoint + 200], feed / "1.parquet")
    pq.write_table(shuffled_pings[midpoint:], feed / "2.parquet")

    def run_monitor():
        return monitor(
            stream_pings(spark, feed, 1), awkward_tables.network, tmp_path / "out"
        ).result()

    with stop_before_move(1, "out/year=2026/month=4"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_monitor()
    assert_matches_sql(
        run_monitor().drop(*extra_columns),
        connect(awkward_folder),
        build_query_sql(expected),
    )


def test_late_ping_retracts_alert(deliver):
    hub_pings = ping(HUB_A, at(8), boardings=40), ping(HUB_B, at(8, 2), boardings=40)
    assert values(deliver(monitors.overload_alerts, *hub_pings), "hub_load") == [80]
    assert deliver(monitors.overload_alerts, ping(LOT, at(8, 1), bus_id=2)).isEmpty()


def test_log_compaction_preserves_all_pings(deliver, monkeypatch, tmp_path):
    monkeypatch.setattr(dated_table, "WRITES_PER_COMPACTION", 2)
    for stop, minute in ((LOT, 0), (LOT, 2), (HUB_A, 1)):
        visits_df = deliver(monitors.stop_visits, ping(stop, at(8, minute)))
    assert values(visits_df, "stop_id", by=["visit_seq"]) == [LOT, HUB_A, LOT]
    assert len(list(tmp_path.glob("out/_log/year=*/month=*/day=*/part-*"))) == 1


@pytest.mark.parametrize(
    "monitor",
    [monitors.activity, monitors.overload_alerts, monitors.headway_compliance],
)
def test_batch_rewrites_only_affected_day_and_leaves_no_backups(
    deliver, tmp_path, monitor
):
    def make_two_bus_pings(day, hour):
        return [
            ping(
                HUB_A,
                at(hour, 5 * bus),
                bus_id=hour + bus,
                boardings=70,
                event_date=day,
            )
            for bus in range(2)
        ]

    deliver(
        monitor,
        *make_two_bus_pings(MONDAY, 9),
        *make_two_bus_pings(MONDAY + timedelta(days=1), 9),
    )
    tuesday_files = list(tmp_path.glob("out/year=2026/month=3/day=3/part-*"))
    assert (
        deliver(monitor, *make_two_bus_pings(MONDAY, 15))
        .groupBy("event_date")
        .count()
        .count()
        == 2
    )
    assert tuesday_files and all(file.exists() for file in tuesday_files)
    assert not list(tmp_path.glob("out/**/_changes/*"))


def test_late_ping_updates_first_headway_of_next_service_day(deliver):
    thursday = MONDAY + timedelta(days=3)
    assert deliver(
        monitors.headway_compliance, ping(LOT, at(9, 5), event_date=thursday)
    ).isEmpty()
    assert values(
        deliver(monitors.headway_compliance, ping(LOT, at(9))), "event_date", "met"
    ) == [(thursday, 1.0)]
    assert deliver(monitors.headway_compliance, ping(LOT, at(11))).isEmpty()


def test_batch_without_usable_pings_is_noop(deliver):
    assert deliver(monitors.headway_compliance, ping(LOT, at(8), run_id=None)).isEmpty()


def test_archive_ingest_stores_each_ping_exactly_once(spark, feed, tmp_path, caplog):
    def upload(name, content):
        (feed / name).write_bytes(content)

    def run_ingest():
        ingest_archives(spark, feed, tmp_path / "store", 2026).awaitTermination()
        return values(PingStore(spark, tmp_path / "store").read(), "event_time")

    first, second, third = (
        raw_record(timestamp)
        for timestamp in ("260430000001", "260501000002", "260501000003")
    )
    upload(
        "b260430.txt.zip",
        device_archive(first, first, second, raw_record("250501000004")),
    )
    with stop_before_move(1, "store/year="), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_ingest()
    assert run_ingest() == [1, 2]

    upload("resend_b260430.txt.zip", device_archive(first, second, third))
    upload("b260532.txt.zip", device_archive(raw_record("260501000005")))
    upload("b260502.txt.zip", b"made-up bytes that are no zip")
    upload("b260503.txt.zip", b"")
    assert run_ingest() == [1, 2, 3]
    assert "b260502.txt.zip: not an intact zip" in caplog.text
    assert "b260503.txt.zip: no content" in caplog.text

    caplog.clear()
    upload("b260502.txt.zip", device_archive(third, raw_record("260502000006")))
    assert run_ingest() == run_ingest() == [1, 2, 3, 6]
    assert "skipped" not in caplog.text
