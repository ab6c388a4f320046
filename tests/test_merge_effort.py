"""Check that a merge shuffles and writes each ping once, and that its metrics are independent of partitioning."""

import re
from datetime import date

import pytest

from ridelens.months import Month
from ridelens.operators import hot_days, time_ranges
from ridelens.plans import visit_table
from ridelens.sources.ping_store import MergeCounts, PingStore
from tests.builders import LOT, MONDAY, TERMINAL, ping, pings, values
from tests.comparing import assert_same_rows
from tests.effort import written_plans


def test_merge_shuffles_and_writes_pings_once(spark, tmp_path):
    store = PingStore(spark, tmp_path)
    store.append(pings(spark, ping(LOT, 10), ping(LOT, 10)))
    with written_plans() as plans:
        store.merge(pings(spark, ping(LOT, 20)))
    (plan,) = plans
    assert len(re.findall(r"\bExchange ", plan)) == 1
    assert values(store.read(), "event_time") == [10, 20]


def test_refresh_writes_pings_once(spark, network, tmp_path):
    job_args = tmp_path / "store", network, tmp_path / "visits"
    PingStore(spark, tmp_path / "store").table.append(
        pings(spark, ping(LOT, 10, boardings=2))
    )
    visit_table.build_visits(spark, *job_args)
    with written_plans() as plans:
        changes = visit_table.refresh_visits(
            spark, pings(spark, ping(TERMINAL, 20, boardings=1)), *job_args
        )
    assert_same_rows(changes, [("R", MONDAY, 1, 2, 2, 3)])
    assert sum("odometer_distance" in plan for plan in plans) == 1


def test_range_partitioned_merge_keeps_latest_duplicates_in_time_order(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(time_ranges, "sorting_tasks", lambda df, count: 5)
    store = PingStore(spark, tmp_path)
    seconds = [None, *range(0, 86_400, 2_399)]
    store.table.append(
        pings(spark, *(ping(LOT, second, source_file="z") for second in seconds * 2))
    )
    store.merge(
        pings(
            spark,
            *(
                ping(LOT, second, source_file=name)
                for name in "ba"
                for second in seconds[::2]
            ),
        )
    )
    part_files = sorted(tmp_path.glob("year=2026/month=3/part-*"))
    rows = [
        (row.event_time, row.source_file)
        for path in part_files
        for row in spark.read.parquet(str(path)).collect()
    ]
    assert len(part_files) == 5
    assert rows == [(second, "bz"[index % 2]) for index, second in enumerate(seconds)]


@pytest.mark.parametrize(
    ("limit", "writes"), [(100, 1), (2, 2)], ids=["usual", "flood"]
)
def test_merge_collects_monthly_counts_during_write(
    spark, setting, tmp_path, limit, writes
):
    setting(hot_days.MAX_PINGS_SETTING, limit)
    store = PingStore(spark, tmp_path)
    april_ping = ping(LOT, 5, event_date=date(2026, 4, 30))
    store.table.append(
        pings(spark, *[ping(LOT, 10)] * 3, ping(LOT, 30, event_date=date(2026, 3, 31)))
    )
    with written_plans() as plans:
        counts = store.merge(
            pings(spark, ping(LOT, 10), ping(LOT, 20), april_ping, april_ping)
        )
    assert counts == {
        Month(2026, 3): MergeCounts(4, 2, 3, 1),
        Month(2026, 4): MergeCounts(0, 2, 1, 1),
    }
    assert values(store.read(), "event_time") == [5, 10, 20, 30]
    assert len(plans) == writes
