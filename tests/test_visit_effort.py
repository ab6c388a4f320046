"""Tests that sessionization scales by adding tasks while keeping the rows per task bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from ridelens.operators import hot_days
from ridelens.operators.visits import sessionize_pings, stop_visits
from ridelens.sources.ping_store import PingStore
from tests.builders import LOT, ping, pings


@pytest.fixture
def fleet(spark, setting, monkeypatch):
    """Return one ping per bus for 200 buses per core, with the session set to sort about 50 rows per task."""
    setting(hot_days.MAX_PINGS_SETTING, 25)
    monkeypatch.setattr(hot_days, "_FEWEST_ROWS_PER_TASK", 1)
    return pings(
        spark,
        *(
            ping(LOT, 10, bus_id=bus)
            for bus in range(200 * spark.sparkContext.defaultParallelism)
        )
    )


def compute_task_sizes(df):
    with_partition_id_df = df.withColumn("task", spark_partition_id())
    return [
        size
        for _, size in with_partition_id_df.groupBy("task")
        .agg(F.sum("visit_seq"))
        .collect()
    ]


@pytest.mark.parametrize("number", [stop_visits, sessionize_pings])
def test_many_small_bus_days_are_distributed_across_sort_tasks(fleet, network, number):
    sizes = compute_task_sizes(number(fleet, network))
    assert sum(sizes) == fleet.count() and max(sizes) <= 100


def test_task_sizes_are_bounded_when_using_store_index(spark, fleet, network, tmp_path):
    PingStore(spark, tmp_path).append(fleet)
    sizes = compute_task_sizes(stop_visits(PingStore(spark, tmp_path).read(), network))
    assert sum(sizes) == fleet.count() and max(sizes) <= 100
