"""Tests that pings are partitioned into balanced, consecutive time ranges for storage. The CSV data is synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, spark_partition_id, unix_date

from ridelens.operators import hot_days
from ridelens.operators.time_ranges import repartition_by_time
from ridelens.plans.csv_import import import_csv
from ridelens.sources.ping_store import PingStore
from tests.builders import values
from tests.effort import written_plans


def test_csv_import_avoids_range_partitioning_sampling_pass(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv/a.csv").write_text(
        "DATE,EVENT_TIME,EVENT_TYPE\n2026-03-02,00:00:07,3\n2026-03-01,,3\n"
    )
    with written_plans() as plans:
        import_csv(spark, tmp_path / "csv", tmp_path / "store")
    assert not any("rangepartitioning" in plan for plan in plans)
    stored_rows = values(
        PingStore(spark, tmp_path / "store").read(), "event_date", "event_time"
    )
    assert stored_rows == [(date(2026, 3, 1), None), (date(2026, 3, 2), 7)]


@pytest.mark.parametrize(
    "clock",
    ["if(id % 99 = 0, NULL, id * 7919 % 86400)", "0"],
    ids=["running", "frozen"],
)
def test_time_partitions_are_consecutive_and_bounded_in_size(spark, setting, clock):
    setting(hot_days.MAX_PINGS_SETTING, 10_000)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    time_exprs = (
        "date_from_unix_date(int(id % 2 - 1)) AS event_date",
        f"int({clock}) AS event_time",
    )
    partitioned_df = repartition_by_time(
        spark.range(120_000).selectExpr(
            *time_exprs, "'f' AS source_file", "id AS source_row"
        )
    )
    sort_key = unix_date("event_date") * 100_000 + coalesce("event_time", lit(-1))
    agg_exprs = (
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        count("*").alias("size"),
    )
    ranges = sorted(
        partitioned_df.withColumn("part", spark_partition_id())
        .groupBy("part")
        .agg(*agg_exprs)
        .collect()
    )
    assert (
        sum(partition.size for partition in ranges) == 120_000
        and max(partition.size for partition in ranges) <= 30_000
    )
    assert all(
        previous.last <= current.first for previous, current in zip(ranges, ranges[1:])
    )


def test_rows_per_task_are_bounded_for_any_input_size(spark):
    for row_count in (10**exponent for exponent in range(12)):
        assert (
            row_count / hot_days.sorting_tasks(spark.range(0), row_count)
            <= 8 * hot_days.DEFAULT_MAX_PINGS
        )
