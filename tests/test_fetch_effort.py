"""Test that small uploaded files are batched into a bounded number of tasks. All files are synthetic."""

from ridelens.locations import Location
from ridelens.sources.file_scans import fetch_contents
from ridelens.sources.listing import list_files
from tests.builders import values
from tests.effort import stage_tasks

PARTITION_DISCOVERY_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"


def test_task_count_does_not_grow_with_file_count(spark, setting, tmp_path):
    setting(f"{PARTITION_DISCOVERY_PREFIX}.threshold", 32)
    setting(f"{PARTITION_DISCOVERY_PREFIX}.parallelism", 10_000)
    parallelism = spark.sparkContext.defaultParallelism
    names = sorted(f"upload{i}" for i in range(40 * parallelism))
    for name in names:
        (tmp_path / name).write_text(name)
    folder = Location(spark, tmp_path)
    with stage_tasks(spark) as task_counts:
        contents_df = fetch_contents(folder, list_files(folder))
    assert max(task_counts) <= 2 * parallelism
    assert values(contents_df, "path", "content") == [
        (name, name.encode()) for name in names
    ]
    assert spark.conf.get(f"{PARTITION_DISCOVERY_PREFIX}.parallelism") == "10000"
