"""Capture Spark physical plans and task counts."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written as Parquet inside the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args: object) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


@contextmanager
def stage_tasks(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    task_counts = []
    job_group = uuid.uuid4().hex
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    )
    task_counts += [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]
