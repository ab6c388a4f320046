"""Helpers for starting micro-batch streaming queries with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridelens.locations import AnyPath, Location
from ridelens.schemas import PINGS
from ridelens.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, int], object]

# By default a file stream ignores files that are a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"


def stream_pings(
    spark: SparkSession, folder: AnyPath, files_per_batch: int
) -> DataFrame:
    """Stream pings from Parquet files as they arrive in a folder."""
    reader = spark.readStream.schema(PINGS).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(str(folder))


def trigger_stream(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()


def start(
    stream: DataFrame, on_batch: BatchHandler, output: Location, interval: str | None
) -> StreamingQuery:
    """Run ``on_batch`` at an ``interval`` such as ``"1 minute"`` or, if ``None``, until the backlog is processed.

    Progress is checkpointed in ``<output>/_checkpoint``. Spark replays the unfinished batch after a restart, so
    ``on_batch`` must be idempotent.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.foreachBatch(scratch_scope()(on_batch))
        .option("checkpointLocation", str(output / "_checkpoint"))
        .trigger(**trigger)
        .start()
    )
