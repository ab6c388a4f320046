"""Spark session setup for the CLI. Master, memory and checkpoint directory come from the cluster configuration."""

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Recording the Python call site costs about ten JVM calls per column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Percentiles and date sets have small buffers, so a task can hold many groups before the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    # A study generates a few hundred classes, many of them alike. Cache them and reuse them across identical stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Jobs read explicit file paths. By default, Spark would launch a task per file just to look up its size.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "256",
    # Delete checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def session_builder(app_name: str = "ridelens") -> SparkSession.Builder:
    """Return a session builder with performance and cleanup settings, none of which affect results."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
