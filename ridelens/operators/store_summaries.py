"""Control totals of stored pings, for validating a load. Raw sums of passenger counts do not represent ridership."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from ridelens.functions.aggregates import passenger_totals, total
from ridelens.functions.clock import hour_of_day, month_label, timestamp_at


def summarize_by_file(pings: DataFrame) -> DataFrame:
    """Return the ping count, passenger totals and time range per date and source file."""
    return pings.groupBy("event_date", "source_file").agg(
        count("*").alias("pings"),
        *passenger_totals(),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


def per_day(pings: DataFrame) -> DataFrame:
    """Return the ping count, bus count and passenger totals per date."""
    return _aggregate_volume(pings, ["event_date"])


def summarize_by_hour(pings: DataFrame) -> DataFrame:
    """Return the ping count, bus count and passenger totals per date and hour."""
    return _aggregate_volume(
        pings.withColumn("hour", hour_of_day(col("event_time"))), ["event_date", "hour"]
    )


def summarize_by_month(pings: DataFrame) -> DataFrame:
    """Return the ping count, first and last timestamp, and total boardings per month."""
    event_ts = timestamp_at(col("event_date"), col("event_time"))
    return pings.groupBy(month_label(col("event_date")).alias("month_label")).agg(
        count("*").alias("pings"),
        F.min(event_ts).alias("first_ts"),
        F.max(event_ts).alias("last_ts"),
        total("boardings").alias("boardings"),
    )


def _aggregate_volume(pings: DataFrame, by: Sequence[str]) -> DataFrame:
    return pings.groupBy(*by).agg(
        count("*").alias("pings"),
        count_distinct("bus_id").alias("buses"),
        *passenger_totals(),
    )
