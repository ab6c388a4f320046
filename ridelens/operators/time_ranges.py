"""Range-partition dated pings by time, keeping each partition small enough to sort in memory.

Spark's range partitioning needs an extra full scan just to find its bounds. Counting rows per ten-minute slot reads
only two columns, has a result size bounded by the date range, and also determines how many partitions are needed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id, zeroifnull

from ridelens.functions.clock import DAY, MINUTE
from ridelens.operators.broadcasts import broadcast_lookup
from ridelens.operators.hot_days import max_pings, sorting_tasks
from ridelens.schemas import PING_LINEAGE_COLUMNS

TIME_ORDER = ("event_date", "event_time", *PING_LINEAGE_COLUMNS)
RANGE_COLUMN = "time_range"

_SLOT_SEC = 10 * MINUTE
# Monotonically non-decreasing in date and time. Null times come first, as in an ascending sort.
EVENT_SECONDS_SQL = (
    f"bigint(unix_date(event_date)) * {DAY} + least(greatest(event_time, 0), {DAY - 1})"
)


def repartition_by_time(pings: DataFrame) -> DataFrame:
    """Repartition pings into consecutive ranges of ``TIME_ORDER``."""
    partitioned = repartition_by_slot_counts(pings)
    return repartition_by_salted_range(pings) if partitioned is None else partitioned


def repartition_by_slot_counts(pings: DataFrame) -> DataFrame | None:
    """Range-partition pings, keeping equal timestamps together, and add the partition ID as ``RANGE_COLUMN``.

    Return None if any ten-minute slot is too large for one task, e.g. due to a frozen clock or heavy duplication.
    """
    slotted = pings.withColumn("slot", expr(f"({EVENT_SECONDS_SQL}) div {_SLOT_SEC}"))
    slots = slotted.groupBy("slot").count().toArrow().sort_by("slot")
    counts = slots["count"].to_numpy()
    if counts.max(initial=0) > max_pings(pings):
        return None
    total_rows = max(int(counts.sum()), 1)
    num_partitions = sorting_tasks(pings, total_rows)
    slot_ranges = pa.table(
        {
            "slot": slots["slot"],
            RANGE_COLUMN: (counts.cumsum() - counts) * num_partitions // total_rows,
        }
    )
    assigned = slotted.join(
        broadcast_lookup(pings.sparkSession.createDataFrame(slot_ranges)),
        "slot",
        "left",
    )
    return assigned.select(
        *pings.columns, zeroifnull(RANGE_COLUMN).cast("int").alias(RANGE_COLUMN)
    ).repartitionById(num_partitions, RANGE_COLUMN)


def repartition_by_salted_range(pings: DataFrame) -> DataFrame:
    """Range-partition pings at arbitrary boundaries. Salting lets even exact duplicates span several partitions."""
    return (
        pings.withColumn("salt", spark_partition_id())
        .repartitionByRange(*TIME_ORDER, "salt")
        .drop("salt")
    )
