"""An incrementally maintained table that stays correct with late, duplicate and out-of-order pings.

A late ping can split, extend or renumber existing results, and lateness is unbounded. A watermark
would drop such pings, and a state store would have to hold all history. Instead, pings are appended to a log
partitioned by date, and each micro-batch uses the batch operators to recompute only the affected keys.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from ridelens.operators.broadcasts import broadcast_if_small
from ridelens.schemas import LONG
from ridelens.scratch import materialize
from ridelens.sources.dated_table import DAY_PARTITION_COLUMNS, DatePartitionedTable

LOG_FOLDER = "_log"


class IncrementalTable:
    """Maintains ``table`` as the result of ``compute`` over all rows ever passed to ``update``.

    ``unit`` lists the key columns, which must include ``event_date``. Each result row may depend only on input
    rows with the same key. Exact duplicates must not affect the output of ``compute``, because a batch
    replayed after a restart is logged twice.
    """

    def __init__(
        self,
        table: DatePartitionedTable,
        unit: Sequence[str],
        compute: Callable[[DataFrame], DataFrame],
    ) -> None:
        self.table = table
        self.unit = list(unit)
        self.compute = compute

    def update(self, batch_df: DataFrame, batch_id: int) -> list[date]:
        """Append a batch to the log, recompute the results for the affected keys, and return their dates."""
        log_schema = StructType([*batch_df.schema, StructField("batch_id", LONG)])
        log = DatePartitionedTable(
            self.table.root.spark,
            self.table.root / LOG_FOLDER,
            log_schema,
            DAY_PARTITION_COLUMNS,
        )
        days = log.append(batch_df.withColumn("batch_id", lit(batch_id).cast(LONG)))
        if not days:
            return days
        history = log.read(days)
        logged_batch = history.filter(col("batch_id") == batch_id)
        affected_keys = broadcast_if_small(
            materialize(logged_batch.select(*self.unit).distinct())
        )
        recomputed = self.compute(history.join(affected_keys, self.unit, "left_semi"))

        self.table.recover()
        unchanged = self.table.read(days).join(affected_keys, self.unit, "left_anti")
        self.table.replace(unchanged.unionByName(recomputed), days)
        log.compact(days)
        return days
