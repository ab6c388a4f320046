"""Size-checked broadcast join hints. All broadcast hints in the library go through this module.

A DataFrame that exceeds the size limit is returned unchanged. The join then falls back to a shuffle, and adaptive
query execution (AQE) handles skewed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BYTES_SETTING = "spark.ridelens.broadcast.maxBytes"
DEFAULT_MAX_BYTES = 128 * 1024 * 1024

# Estimated bytes per value in a hash table, and the ratio of in-memory size to compressed file size.
_BYTES_PER_FIELD = 16
_FILE_EXPANSION = 6


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits within the size limit. Triggers a ``count()`` action."""
    max_rows = _max_bytes(df) // (_BYTES_PER_FIELD * len(df.columns))
    return broadcast(df) if df.count() <= max_rows else df


def broadcast_lookup(
    df: DataFrame, made_from: Sequence[DataFrame] = (), growth: int = 1
) -> DataFrame:
    """Like ``broadcast_if_small``, but checks file sizes first, which usually avoids a count for manually maintained tables.

    Spark estimates the size of a join or explode by multiplying its inputs, so without a hint it would shuffle all
    pings to join a lookup table of a few thousand rows. The caller supplies a tighter bound: ``df`` is at most
    ``growth`` times the total size of the source tables in ``made_from``.
    """
    file_bytes = sum(estimated_bytes(source) for source in made_from or [df])
    if file_bytes * growth * _FILE_EXPANSION <= _max_bytes(df):
        return broadcast(df)
    return broadcast_if_small(df)


def repartition_for_skew_join(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to its source rows, so that skewed keys can be split.

    AQE applies skew join optimization only if both sides of the join come directly from a shuffle.
    """
    return aggregated_df.hint("rebalance")


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the total file size for a scan, or a very large value if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _max_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_BYTES_SETTING, str(DEFAULT_MAX_BYTES)))
