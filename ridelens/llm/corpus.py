"""Spark helpers shared by the operators: input tables, document keys and materialization of intermediate results."""

import math
import os
import threading
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from ridelens.scratch import materialize

# A document is identified by its id and text. ``variant``, a hash of the text, distinguishes texts that share an id.
DOCUMENT_KEY_COLUMNS = ["doc_id", "variant"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Per-session stack of previous shuffle cleanup settings, with one entry per active ``materialize_and_cleanup`` call.
_saved_cleanup_settings: WeakKeyDictionary[SparkSession, list[str]] = (
    WeakKeyDictionary()
)
_cleanup_setting_lock = threading.Lock()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder`` (default: ``$TOKENIZER_DIR``). Executors do not need it."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def variant() -> Column:
    return F.hash(text_or_empty())


def document_key() -> Column:
    """Return a struct of ``doc_id`` and ``variant`` for use as a null-safe join key."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), variant().alias("variant")
    )


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text``, replacing null text with an empty string."""
    return docs_df.select(
        col("doc_id").cast("long"),
        variant().alias("variant"),
        text_or_empty().alias("text"),
    )


def get_unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names."""
    temp_col = get_unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {name: col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files so that disk usage does not accumulate across steps.

    Spark's shuffle cleanup setting is session-wide. With concurrent calls, the last to finish restores its value.
    """
    spark = df.sparkSession
    with _cleanup_setting_lock:
        _saved_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        with _cleanup_setting_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_cleanup_settings[spark].pop())


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_bucket_count(df: DataFrame, total_size: float, bucket_size: float) -> int:
    """Return the bucket count needed for ``total_size`` at ``bucket_size`` each, at least one per shuffle partition."""
    return max(get_shuffle_partitions(df), math.ceil(total_size / bucket_size))
