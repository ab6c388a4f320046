"""Scratch storage in the cluster's shared checkpoint directory.

Intermediate tables used by several steps are written here instead of being cached on executors, so they
survive executor loss and downstream plans start from a plain Parquet scan with known statistics.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridelens.locations import Location, ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_folders_to_clean: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_folders", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Local sessions fall back to a temporary one, deleted on exit."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ridelens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path under the shared checkpoint directory."""
    folder = ManagedFolder(Location(spark, get_checkpoint_dir(spark)))
    if (folders := _folders_to_clean.get()) is not None:
        folders.append(folder)
    return folder.location


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and return a scan of that table."""
    return materialize_union([df])


def materialize_union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Materialize the union of one or more same-schema DataFrames, writing each separately to keep plans small."""
    paths = []
    for df in dfs:
        paths.append(str(new_scratch_folder(df.sparkSession)))
        df.write.parquet(paths[-1])
    return df.sparkSession.read.schema(df.schema).parquet(*paths)


def materialize_all(
    tables: Mapping[str, DataFrame], folder: Location | None = None
) -> dict[str, DataFrame]:
    """Materialize tables in parallel. They outlive a ``scratch_scope`` if ``folder`` was created outside it."""
    spark = next(iter(tables.values())).sparkSession
    folder = folder or new_scratch_folder(spark)
    write_in_parallel(tables, folder)
    return {
        name: spark.read.schema(df.schema).parquet(str(folder / name))
        for name, df in tables.items()
    }


def write_in_parallel(
    tables: Mapping[str, DataFrame], folder: Location, *partition_by: str
) -> None:
    """Write each table to a new ``<folder>/<name>`` concurrently, so final stages don't leave the cluster idle."""

    def write_table(name: str) -> None:
        tables[name].write.partitionBy(*partition_by).parquet(str(folder / name))

    with ThreadPoolExecutor(len(tables)) as pool:
        # Each thread needs its own copy of the caller's job properties, so each gets its own wrapper.
        futures = [
            pool.submit(inheritable_thread_target(folder.spark)(write_table), name)
            for name in tables
        ]
    for future in futures:
        future.result()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory. Unlike ``materialize``, this preserves its partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders created inside the block or decorated function.

    DataFrames backed by those folders must not outlive the scope. Folders created outside any scope are kept,
    like Spark's own checkpoints, because a lazily evaluated result may still need them.
    """
    folders: list[ManagedFolder] = []
    token = _folders_to_clean.set(folders)
    try:
        yield
    finally:
        _folders_to_clean.reset(token)
        for folder in folders:
            folder.discard()
