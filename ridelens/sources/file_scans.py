"""Read an explicit list of files with Spark's built-in readers, regardless of their names.

Spark skips files whose names start with ``_`` or ``.``, and cannot open local files with a colon in the name. Uploads
can have any name, so such files are mounted under a safe alias in a Hadoop ViewFs mount table scoped to a single scan.
Nothing is copied or renamed for this, and executors read all files through the session's file systems.
"""

import logging
import re
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    unhex,
    url_decode,
    when,
)

from ridelens.locations import Location, parallel_map
from ridelens.operators.shaping import union_all
from ridelens.scratch import materialize
from ridelens.settings import settings

log = logging.getLogger(__name__)

# Reads the given paths with a preconfigured reader.
ReadFn = Callable[[DataFrameReader, list[str]], DataFrame]

# Delay in seconds before each retry of the files that could not be read.
RETRY_PAUSES = (1, 5)

_SKIPPED_NAME_PATTERN = re.compile(r"(^|/)[_.][^/]*$|:[^/]*$|\._COPYING_$")
_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?"
_VIEWFS_NAME = "ridelens-view"
# Disable file system caching so each scan's options take effect. RawLocalFileSystem skips the checksum file lookup.
_VIEWFS_OPTIONS = {
    "fs.viewfs.impl.disable.cache": True,
    "fs.viewfs.enable.inner.cache": False,
    "fs.file.impl.disable.cache": True,
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}
_MOUNTS_PER_VIEW = 2_000
_FILES_PER_FETCH = 100_000
# By default, Spark launches one task per input path just to look up its size, then reads at most 32 files per task.
_LOOKUP_TASKS_PER_CORE = 2
_OPEN_COST_BYTES = 64 * 1024


def scan_files(folder: Location, paths: Sequence[str], read_fn: ReadFn) -> DataFrame:
    """Read the files at ``paths``, relative to the folder, using ``read_fn``.

    Each row also gets its file's ``uri``, for ``relative_path_column``, and the ``block_start`` of its input split.
    """
    root = folder.qualified()

    def read_with_metadata(input_paths: list[str], options: dict) -> DataFrame:
        df = read_fn(
            folder.spark.read.options(recursiveFileLookup=True, **options), input_paths
        )
        return df.selectExpr(
            "*",
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS block_start",
        )

    direct_paths = [
        re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", f"{root}/{path}")
        for path in paths
        if not _SKIPPED_NAME_PATTERN.search(path)
    ]
    scans = [read_with_metadata(direct_paths, {})]
    for paths_to_mount in batched(
        filter(_SKIPPED_NAME_PATTERN.search, paths), _MOUNTS_PER_VIEW
    ):
        mounts = {
            _encode_path_alias(path): quote(f"{root}/{path}", safe="/:@")
            for path in paths_to_mount
        }
        links = {
            f"fs.viewfs.mounttable.{_VIEWFS_NAME}.link./{alias}": target
            for alias, target in mounts.items()
        }
        scans.append(
            read_with_metadata(
                [f"viewfs://{_VIEWFS_NAME}/{alias}" for alias in mounts],
                _VIEWFS_OPTIONS | links,
            )
        )
    return union_all(scans)


def relative_path_column(folder: Location) -> Column:
    """Convert the ``uri`` column from ``scan_files`` to a ``path`` relative to the folder."""
    uri = col("uri")
    root_path = re.sub(_SCHEME_AND_HOST_PATTERN, "", folder.qualified())
    decoded_path = url_decode(
        replace(regexp_replace(uri, _SCHEME_AND_HOST_PATTERN, ""), lit("+"), lit("%2B"))
    )
    mounted_path = unhex(regexp_extract(uri, "/([0-9a-f]+)[^/]*$", 1)).cast("string")
    relative_path = substr(decoded_path, lit(len(root_path.rstrip("/")) + 2))
    return (
        when(uri.startswith(f"viewfs://{_VIEWFS_NAME}/"), mounted_path)
        .otherwise(relative_path)
        .alias("path")
    )


def fetch_contents(folder: Location, files: DataFrame) -> DataFrame:
    """Return the ``path`` and ``content`` of each readable file, retrying failed reads. Files must not be empty.

    Contents are materialized to scratch tables, so retried tasks see the same bytes despite concurrent uploads.
    """
    snapshots = [_read_contents(folder, [])]
    for pending_paths in batched(
        (row.path for row in files.select("path").toLocalIterator()), _FILES_PER_FETCH
    ):
        for delay in (*RETRY_PAUSES, None):
            snapshot, existing_paths = _copy_existing_files(folder, pending_paths)
            snapshots.append(snapshot)
            pending_paths = sorted(
                set(existing_paths)
                - set(snapshot.select("path").toArrow()["path"].to_pylist())
            )
            if not pending_paths or delay is None:
                break
            log.warning(
                "%d files in %s could not be read; trying again in %s s",
                len(pending_paths),
                folder,
                delay,
            )
            time.sleep(delay)
    return union_all(snapshots)


def batched(items: Iterable, size: int) -> Iterator[list]:
    """Split the items into consecutive lists of length ``size``; the last may be shorter."""
    iterator = iter(items)
    return iter(lambda: list(islice(iterator, size)), [])


def _copy_existing_files(
    folder: Location, paths: list[str]
) -> tuple[DataFrame, list[str]]:
    """Return a snapshot of the currently readable files, and the paths of all files that still exist."""
    listing_parallelism = (
        _LOOKUP_TASKS_PER_CORE * folder.spark.sparkContext.defaultParallelism
    )
    small_file_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    try:
        with settings(folder.spark, small_file_conf):
            return materialize(_read_contents(folder, paths)), paths
    except AnalysisException:
        exists_flags = parallel_map(lambda path: (folder / path).exists(), paths)
        if all(exists_flags):
            raise
        return _copy_existing_files(
            folder, [path for path, exists in zip(paths, exists_flags) if exists]
        )


def _read_contents(folder: Location, paths: Sequence[str]) -> DataFrame:
    def read_binary(reader: DataFrameReader, input_paths: list[str]) -> DataFrame:
        return reader.load(
            input_paths, "binaryFile", ignoreCorruptFiles=True, ignoreMissingFiles=True
        )

    return scan_files(folder, paths, read_binary).select(
        relative_path_column(folder), "content"
    )


def _encode_path_alias(path: str) -> str:
    """Hex-encode the path as a safe file name, keeping the extension so Spark can detect the compression codec."""
    return path.encode().hex() + "".join(re.findall(r"\.[a-z0-9]+\Z", path))
