"""List a folder's files as a DataFrame, including hidden files, using the session's file system.

Folders are listed in parallel and their entries are paginated. Large listings are written to a scratch table
incrementally, so neither a task nor the Python process ever holds the full listing in memory.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from ridelens.locations import PARALLEL_CALLS, Location, parallel_map
from ridelens.scratch import materialize_union

# Columns that identify a specific version of a file.
FILE_VERSION_COLUMNS = ["path", "size", "modified"]

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "file_name": pa.string(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_FILES_PER_WRITE = 200_000


def list_files(folder: Location) -> DataFrame:
    """Recursively list each file's relative ``path``, ``file_name``, ``size`` and ``modified`` time in milliseconds."""
    return _pages_to_dataframe(folder.spark, _walk(folder))


class FolderWatcher:
    """Polls a folder, skipping listing pages that are unchanged since the last call to ``settle``.

    One digest is stored per page, so polling starts no Spark job while there are no new uploads.
    """

    def __init__(self, folder: Location) -> None:
        self._folder = folder
        self._settled: set[bytes] = set()
        self._seen: set[bytes] = set()

    def look(self) -> DataFrame | None:
        """Return a subset of ``list_files`` that includes all new or modified files, or None if there are none."""
        self._seen = set()
        changed_pages = filter(self._is_changed, _walk(self._folder))
        first_page = next(changed_pages, None)
        return (
            None
            if first_page is None
            else _pages_to_dataframe(
                self._folder.spark, itertools.chain([first_page], changed_pages)
            )
        )

    def settle(self) -> None:
        """Mark all files from the last poll as processed."""
        self._settled = self._seen

    def _is_changed(self, page: pa.RecordBatch) -> bool:
        digest = hashlib.sha256(page.serialize()).digest()
        self._seen.add(digest)
        return digest not in self._settled


def _walk(folder: Location) -> Iterator[pa.RecordBatch]:
    if not folder.exists():
        raise FileNotFoundError(f"there is no folder {folder}")
    pending = [""]
    while pending:
        prefixes = pending[-PARALLEL_CALLS:]
        pending = pending[:-PARALLEL_CALLS]
        for prefix, pages in zip(
            prefixes,
            parallel_map(lambda subfolder: (folder / subfolder).pages(), prefixes),
        ):
            for page in pages:
                paths = pc.binary_join_element_wise(prefix, page["name"], "")
                pending += [
                    f"{path}/" for path in paths.filter(page["is_folder"]).to_pylist()
                ]
                files = pa.record_batch(
                    [paths, page["name"], page["size"], page["modified"]],
                    schema=_LISTING_SCHEMA,
                )
                if page["is_folder"].false_count:
                    yield files.filter(pc.invert(page["is_folder"]))


def _pages_to_dataframe(
    spark: SparkSession, pages: Iterable[pa.RecordBatch]
) -> DataFrame:
    batches = _batch_pages(pages)
    first_batch = next(batches)
    if len(first_batch) < _FILES_PER_WRITE:
        return spark.createDataFrame(first_batch)
    return materialize_union(
        map(spark.createDataFrame, itertools.chain([first_batch], batches))
    )


def _batch_pages(pages: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine pages into tables of at least ``_FILES_PER_WRITE`` rows, followed by a smaller, possibly empty one."""
    buffer, row_count = [], 0
    for page in pages:
        buffer.append(page)
        row_count += len(page)
        if row_count >= _FILES_PER_WRITE:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, row_count = [], 0
    yield pa.Table.from_batches(buffer, _LISTING_SCHEMA).combine_chunks()
