"""Path operations on any cluster file system, using Hadoop's ``FileSystem`` API."""

import copy
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar, Union

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession

AnyPath = Union[str, os.PathLike, "Location"]
Item, Result = TypeVar("Item"), TypeVar("Result")

PARALLEL_CALLS = 16

_ENTRIES_PER_PAGE = 10_000


class Location:
    """A ``pathlib.Path``-style wrapper for a file or folder that Spark can read and write."""

    def __init__(self, spark: SparkSession, path: AnyPath) -> None:
        self.spark = spark
        self._path = str(path).rstrip("/")
        if not self._path:
            raise ValueError("a path must not be empty or the root of the file system")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_path = self._new_path(self._path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child._path = f"{self._path}/{name}"
        child._hadoop_path = self._new_path(child._path)
        return child

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, which resolves the same way on every node."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def stamp(self) -> tuple[int, int, int]:
        """Return a fingerprint for change detection: modification time, recursive file count and total bytes."""
        summary = self._file_system.getContentSummary(self._hadoop_path)
        modified = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return modified, summary.getFileCount(), summary.getLength()

    def pages(self) -> Iterator[pa.RecordBatch]:
        """List all folder entries in pages with ``name``, ``size``, ``modified`` and ``is_folder`` columns.

        The listing starts eagerly. On file systems with paginated listings, such as HDFS and object stores, further
        entries are fetched lazily as pages are consumed.
        """
        reader = _get_file_status_reader(self.spark._jvm)

        def to_record_batch(statuses: JavaObject) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "name": reader.texts(statuses, "getPath", "getName"),
                    "size": reader.texts(statuses, "getLen").cast(pa.int64()),
                    "modified": reader.texts(statuses, "getModificationTime").cast(
                        pa.int64()
                    ),
                    "is_folder": reader.texts(statuses, "isDirectory").cast(pa.bool_()),
                }
            )

        return map(
            to_record_batch,
            reader.pages(self._file_system.listStatusIterator(self._hadoop_path)),
        )

    def entries(self, depth: int = 1) -> list[str]:
        """Return the sorted relative paths ``depth`` levels down, skipping hidden names (``_`` or ``.`` prefix)."""
        if not self._file_system.isDirectory(self._hadoop_path):
            return []
        reader = _get_file_status_reader(self.spark._jvm)
        statuses = reader.as_list(
            self._file_system.listStatusIterator(self._hadoop_path)
        )
        entry_names = reader.texts(statuses, "getPath", "getName")
        paths = sorted(
            name for name in entry_names.to_pylist() if not name.startswith(("_", "."))
        )
        for _ in range(1, depth):
            children = parallel_map(lambda path: (self / path).entries(), paths)
            paths = [
                f"{path}/{name}"
                for path, names in zip(paths, children)
                for name in names
            ]
        return paths

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, creating parent folders as needed. The target must not exist."""
        destination = target._hadoop_path
        self._file_system.mkdirs(destination.getParent())
        if self._file_system.exists(destination) or not self._file_system.rename(
            self._hadoop_path, destination
        ):
            raise OSError(f"could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        stream = self._file_system.create(self._hadoop_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class ManagedFolder:
    """A folder with a unique random name. The library only ever deletes these folders or their contents."""

    def __init__(self, parent: Location, prefix: str = "ridelens") -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = parent / self.name

    def discard(self, part: str | None = None) -> None:
        target = self.location if part is None else self.location / part
        target._file_system.delete(target._hadoop_path, True)


def parallel_map(func: Callable[[Item], Result], items: Sequence[Item]) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, preserving order. Intended for I/O-bound file system calls."""
    if len(items) < 2:
        return list(map(func, items))
    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


class _FileStatusReader:
    """Reads ``FileStatus`` properties in bulk to avoid several JVM round trips per file."""

    def __init__(self, jvm: JVMView) -> None:
        collections = jvm.org.apache.commons.collections4
        invoke = jvm.java.lang.invoke
        hadoop = jvm.org.apache.hadoop
        self._map = collections.CollectionUtils.collect
        self._join = jvm.org.apache.commons.lang3.StringUtils.join
        self._repeat = jvm.java.util.Collections.nCopies
        self.as_list = hadoop.util.functional.RemoteIterators.toList

        def get_handle(java_class: JavaClass, name: str) -> JavaObject:
            return invoke.MethodHandles.publicLookup().unreflect(
                java_class._java_lang_class.getMethod(name, None)
            )

        def to_transformer(handle: JavaObject) -> JavaObject:
            return invoke.MethodHandleProxies.asInterfaceInstance(
                collections.Transformer._java_lang_class, handle
            )

        status_getters = "getPath", "getLen", "getModificationTime", "isDirectory"
        self._functions = {
            getter: to_transformer(get_handle(hadoop.fs.FileStatus, getter))
            for getter in status_getters
        }
        self._functions["getName"] = to_transformer(
            get_handle(hadoop.fs.Path, "getName")
        )
        has_next, get_next = (
            get_handle(hadoop.fs.RemoteIterator, name) for name in ("hasNext", "next")
        )
        return_null = invoke.MethodHandles.empty(get_next.type())
        self._next_or_null = to_transformer(
            invoke.MethodHandles.guardWithTest(has_next, get_next, return_null)
        )

    def pages(self, statuses: JavaObject) -> Iterator[JavaObject]:
        """Consume a Hadoop ``RemoteIterator`` lazily, yielding one non-empty Java list per page."""
        while True:
            page = self._map(
                self._repeat(_ENTRIES_PER_PAGE, statuses), self._next_or_null
            )
            if (end := page.indexOf(None)) >= 0:
                break
            yield page
        if end:
            yield page.subList(0, end)

    def texts(self, objects: JavaObject, *getters: str) -> pa.Array:
        """Apply a chain of getters to each object and return strings. Values must not be empty or contain a slash."""
        for getter in getters:
            objects = self._map(objects, self._functions[getter])
        return pa.array(filter(None, self._join(objects, "/").split("/")), pa.string())


_get_file_status_reader = cache(_FileStatusReader)
