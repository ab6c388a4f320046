"""Executor-side archive reading. Spark has no zip codec, so each task decompresses its own files."""

import io
import lzma
import struct
import sys
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from ridelens.sources.csv_blocks import Block, split_into_blocks, read_utf8_chunks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The header row and the row of column types that follows it.
_LEADING_RECORDS = 2
_VALIDATION_CHUNK_BYTES = 1 << 12

_BLOCK_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "problem": pa.string(),
        "first_row": pa.int64(),
        "places": pa.list_(pa.int32()),
        "text": pa.binary(),
    }
)

# Exceptions raised by zipfile and its decompressors for corrupt, encrypted or unsupported archives.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class UnreadableArchiveError(Exception):
    """Raised when an archive cannot be read. The message gives the reason."""


def cut_into_blocks(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str], block_bytes: int | None
) -> Iterator[pa.RecordBatch]:
    """Yield a ``problem`` row per unreadable archive and, if ``block_bytes`` is set, text blocks for valid archives.

    Each block carries its archive's column indices in ``places`` and its starting row number in ``first_row``.
    """
    for archive in (row for batch in batches for row in batch.to_pylist()):
        name = archive["file_name"]
        content = archive["zip_bytes"]
        try:
            column_indices = _validate_and_locate_columns(content, columns)
        except UnreadableArchiveError as error:
            row = {"file_name": name, "problem": archive.get("problem") or str(error)}
            yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)
            continue
        first_row = 1 - _LEADING_RECORDS
        for block in (
            split_into_blocks(_read_first_member(content, block_bytes))
            if block_bytes
            else ()
        ):
            row = {
                "file_name": name,
                "first_row": first_row,
                "places": column_indices,
                "text": block.data,
            }
            yield pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)
            first_row += len(block)


def split_blocks(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Parse blocks into rows of ``source_file``, ``source_row``, the requested ``columns`` and ``problem``."""
    schema = pa.schema(
        {
            "source_file": pa.string(),
            "source_row": pa.int64(),
            **dict.fromkeys([*columns, "problem"], pa.string()),
        }
    )
    for block in (row for batch in batches for row in batch.to_pylist()):
        if block["problem"]:
            yield pa.RecordBatch.from_pylist(
                [{"source_file": block["file_name"], "problem": block["problem"]}],
                schema,
            )
            continue
        first_row = max(block["first_row"], 1)
        fields = Block(block["text"]).columns(
            block["places"], skip=first_row - block["first_row"]
        )
        row_count = len(fields[0])
        lineage = pa.repeat(
            pa.scalar(block["file_name"], pa.string()), row_count
        ), first_row + np.arange(row_count)
        yield pa.record_batch(
            [*lineage, *fields, pa.nulls(row_count, pa.string())], schema=schema
        )


def _validate_and_locate_columns(
    content: bytes | None, columns: Sequence[str]
) -> list[int]:
    """Validate the archive and return the header index of each requested column.

    Corruption may only be detected at the end of the member, and a corrupt archive must yield no records. The whole
    member is therefore read here, in chunks and without being parsed.
    """
    if not content:
        raise UnreadableArchiveError("no content")
    try:
        chunks = _read_first_member(content, _VALIDATION_CHUNK_BYTES)
        header = next((block.header() for block in split_into_blocks(chunks)), [])
        deque(chunks, maxlen=0)
    except UnicodeDecodeError as error:
        raise UnreadableArchiveError("not UTF-8") from error
    except _ZIP_ERRORS as error:
        raise UnreadableArchiveError(f"not an intact zip: {error}") from error
    required_columns = [column.upper() for column in columns]
    if missing := [name for name in required_columns if name not in header]:
        raise UnreadableArchiveError(f"missing columns: {', '.join(missing)}")
    return [header.index(name) for name in required_columns]


def _read_first_member(content: bytes, chunk_bytes: int) -> Iterator[bytes]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    if not archive.infolist():
        raise UnreadableArchiveError("no member")
    return read_utf8_chunks(archive.open(archive.infolist()[0]), chunk_bytes)
