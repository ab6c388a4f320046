"""Vectorized CSV parsing for archives: split a stream into blocks of complete records, and a block into columns.

Records end at an unquoted LF or CRLF, and empty lines are skipped. A quote opens a quoted value only at the start of
a field. Fields are sliced from the block's buffer, with no per-record work in Python.
"""

import codecs
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_PATTERN = re.compile(rb'"(?<![^,\n]")(?:[^"]++|"")*+"?')
_QUOTED_FIELD_PATTERN = r'(?s)^"(?P<inside>(?:[^"]|"")*)"?(?P<after>.*)$'


class Block:
    """The complete CSV records in ``data``, plus any unterminated final record if ``is_last`` is true."""

    def __init__(self, data: bytes, is_last: bool = True) -> None:
        byte_values = np.frombuffer(data, np.uint8)
        quote_offsets = [
            offset
            for match in _QUOTED_PATTERN.finditer(data)
            for offset in match.span()
        ]
        delimiters = np.flatnonzero(
            (byte_values == ord(",")) | (byte_values == ord("\n"))
        )
        delimiters = delimiters[
            np.searchsorted(quote_offsets, delimiters, side="right") % 2 == 0
        ]
        is_newline = byte_values[delimiters] == ord("\n")
        self._starts = np.append(0, delimiters + 1)
        self._ends = np.append(
            delimiters
            - (is_newline & (byte_values[np.maximum(delimiters - 1, 0)] == ord("\r"))),
            len(data),
        )
        last_fields = np.flatnonzero(np.append(is_newline, is_last))
        first_fields = np.append(0, last_fields + 1)
        self.data = data if is_last else data[: self._starts[first_fields[-1]]]
        is_nonempty = self._ends[last_fields] > self._starts[first_fields[:-1]]
        self._first = first_fields[:-1][is_nonempty]
        self._last = last_fields[is_nonempty]

    def __len__(self) -> int:
        return len(self._first)

    def header(self) -> list[str | None]:
        """Return the fields of the first record."""
        return (
            self._fields(np.arange(self._first[0], self._last[0] + 1)).to_pylist()
            if len(self)
            else []
        )

    def columns(
        self, column_indices: Sequence[int | None], skip: int = 0
    ) -> list[pa.Array]:
        """Return one array per column index, omitting the first ``skip`` records. Empty and missing fields are null."""
        first_fields = self._first[skip:]
        last_fields = self._last[skip:]
        field_indices = (
            first_fields
            + np.array([len(self._starts) if i is None else i for i in column_indices])[
                :, None
            ]
        )
        fields = self._fields(
            np.where(field_indices <= last_fields, field_indices, -1).ravel()
        )
        return [
            fields[i * len(first_fields) : (i + 1) * len(first_fields)]
            for i in range(len(column_indices))
        ]

    def _fields(self, field_indices: np.ndarray) -> pa.Array:
        starts = self._starts[field_indices]
        ends = self._ends[field_indices]
        offsets = (
            np.column_stack([self._starts, self._ends])
            .ravel()
            .clip(max=len(self.data))
            .astype(np.int32)
        )
        slices = pa.Array.from_buffers(
            pa.binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, self.data))],
        )
        fields = slices.take(
            pa.array(2 * field_indices, mask=(field_indices < 0) | (starts == ends))
        )
        is_quoted = pc.starts_with(fields, '"').fill_null(False)
        if is_quoted.true_count:
            quoted_text, suffix = pc.extract_regex(
                fields.filter(is_quoted), _QUOTED_FIELD_PATTERN
            ).flatten()
            unquoted = pc.binary_join_element_wise(
                pc.replace_substring(quoted_text, '""', '"'), suffix, b""
            )
            fields = pc.replace_with_mask(
                fields, is_quoted, pc.if_else(pc.equal(unquoted, b""), None, unquoted)
            )
        return fields.view(pa.string())


def read_utf8_chunks(stream: BinaryIO, chunk_size: int) -> Iterator[bytes]:
    """Read a stream as validated UTF-8 chunks of about ``chunk_size`` bytes, dropping any leading byte order mark."""
    decoded_chunks = codecs.iterdecode(
        iter(lambda: stream.read(chunk_size), b""), "utf-8-sig"
    )
    return map(str.encode, decoded_chunks)


def split_into_blocks(chunks: Iterable[bytes]) -> Iterator[Block]:
    """Regroup byte chunks into blocks aligned to record boundaries. Every block has at least one record."""
    buffer = b""
    for chunk in chunks:
        block = Block(buffer, is_last=False) if buffer else None
        buffer = (buffer if block is None else buffer[len(block.data) :]) + chunk
        if block:
            yield block
    if block := Block(buffer):
        yield block
