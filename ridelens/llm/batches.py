"""Arrow batching between Spark and array code. Task memory scales with text size in bytes rather than row count."""

from collections.abc import Callable, Iterable, Iterator, Sized
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ridelens.llm.arrays import bounded_slices, run_offsets

CHUNK_BYTES = 1 << 20

# Added to each row's text size to cap the number of rows in a chunk of short texts.
_ROW_OVERHEAD_BYTES = 64

Part = TypeVar("Part", bound=Sized)


def text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each chunk of texts, with the matching rows of any other arguments."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        chunk_slices = _text_slices(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [
                func(*(column[chunk_slice] for column in columns))
                for chunk_slice in chunk_slices
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` of ``text`` each. An oversized text gets its own chunk."""
    for batch in batches:
        for chunk_slice in _text_slices(batch["text"], chunk_bytes):
            yield batch[chunk_slice]


def batch_by_row_count(parts: Iterable[Part], target_rows: int) -> Iterator[list[Part]]:
    """Group consecutive parts into lists, flushing at ``target_rows`` rows. Every list has at least one row."""
    buffer, row_count = [], 0
    for part in parts:
        buffer.append(part)
        row_count += len(part)
        if row_count >= target_rows:
            yield buffer
            buffer, row_count = [], 0
    if row_count:
        yield buffer


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group spans batches. Yield each batch with its group offsets."""
    last_group = None
    for batch in filter(len, batches):
        batch = batch if last_group is None else pa.concat_batches([last_group, batch])
        offsets = run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
        last_group = batch[offsets[-1] :]
    if last_group is not None:
        yield last_group, np.array([0, len(last_group)])


def _text_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        chunk_bytes,
    )
