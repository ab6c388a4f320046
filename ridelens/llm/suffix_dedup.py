"""Byte-level substring deduplication with a sparse suffix array (based on Lee et al., "Deduplicating Training Data
Makes Language Models Better", 2022).

Only suffixes that start at a minimizer (the substring with the smallest hash in a window) are sorted, since equal
windows have their minimizer at the same offset. Suffixes are bucketed by their leading bytes and sorted by hash
comparison, both forwards and, on the preceding bytes, backwards. Two windows are equal if, in both orders, their
suffixes fall in the same run of sufficiently long common prefixes. Every match is verified against the bytes, so a hash
collision cannot remove text.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelens.llm.arrays import Ragged, bounded_slices, run_offsets, struct_array
from ridelens.llm.hashing import HASH_BASE, PrefixHashes
from ridelens.llm.repeats import (
    SPANS_SCHEMA,
    MatchStrategy,
    remove_repeated_spans,
    repeated_mask,
    mask_to_spans,
)
from ridelens.llm.suffix_sort import Suffixes

# At 1024 bytes and above, there are strings whose hashes collide modulo 2**64 for every base.
MAX_WINDOW = 1000

_SLICE_BITS = 15
_SORT_BATCH_SIZE = 16_384


@dataclass(frozen=True)
class MinimizerSuffixes(MatchStrategy):
    window: int
    anchor: int
    skipped = 0
    symbol = np.uint8

    @property
    def anchors_per_byte(self) -> float:
        return 2 / (self.flank + 2)

    def symbols(self, texts: Ragged) -> Ragged:
        return texts

    def anchor_mask(self, symbols: Ragged) -> np.ndarray:
        """Mark each window's leftmost minimizer. Positions are packed into the low hash bits to recover the argmin."""
        mask = np.zeros(len(symbols.values), bool)
        slice_size = 1 << _SLICE_BITS
        for start in range(
            0, len(mask) - self.window + 1, slice_size - self.window + 1
        ):
            hashes = PrefixHashes(symbols.values[start : start + slice_size]).windows(
                self.anchor
            ) * np.uint64(HASH_BASE)
            minima = (hashes & ~np.uint64(slice_size - 1)) | np.arange(
                len(hashes), dtype=np.uint64
            )
            width = 1
            while step := min(width, self.flank + 1 - width):
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            mask[start : start + slice_size][
                (minima & np.uint64(slice_size - 1)).view(np.int64)
            ] = True
        return mask

    def window_classes(self, excerpts: np.ndarray) -> Iterator[np.ndarray]:
        group_offsets = run_offsets(excerpts["key"])
        forward_index = _suffix_array(
            excerpts["after"], self.anchor + excerpts["right"], group_offsets
        )
        backward_index = _suffix_array(
            excerpts["before"], excerpts["left"], group_offsets
        )
        for anchor_offset in range(self.flank + 1):
            yield _prefix_group_ids(*forward_index, self.window - anchor_offset) * len(
                excerpts
            ) + _prefix_group_ids(*backward_index, anchor_offset)


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. Returns one row per input
    row with ``doc_id``, ``n_bytes``, ``n_removed``, ``removed`` (the maximal removed spans) and ``kept`` (the remaining
    UTF-8 bytes, which may contain partial characters at span boundaries).

    Null text is treated as empty. Rows with the same ID, identical or not, are not deduplicated against each other.
    Rows with a null ID are excluded from matching and keep all their text. Other columns are ignored, and empty input
    produces empty output.
    """
    if not 1 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 1 to {MAX_WINDOW}")

    def remove_spans(texts: pa.Array, spans: pa.Array, is_copy: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(texts)
        removed_mask = repeated_mask(data.offsets, spans, is_copy, min_bytes)
        n_removed = removed_mask.sums()
        remaining_bytes = Ragged.of_lengths(
            data.values[~removed_mask.values], data.lengths - n_removed
        )
        return struct_array(
            n_bytes=data.lengths,
            n_removed=n_removed,
            removed=mask_to_spans(removed_mask),
            kept=remaining_bytes.to_binary(),
        )

    # A shorter anchor length yields fewer anchors, but more of them recur by chance.
    method = MinimizerSuffixes(
        min_bytes, anchor=min(32, max(1, round(0.56 * min_bytes)))
    )
    return remove_repeated_spans(
        docs,
        method,
        remove_spans,
        f"struct<n_bytes: long, n_removed: long, removed: {SPANS_SCHEMA}, kept: binary>",
    )


def _suffix_array(
    rows: np.ndarray, lengths: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group's rows as strings of the given ``lengths``, processing groups in cache-sized batches."""
    order, lcp = np.empty((2, len(rows)), np.int64)
    for batch in bounded_slices(np.diff(group_offsets), _SORT_BATCH_SIZE):
        start = group_offsets[batch.start]
        end = group_offsets[batch.stop]
        suffixes = Suffixes(
            rows[start:end].ravel(),
            np.arange(end - start) * rows.shape[1],
            lengths[start:end],
        )
        order[start:end], lcp[start:end] = suffixes.sort(
            group_offsets[batch.start : batch.stop + 1] - start
        )
        order[start:end] += start
    return order, lcp


def _prefix_group_ids(
    order: np.ndarray, lcp: np.ndarray, prefix_length: int
) -> np.ndarray:
    """Return a group ID for each suffix, grouping adjacent suffix array entries by their first ``prefix_length`` bytes."""
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(lcp < prefix_length)
    return group_ids
