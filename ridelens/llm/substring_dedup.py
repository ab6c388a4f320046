"""Word-level substring deduplication with difference-cover anchors (Burkhardt and Kärkkäinen, 2003).

A difference cover modulo a period is a set of residues whose pairwise differences produce every residue. For any two
positions, some common shift smaller than the period moves both onto cover positions. Two equal windows therefore have
an anchor at the same offset, even though only cover positions are hashed. Each anchor match is then extended word by
word in both directions.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelens.llm.arrays import Ragged, spans_to_mask, concat_ranges, struct_array
from ridelens.llm.hashing import mix64, word_bounds, word_hashes
from ridelens.llm.repeats import (
    SPANS_SCHEMA,
    MatchStrategy,
    remove_repeated_spans,
    repeated_mask,
    mask_to_spans,
)

# Largest period for which a minimum cover is found by exhaustive search.
_MAX_SEARCH_PERIOD = 31


@dataclass(frozen=True)
class CoverAnchors(MatchStrategy):
    window: int
    period: int
    cover: tuple[int, ...]
    symbol = np.uint64

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1

    @property
    def skipped(self) -> int:
        return self.anchor

    @property
    def anchors_per_byte(self) -> float:
        """The estimated anchor density, assuming five bytes per word including the space."""
        return len(self.cover) / self.period / 5

    def symbols(self, texts: Ragged) -> Ragged:
        return word_hashes(texts)

    def anchor_mask(self, symbols: Ragged) -> np.ndarray:
        return np.isin(np.arange(self.period), self.cover)[
            concat_ranges(0, symbols.lengths) % self.period
        ]

    def window_classes(self, excerpts: np.ndarray) -> Iterator[np.ndarray]:
        left_keys = _extension_match_keys(excerpts["key"], excerpts["before"])
        right_keys = _extension_match_keys(~excerpts["key"], excerpts["after"])
        for left, right in zip(left_keys, reversed(right_keys)):
            yield left + right


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum difference cover, or one with about ``2 * sqrt(period)`` residues if the period is large."""
    if period > _MAX_SEARCH_PERIOD:
        root = math.isqrt(period - 1) + 1
        return tuple(
            sorted(
                {*range(root), *(step * root % period for step in range(1, root + 1))}
            )
        )
    candidates = (
        (0, *rest)
        for size in range(period)
        for rest in itertools.combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def remove_repeated_words(
    docs: DataFrame, window: int = 13, period: int | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared by 64-bit hash, without normalization. Windows are matched against
    the original input. ``period`` defaults to half the window and affects only performance. Returns one row per input
    row with ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal removed word spans) and ``kept`` (the
    remaining words, joined by single spaces).

    Null text is treated as empty. Rows with the same ID, identical or not, are not deduplicated against each other.
    Rows with a null ID are excluded from matching and keep all their words. Other columns are ignored, and empty input
    produces empty output.
    """
    period = period or (window + 1) // 2
    if not 1 <= period <= window:
        raise ValueError("the period must be from 1 to the window's length")

    def remove_spans(texts: pa.Array, spans: pa.Array, is_copy: pa.Array) -> pa.Array:
        data = Ragged.of_bytes(texts)
        starts, ends = word_bounds(data)
        removed_mask = repeated_mask(
            np.searchsorted(starts, data.offsets), spans, is_copy, window
        )
        remaining_text = _join_word_ranges(
            data, starts[~removed_mask.values], ends[~removed_mask.values]
        )
        return struct_array(
            n_words=removed_mask.lengths,
            n_removed=removed_mask.sums(),
            removed=mask_to_spans(removed_mask),
            kept=remaining_text,
        )

    method = CoverAnchors(window, period, difference_cover(period))
    return remove_repeated_spans(
        docs,
        method,
        remove_spans,
        f"struct<n_words: long, n_removed: long, removed: {SPANS_SCHEMA}, kept: string>",
    )


def _extension_match_keys(
    anchor_keys: np.ndarray, words: np.ndarray
) -> list[np.ndarray]:
    """Return cumulative hashes of each anchor extended by 0, 1, ... words. Excerpts share a hash while they match."""
    return list(
        itertools.accumulate(
            words.T, lambda acc, word: mix64(acc + word), initial=mix64(anchor_keys)
        )
    )


def _join_word_ranges(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Join the given words of each text with single spaces."""
    word_offsets = np.searchsorted(starts, texts.offsets)
    needs_space = np.ones(len(starts), bool)
    needs_space[word_offsets[word_offsets > 0] - 1] = False
    data = texts.values.copy()
    data[ends[needs_space]] = 0x20
    data = data[spans_to_mask(starts, ends + needs_space, len(data))]
    return (
        Ragged.of_lengths(
            data, Ragged(ends - starts + needs_space, word_offsets).sums()
        )
        .to_binary()
        .view(pa.string())
    )
