"""Polynomial rolling hashes (modulo 2**64) for substrings and words."""

import hashlib

import numpy as np

from ridelens.llm.arrays import Ragged, bounded_slices

HASH_BASE = 0x9E3779B97F4A7C15

# Long strings can be crafted to collide modulo 2**64 for any base, so long words use a cryptographic hash.
_LONG_WORD_BYTES = 128
_SLICE_BYTES = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PrefixHashes:
    """Prefix hashes, computed in one pass, for hashing any substring in constant time. ``base`` must be odd."""

    def __init__(self, symbols: np.ndarray, base: int = HASH_BASE) -> None:
        n_symbols = len(symbols)
        self._sums = np.zeros(n_symbols + 1, np.uint64)
        np.cumsum(
            (symbols + np.uint64(1)) * np.cumprod(np.full(n_symbols, base, np.uint64)),
            out=self._sums[1:],
        )
        self._shifts = np.ones(n_symbols + 1, np.uint64)
        np.cumprod(
            np.full(n_symbols, pow(base, -1, 1 << 64), np.uint64), out=self._shifts[1:]
        )

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._shifts[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``width`` symbols."""
        return (self._sums[width:] - self._sums[:-width]) * self._shifts[:-width]


def word_bounds(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end byte offsets. Words are delimited by ASCII whitespace and text boundaries."""
    return Ragged(
        (texts.values != 0x20) & (texts.values - np.uint8(0x09) > 4), texts.offsets
    ).runs()


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a well-mixed hash of each byte span. Spans must be sorted and non-overlapping."""
    hashes = np.empty(len(starts), np.uint64)
    for batch in bounded_slices(np.diff(ends, prepend=0), _SLICE_BYTES):
        batch_offset = starts[batch.start]
        capped_ends = (
            np.minimum(ends[batch], starts[batch] + _LONG_WORD_BYTES) - batch_offset
        )
        hashes[batch] = mix64(
            PrefixHashes(data[batch_offset : batch_offset + capped_ends[-1]]).between(
                starts[batch] - batch_offset, capped_ends
            )
        )
    for span_idx in np.flatnonzero(ends - starts > _LONG_WORD_BYTES):
        hashes[span_idx] = int.from_bytes(
            hashlib.blake2b(
                data[starts[span_idx] : ends[span_idx]], digest_size=8
            ).digest()
        )
    return hashes


def word_hashes(texts: Ragged) -> Ragged:
    starts, ends = word_bounds(texts)
    return Ragged(
        span_hashes(texts.values, starts, ends), np.searchsorted(starts, texts.offsets)
    )
