"""Suffix sorting by hash comparison.

Prefix hashes check in constant time whether two suffixes share their first ``n`` bytes, so a binary search finds their
longest common prefix (LCP), and the next byte determines their order. A bottom-up mergesort vectorizes these
logarithmic-time comparisons across all runs at each level. The result is verified against the bytes, and the sort is
retried with a different base if a hash collision occurred.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ridelens.llm.arrays import bounded_slices, concat_ranges
from ridelens.llm.hashing import HASH_BASE, PrefixHashes

BASES = (HASH_BASE, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)

_VERIFIED_BYTES = 1 << 20


class Suffixes:
    """A collection of possibly overlapping substrings ``data[start:start + length]``."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.depth = int(lengths.max(initial=0))
        self.data = np.pad(data, (0, self.depth + 1))
        self.starts = starts
        self.lengths = lengths.astype(np.int64)

    def sort(
        self, group_offsets: np.ndarray, bases: tuple[int, ...] = BASES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Stably sort the suffixes within each group delimited by ``group_offsets``.

        Returns the suffix array and the LCP array (each entry's common prefix length with the previous in its group).
        """
        has_previous = np.ones(len(self.starts), bool)
        has_previous[group_offsets[:-1]] = False
        for base in bases:
            hashes = PrefixHashes(self.data, base)
            order = self._mergesort(hashes, group_offsets)
            previous = np.roll(order, 1)[has_previous]
            current = order[has_previous]
            lcp = np.zeros(len(order), np.int64)
            lcp[has_previous] = self._common_extension(hashes, previous, current)
            if self._verified(previous, current, lcp[has_previous]):
                return order, lcp
        raise ArithmeticError("substring hashes collided under every base")

    def _mergesort(self, hashes: PrefixHashes, group_offsets: np.ndarray) -> np.ndarray:
        """Merge runs bottom-up, placing right-run suffixes by their rank in the left run, which fills the gaps."""
        group_sizes = np.diff(group_offsets)
        order, index_in_group, width = (
            np.arange(len(self.starts)),
            concat_ranges(0, group_sizes),
            1,
        )
        while width < group_sizes.max(initial=0):
            in_right = index_in_group & width > 0
            right_indices = np.flatnonzero(in_right)
            left_start = right_indices - index_in_group[right_indices] % (2 * width)
            right_suffixes = order[right_indices]
            rank = np.zeros(len(right_indices), np.int64)
            for step in [
                *(1 << bit for bit in reversed(range(width.bit_length() - 1))),
                1,
            ]:
                probes = order[left_start + rank + step - 1]
                rank += step * self._in_order(
                    probes,
                    right_suffixes,
                    self._common_extension(hashes, probes, right_suffixes),
                )
            # Ranks only decrease after a hash collision. The running maximum keeps every suffix until verification fails.
            merged = np.full(len(order), -1)
            merged[
                np.maximum.accumulate(left_start + rank)
                + index_in_group[right_indices] % width
            ] = right_suffixes
            merged[merged < 0] = order[~in_right]
            order, width = merged, 2 * width
        return order

    def _common_extension(
        self, hashes: PrefixHashes, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of each pair. Most pairs in repeated text match to the end, so that is checked first."""
        length = np.minimum(self.lengths[first], self.lengths[second])
        first = self.starts[first]
        second = self.starts[second]
        mismatches = np.flatnonzero(
            hashes.between(first, first + length)
            != hashes.between(second, second + length)
        )
        first = first[mismatches]
        second = second[mismatches]
        limit = length[mismatches]
        matched_length = np.zeros(len(mismatches), np.int64)
        for bit in reversed(range(self.depth.bit_length())):
            probe_length = np.minimum(matched_length + (1 << bit), limit)
            is_match = hashes.between(first, first + probe_length) == hashes.between(
                second, second + probe_length
            )
            matched_length = np.where(is_match, probe_length, matched_length)
        length[mismatches] = matched_length
        return length

    def _next_bytes(self, suffixes: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return the byte after each common prefix, or -1 if the suffix ends there."""
        next_bytes = self.data[self.starts[suffixes] + lcp].astype(np.int16)
        return np.where(lcp < self.lengths[suffixes], next_bytes, -1)

    def _in_order(
        self, first: np.ndarray, second: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        return self._next_bytes(first, lcp) <= self._next_bytes(second, lcp)

    def _verified(
        self, previous: np.ndarray, current: np.ndarray, lcp: np.ndarray
    ) -> bool:
        """Check against the raw bytes that adjacent suffixes have the given LCP lengths and are in sorted order."""
        rows = sliding_window_view(self.data, self.depth + 1)
        for batch in bounded_slices(np.full(len(lcp), self.depth + 1), _VERIFIED_BYTES):
            mismatches = (
                rows[self.starts[previous[batch]]] != rows[self.starts[current[batch]]]
            )
            mismatches[:, -1] = True
            min_lengths = np.minimum(
                self.lengths[previous[batch]], self.lengths[current[batch]]
            )
            if (np.minimum(mismatches.argmax(axis=1), min_lengths) != lcp[batch]).any():
                return False
        return bool(self._in_order(previous, current, lcp).all())
