"""Word shingling, MinHash signatures, and Bayesian early pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity
Search", 2012). Each MinHash value matches with probability equal to the Jaccard similarity, so with a uniform prior
the posterior after ``m`` matches in ``n`` values is Beta(m + 1, n - m + 1).
"""

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ridelens.llm.arrays import Ragged, concat_ranges, run_offsets
from ridelens.llm.hashing import HASH_BASE, PrefixHashes, mix64, word_hashes

_CACHED_SHINGLES = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``. A
    shingle is ``words`` consecutive lowercased words. Candidate pairs match on all ``band_rows`` values in at least one
    of the ``bands``. Their signatures are compared ``step`` values at a time, and a pair is pruned once its probability
    of reaching the threshold falls below ``tolerance``. With the defaults, the false negative rate is below 1 in
    100,000 for pairs exactly at the threshold and negligible for more similar pairs.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_rows: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.bands, self.band_rows, self.step) < 1
        ):
            raise ValueError(
                "the threshold must be above 0 and at most 1, and all sizes positive"
            )

    @property
    def signature_size(self) -> int:
        return self.bands * self.band_rows

    def shingles(self, texts: pa.Array) -> Ragged:
        """Return each text's sorted, distinct shingle hashes. A text with too few words yields a single shingle."""
        words = word_hashes(Ragged.of_bytes(pc.utf8_lower(texts)))
        counts = np.maximum(words.lengths - self.words + 1, 1)
        starts = concat_ranges(words.offsets[:-1], counts)
        ends = np.minimum(starts + self.words, np.repeat(words.offsets[1:], counts))
        hashes = Ragged.of_lengths(
            mix64(PrefixHashes(words.values).between(starts, ends)), counts
        )
        for start, end in itertools.pairwise(hashes.offsets.tolist()):
            hashes.values[start:end].sort()
        distinct_offsets = run_offsets(hashes.values, hashes.rows())
        return Ragged(
            hashes.values[distinct_offsets[:-1]],
            np.searchsorted(distinct_offsets, hashes.offsets),
        )

    def signatures(self, shingles: Ragged) -> np.ndarray:
        """Return one MinHash signature per text: the minimum under each multiplicative hash, reduced to 16 bits."""
        multipliers = (
            mix64(np.arange(1, self.signature_size + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        min_hashes = np.full(
            (self.signature_size, len(shingles)), np.iinfo(np.uint32).max, np.uint32
        )
        rows = shingles.rows()
        for offset in range(0, len(rows), _CACHED_SHINGLES):
            values = shingles.values[offset : offset + _CACHED_SHINGLES].astype(
                np.uint32
            )
            starts = run_offsets(rows[offset : offset + _CACHED_SHINGLES])[:-1]
            block = min_hashes[:, rows[offset] : rows[offset] + len(starts)]
            np.minimum(
                block,
                [
                    np.minimum.reduceat(values * factor, starts)
                    for factor in multipliers
                ],
                out=block,
            )
        return mix64(min_hashes.T.astype(np.uint64, order="C")).astype(np.uint16)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one row of LSH bucket keys per signature, hashing each band's index and values."""
        bands = signatures.reshape(len(signatures), self.bands, self.band_rows)
        powers = np.cumprod(np.full(self.band_rows, HASH_BASE, np.uint64))
        return mix64(bands @ powers + np.arange(self.bands, dtype=np.uint64)).view(
            np.int64
        )

    def fewest_agreements(self) -> dict[int, int]:
        """Map the number of values compared at each step to the minimum matches needed to avoid pruning."""
        sizes = [*range(self.step, self.signature_size, self.step), self.signature_size]
        return {
            n: next((m for m in range(n) if self.chance(m, n) >= self.tolerance), n)
            for n in sizes
        }

    def chance(self, num_matches: int, num_compared: int) -> float:
        """Return the posterior probability of reaching the threshold (the beta tail, computed as a binomial sum)."""
        t, n = self.threshold, num_compared + 1
        return sum(
            math.comb(n, k) * t**k * (1 - t) ** (n - k) for k in range(num_matches + 1)
        )


def prune_candidate_pairs(
    signatures: np.ndarray, pairs: np.ndarray, min_matches: dict[int, int]
) -> np.ndarray:
    """Return the row pairs that meet ``min_matches`` at every step. Pruned pairs are not compared further."""
    match_counts = np.zeros(len(pairs), np.int64)
    for start, end in itertools.pairwise([0, *min_matches]):
        values = signatures[:, start:end]
        match_counts += (values[pairs[:, 0]] == values[pairs[:, 1]]).sum(axis=1)
        keep_mask = match_counts >= min_matches[end]
        pairs = pairs[keep_mask]
        match_counts = match_counts[keep_mask]
    return pairs


def jaccard(shingles: Ragged, pairs: np.ndarray) -> np.ndarray:
    """Compute the exact Jaccard similarity of each row pair. Pairs with the same first row should be adjacent."""
    vocabulary, shingle_ids = np.unique(shingles.values, return_inverse=True)
    shingle_sets = Ragged(shingle_ids, shingles.offsets)
    in_left = np.zeros(len(vocabulary), bool)
    intersection_sizes = np.empty(len(pairs), np.int64)
    for start, end in itertools.pairwise(run_offsets(pairs[:, 0])):
        left_ids = shingle_ids[
            shingle_sets.offsets[pairs[start, 0]] : shingle_sets.offsets[
                pairs[start, 0] + 1
            ]
        ]
        right_sets = shingle_sets.take(pairs[start:end, 1])
        in_left[left_ids] = True
        intersection_sizes[start:end] = np.add.reduceat(
            in_left[right_sets.values], right_sets.offsets[:-1]
        )
        in_left[left_ids] = False
    return intersection_sizes / (
        shingles.lengths[pairs].sum(axis=1) - intersection_sizes
    )
