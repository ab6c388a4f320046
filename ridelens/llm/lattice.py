"""A unigram subword model: a word's probability is the sum over all its segmentations into vocabulary pieces.

The segmentations form a lattice whose nodes are byte positions and whose edges are pieces. The forward algorithm sums
over it in log space (Kudo, "Subword Regularization", 2018). The forward-backward algorithm gives each piece's
expected count, which is used to fit the piece weights to a corpus. The vocabulary itself is fixed.
"""

import itertools
import os
from collections import defaultdict
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from ridelens.llm.arrays import Ragged, concat_ranges, run_offsets

# Every word is prefixed with a space. The byte 0xFF never occurs in UTF-8, so it serves as the end-of-text marker.
WORD_START = b" "
END_OF_TEXT = b"\xff"

_SENTENCEPIECE_SPACE = "▁"


@dataclass(frozen=True)
class SubwordModel:
    """Subword vocabulary stored as a trie. Transition ``steps[i]`` is ``256 * state + byte`` and leads to ``i + 1``.

    ``log_probs`` holds the natural log probability of the piece each transition completes, or ``-inf`` if none.
    """

    steps: pd.Index
    log_probs: np.ndarray

    @classmethod
    def of_pieces(cls, weights: dict[bytes, float]) -> "SubwordModel":
        """Build a model by normalizing the piece weights. Missing single bytes are added with the minimum weight."""
        weights = {
            bytes([byte]): min(weights.values()) for byte in range(256)
        } | weights
        prefixes = sorted(
            {piece[:length] for piece in weights for length in range(len(piece) + 1)}
        )
        state_by_prefix = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = pd.Index(
            [256 * state_by_prefix[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        return cls(
            transitions,
            _log_probabilities(
                np.array([weights.get(prefix, 0.0) for prefix in prefixes[1:]])
            ),
        )

    @classmethod
    def of_sentencepiece(cls, model_file: str | os.PathLike) -> "SubwordModel":
        """Load the pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so they are
        converted to probabilities using Zipf's law.
        """
        processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in reserved_checks)
        ]
        scores = np.array(processor.get_score(piece_ids))
        ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
        weights: dict[bytes, float] = defaultdict(float)
        for piece, weight in zip(
            processor.id_to_piece(piece_ids),
            np.exp(scores) if (scores % 1).any() else 1 / ranks,
        ):
            weights[piece.replace(_SENTENCEPIECE_SPACE, " ").encode()] += weight
        return cls.of_pieces(weights)

    def log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return the natural log of each word's marginal probability. The empty word is the end-of-text token."""
        lattice = _Lattice.of_words(self, words)
        return lattice.forward()[lattice.last]

    def expected_counts(self, words: pa.Array, counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting each word by its frequency in ``counts``."""
        lattice = _Lattice.of_words(self, words)
        log_alpha = lattice.forward()
        log_beta = lattice.backward()
        log_scale = np.repeat(
            np.log(counts) - log_alpha[lattice.last], lattice.last - lattice.first + 1
        )
        edge_counts = np.exp(
            (log_alpha + log_scale)[lattice.source]
            + lattice.weight
            + log_beta[lattice.target]
        )
        return np.bincount(lattice.piece, edge_counts, len(self.log_probs))

    def refitted(
        self, expected_counts: np.ndarray, prior_weight: float
    ) -> "SubwordModel":
        """Return a model fitted to the counts, using this model as a prior worth ``prior_weight`` pseudocounts."""
        return replace(
            self,
            log_probs=_log_probabilities(
                expected_counts + prior_weight * np.exp(self.log_probs)
            ),
        )


@dataclass(frozen=True)
class _Lattice:
    """Segmentation lattices for a batch of words. Word ``i`` spans nodes ``first[i]`` to ``last[i]`` inclusive."""

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    weight: np.ndarray

    @classmethod
    def of_words(cls, model: SubwordModel, words: pa.Array) -> "_Lattice":
        """Build the lattices with a vectorized trie traversal from every byte position."""
        words = words.cast(pa.binary())
        marked_words = pc.if_else(
            pc.equal(words, b""),
            END_OF_TEXT,
            pc.binary_join_element_wise(WORD_START, words, b""),
        )
        word_bytes = Ragged.of_bytes(marked_words)
        word_ids = word_bytes.rows()
        start, state, edges = (
            np.arange(len(word_ids)),
            np.zeros(len(word_ids), np.int64),
            [],
        )
        for length in itertools.takewhile(lambda _: len(start), itertools.count(1)):
            transition = model.steps.get_indexer(
                256 * state + word_bytes.values[start + length - 1]
            )
            start, transition = start[transition >= 0], transition[transition >= 0]
            is_piece = model.log_probs[transition] > -np.inf
            source = (start + word_ids[start])[is_piece]
            edges.append((source, source + length, transition[is_piece]))
            has_next_byte = start + length < word_bytes.offsets[word_ids[start] + 1]
            start, state = start[has_next_byte], transition[has_next_byte] + 1
        source, target, piece_ids = map(np.concatenate, zip(*edges))
        node_offsets = word_bytes.offsets + np.arange(len(word_bytes) + 1)
        return cls(
            node_offsets[:-1],
            node_offsets[1:] - 1,
            source,
            target,
            piece_ids,
            model.log_probs[piece_ids],
        )

    def forward(self) -> np.ndarray:
        """Return the log of the total probability of all paths from the start of the word to each node."""
        return self._sweep(self.first, self.source, self.target, self._depths())

    def backward(self) -> np.ndarray:
        """Return the log of the total probability of all paths from each node to the end of the word."""
        depths = self._depths()
        return self._sweep(self.last, self.target, self.source, depths.max() - depths)

    def _depths(self) -> np.ndarray:
        return concat_ranges(0, self.last - self.first + 1)

    def _sweep(
        self,
        start_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        depths: np.ndarray,
    ) -> np.ndarray:
        """Accumulate path log probabilities in the topological order given by ``depths``, for all words at once."""
        order = np.argsort(depths[targets] * len(depths) + targets)
        sources = sources[order]
        targets = targets[order]
        weights = self.weight[order]
        edge_offsets = run_offsets(targets)
        nodes = targets[edge_offsets[:-1]]
        log_probs = np.full(len(depths), -np.inf)
        log_probs[start_nodes] = 0
        for start, stop in itertools.pairwise(run_offsets(depths[nodes]).tolist()):
            edges = slice(edge_offsets[start], edge_offsets[stop])
            incoming_log_probs = log_probs[sources[edges]] + weights[edges]
            log_probs[nodes[start:stop]] = np.logaddexp.reduceat(
                incoming_log_probs, edge_offsets[start:stop] - edges.start
            )
        return log_probs


def _log_probabilities(weights: np.ndarray) -> np.ndarray:
    return np.log(
        weights / weights.sum(), out=np.full(len(weights), -np.inf), where=weights > 0
    )
