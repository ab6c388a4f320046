"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Each token is a row of feature ids. Sequences are packed in time-major order, longest first, so each timestep is one
vectorized operation across all sequences and no padding is needed.
"""

import itertools
from dataclasses import dataclass

import numpy as np

from ridelens.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Crf:
    """A trained linear-chain CRF.

    ``weights`` has one row per known feature and a final zero row for unknown ones. ``rows`` maps feature ids to
    those rows. ``transitions[a, b]`` scores label ``b`` after ``a``, and its last row scores a sequence's first label.
    """

    rows: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each label for each token."""
        return _sum_feature_weights(self.weights, self.rows[features])

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most probable labels for the sequences delimited by ``offsets``, using Viterbi decoding."""
        order, steps = _build_timestep_layout(offsets)
        scores = np.ascontiguousarray(self.emissions(features)[order].T)
        pairwise = self.transitions[:-1]
        for prev_step, step in zip([None, *steps], steps):
            if prev_step is None:
                scores[:, step] += self.transitions[-1][:, None]
            else:
                scores[:, step] += (
                    scores[:, None, _continuing_slice(prev_step, step)]
                    + pairwise[:, :, None]
                ).max(axis=0)
        packed_labels = np.empty(len(order), np.int64)
        for step, next_step in reversed(list(zip(steps, [*steps[1:], slice(0, 0)]))):
            scores[:, _continuing_slice(step, next_step)] += pairwise[
                :, packed_labels[next_step]
            ]
            packed_labels[step] = scores[:, step].argmax(axis=0)
        labels = np.empty_like(packed_labels)
        labels[order] = packed_labels
        return labels


def fit(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    allowed: np.ndarray,
    feature_count: int,
    epochs: int = 50,
    learning_rate: float = 0.6,
    l2: float = 0.02,
    min_count: int = 3,
) -> Crf:
    """Maximise the L2-regularised conditional likelihood with AdaGrad. ``allowed`` is a mask of valid transitions.

    Features seen fewer than ``min_count`` times are treated as unknown to avoid overfitting.
    """
    order, steps = _build_timestep_layout(offsets)
    known_features = np.flatnonzero(np.bincount(features.ravel()) >= min_count)
    feature_to_row = np.full(feature_count, len(known_features), np.int32)
    feature_to_row[known_features] = np.arange(len(known_features))
    weight_rows = feature_to_row[features[order]].astype(np.int64)
    prev_labels = np.roll(labels, 1)
    prev_labels[offsets[:-1][np.diff(offsets) > 0]] = len(allowed) - 1
    observed_transitions = np.zeros(allowed.shape)
    np.add.at(observed_transitions, (prev_labels, labels), 1)
    observed_labels = np.eye(allowed.shape[1])[labels[order]]

    weights = np.zeros((len(known_features) + 1, allowed.shape[1]))
    transitions = np.zeros(allowed.shape)
    squared_grad_sums = [np.full(weights.shape, 1e-8), np.full(transitions.shape, 1e-8)]
    log_mask = np.where(allowed, 0, -np.inf)
    for _ in range(epochs):
        expected_labels, expected_transitions = _marginals(
            _sum_feature_weights(weights, weight_rows), transitions + log_mask, steps
        )
        errors = (
            np.repeat(error, weight_rows.shape[1])
            for error in (observed_labels - expected_labels).T
        )
        weight_grad = np.transpose(
            [np.bincount(weight_rows.ravel(), error, len(weights)) for error in errors]
        )
        weight_grad[-1] = 0
        gradients = [
            weight_grad - l2 * weights,
            observed_transitions - expected_transitions - l2 * transitions,
        ]
        for parameters, squared_grad_sum, gradient in zip(
            [weights, transitions], squared_grad_sums, gradients
        ):
            squared_grad_sum += gradient**2
            parameters += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return Crf(
        feature_to_row,
        weights.astype(np.float32),
        (transitions + log_mask).astype(np.float32),
    )


def _marginals(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[slice]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label probabilities and expected transition counts using scaled forward-backward."""
    unary = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    pairwise = np.exp(transitions[:-1])
    forward = np.empty_like(unary)
    scale = np.empty((len(unary), 1))
    for prev_step, step in zip([None, *steps], steps):
        incoming = (
            np.exp(transitions[-1])
            if prev_step is None
            else forward[_continuing_slice(prev_step, step)] @ pairwise
        )
        forward[step] = unary[step] * incoming
        scale[step] = forward[step].sum(axis=1, keepdims=True)
        forward[step] /= scale[step]
    backward = np.ones_like(unary)
    expected_transitions = np.zeros(transitions.shape)
    for step, next_step in reversed(list(itertools.pairwise(steps))):
        backward_message = unary[next_step] * backward[next_step] / scale[next_step]
        backward[_continuing_slice(step, next_step)] = backward_message @ pairwise.T
        expected_transitions[:-1] += pairwise * (
            forward[_continuing_slice(step, next_step)].T @ backward_message
        )
    probabilities = forward * backward
    expected_transitions[-1] = sum(
        probabilities[first_step].sum(axis=0) for first_step in steps[:1]
    )
    return probabilities, expected_transitions


def _build_timestep_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the token indices in time-major order, and the slice of that order for each timestep."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.bincount(concat_ranges(0, lengths))
    order = offsets[longest_first[concat_ranges(0, batch_sizes)]] + np.repeat(
        np.arange(len(batch_sizes)), batch_sizes
    )
    return order, list(
        itertools.starmap(
            slice, itertools.pairwise(lengths_to_offsets(batch_sizes).tolist())
        )
    )


def _continuing_slice(step: slice, next_step: slice) -> slice:
    """Return the slice of tokens in ``step`` whose sequences continue into ``next_step``."""
    return slice(step.start, step.start + next_step.stop - next_step.start)


def _sum_feature_weights(weights: np.ndarray, weight_rows: np.ndarray) -> np.ndarray:
    total = np.zeros((len(weight_rows), weights.shape[1]), weights.dtype)
    for column in weight_rows.T:
        total += weights.take(column, axis=0)
    return total
