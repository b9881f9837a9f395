"""A linear-chain conditional random field (CRF) for binary tagging of concatenated sequences."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np

SLOT_BITS = 20

_EPOCHS = 5
_MIN_UPDATES = 200
_LEARNING_RATE = 0.7
# Scores are clipped to this magnitude in nats, beyond which probabilities saturate.
_SCORE_LIMIT = 40
_TOKENS_AT_ONCE = 1 << 15


class TaggedTokens(NamedTuple):
    """A training batch of tagged tokens.

    ``slots`` holds feature indices by template and token, ``opens`` marks the first token of each
    sequence, and ``tags`` holds the labels.
    """

    slots: np.ndarray
    opens: np.ndarray
    tags: np.ndarray


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Multiply a row of ones by each prefix product of 2 x 2 matrices, normalized to sum to 1.

    Multiplying adjacent pairs halves the input, so the scan takes O(log n) steps.
    """
    count = matrices.shape[-1]
    vectors = np.empty((2, count))
    vectors[:, :1] = matrices[..., :1].sum(axis=0)
    if count > 1:
        left = matrices[..., :-1:2]
        right = matrices[..., 1::2]
        pair_products = left[:, :1] * right[0] + left[:, 1:] * right[1]
        vectors[:, 1::2] = _prefix_products(
            pair_products / pair_products.sum(axis=(0, 1))
        )
        prev_vectors = vectors[:, 1:-1:2]
        next_matrices = matrices[..., 2::2]
        vectors[:, 2::2] = (
            prev_vectors[0] * next_matrices[0] + prev_vectors[1] * next_matrices[1]
        )
    return vectors / vectors.sum(axis=0)


def _propagate_messages(
    initial_message: np.ndarray, matrices: np.ndarray
) -> np.ndarray:
    """Return the initial message followed by the message after each matrix is applied."""
    return _prefix_products(np.dstack([np.diag(initial_message), matrices]))


class Crf(NamedTuple):
    """CRF parameters: feature weights for the score of tag 1, and tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def _potentials(self, feature_ids: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        scores = self.weights.take(feature_ids).sum(axis=0, dtype=float)
        potentials = np.repeat(np.exp(self.transitions)[..., None], len(scores), axis=2)
        potentials[:, 1] *= np.exp(scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT))
        # Identical rows stop messages from propagating across sequence boundaries.
        potentials[1][:, is_start] = potentials[0][:, is_start]
        return potentials

    def pair_marginals(
        self, feature_ids: np.ndarray, is_start: np.ndarray
    ) -> np.ndarray:
        """Compute pairwise marginals with forward-backward, indexed by (previous tag, tag, token).

        The previous tag is taken to be 0 at the start of each sequence.
        """
        potentials = self._potentials(feature_ids, is_start)
        forward, backward = np.ones((2, 2, len(is_start)))
        forward[:, 1:] = _prefix_products(potentials[..., :-1])
        forward[1, is_start] = 0
        backward[:, :-1] = _prefix_products(potentials.swapaxes(0, 1)[..., :0:-1])[
            :, ::-1
        ]
        joint = forward[:, None] * potentials * backward
        return joint / joint.sum(axis=(0, 1))

    def marginals(self, feature_ids: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Compute each token's marginal probability of tag 1 using blockwise message passing."""
        blocks = [
            slice(i, i + _TOKENS_AT_ONCE)
            for i in range(0, len(is_start), _TOKENS_AT_ONCE)
        ]
        beliefs = np.empty((2, len(is_start)))
        forward = backward = np.ones((2, 1))
        for block in blocks:
            forward = _propagate_messages(
                forward[:, -1], self._potentials(feature_ids[:, block], is_start[block])
            )
            beliefs[:, block] = forward[:, 1:]
        for block in reversed(blocks):
            potentials = self._potentials(feature_ids[:, block], is_start[block])
            backward = _propagate_messages(
                backward[:, -1], potentials.swapaxes(0, 1)[..., ::-1]
            )
            beliefs[:, block] *= backward[:, -2::-1]
        return beliefs[1] / beliefs.sum(axis=0)


def fit_crf(batches: Sequence[TaggedTokens]) -> Crf:
    """Fit a CRF by maximum likelihood using AdaGrad.

    Training for only a few epochs regularizes the model in place of an explicit penalty.
    """
    batches = [batch for batch in batches if len(batch.tags)]
    n_positive, n_tokens = (
        sum(count(batch.tags) for batch in batches) for count in (np.sum, len)
    )
    prior = np.log(n_positive / n_tokens) if n_positive else -_SCORE_LIMIT
    model = Crf(
        np.zeros(1 << SLOT_BITS, np.float32), np.array([[0.0, prior], [0.0, prior]])
    )
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones((2, 2))

    indexed_batches = []
    for batch in batches:
        active_ids, inverse = np.unique(batch.slots, return_inverse=True)
        indexed_batches.append((batch, active_ids, inverse.ravel().astype(np.int32)))
    n_updates = max(_EPOCHS * len(batches), _MIN_UPDATES) if n_positive else 0
    for (feature_ids, is_start, tags), active_ids, inverse in islice(
        cycle(indexed_batches), n_updates
    ):
        expected = model.pair_marginals(feature_ids, is_start)
        errors = tags - expected[:, 1].sum(axis=0)
        gradient = np.bincount(inverse, np.tile(errors, len(feature_ids)))
        weight_grad_sq[active_ids] += gradient**2
        model.weights[active_ids] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[active_ids])
        )

        observed = np.bincount(
            2 * (np.roll(tags, 1) & ~is_start) + tags, minlength=4
        ).reshape(2, 2)
        gradient = observed - expected.sum(axis=2)
        transition_grad_sq += gradient**2
        model.transitions[:] += _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
    return model
