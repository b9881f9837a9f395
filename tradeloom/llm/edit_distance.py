"""Word-level edit distance: locality-sensitive hashing for search, exact distance for verification.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a window. Each
step emits the current word and advances if a random bit for that step and word is set. Two walks
diverge after an edit, but tend to resynchronize and then stay aligned. A small edit distance thus
maps to a small Hamming distance, so bit-sampling LSH applies: each key hashes the words emitted at
a few randomly sampled steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_KEYS_PER_WALK = 16
_STEPS_PER_KEY = 4
_TRIALS = 1000


def _random_words(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return rng.integers(1 << 64, size=shape, dtype=np.uint64) | 1


class Walks(NamedTuple):
    """A set of CGK random walks over windows of ``size`` words.

    Each walk has per-step random multipliers (``coins``) and, for each hash key, the ``sampled``
    steps and their hash coefficients (``factors``).
    """

    size: int
    coins: np.ndarray
    sampled: np.ndarray
    factors: np.ndarray

    def trails(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return embeddings indexed by (step, walk, window), clamping walks to the last word."""
        positions = np.tile(starts, (len(self.coins), 1))
        last = starts + self.size - 1
        embeddings = np.empty((self.coins.shape[1], *positions.shape), np.uint64)
        for emitted, multipliers in zip(embeddings, self.coins.T):
            word_hashes.take(positions, out=emitted, mode="clip")
            positions += (emitted * multipliers[:, None] >> 63).view(np.int64)
            np.minimum(positions, last, out=positions)
        return embeddings

    def keys(self, word_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the LSH keys of the windows at ``starts``, with one column per window."""
        embeddings = self.trails(word_hashes, starts)
        walk = np.arange(len(self.coins))[:, None]
        keys = sum(
            embeddings[self.sampled[..., n], walk] * self.factors[..., n, None]
            for n in range(_STEPS_PER_KEY)
        )
        return keys.reshape(len(self.coins) * _KEYS_PER_WALK, len(starts))


def _random_walk(size: int, rng: np.random.Generator) -> Walks:
    # A walk advances on half of its steps on average, so it needs two steps per word.
    steps = max(2 * size, _STEPS_PER_KEY)
    sampled = rng.random((1, _KEYS_PER_WALK, steps)).argsort()[..., :_STEPS_PER_KEY]
    coins = _random_words(rng, 1, steps)
    factors = _random_words(rng, *sampled.shape)
    return Walks(size, coins, sampled, factors)


def _apply_random_edits(
    windows: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply ``n_edits`` random insertions, substitutions or deletions to each fixed-length row."""
    n_rows, size = windows.shape
    positions = np.arange(size)
    for _ in range(n_edits):
        edit_pos = rng.integers(size, size=(n_rows, 1))
        shift = rng.integers(-1, 2, size=(n_rows, 1))
        source = np.where(positions < edit_pos, positions, positions + shift)
        source[(positions == edit_pos) & (shift < 1)] = size
        windows = np.take_along_axis(
            np.hstack([windows, _random_words(rng, n_rows, 1)]), source, 1
        )
    return windows


def walks_for_recall(size: int, n_edits: int, recall: float) -> Walks:
    """Generate enough walks to reach the target ``recall`` on copies with ``n_edits`` edits.

    The embedding's theoretical bounds are far too loose for tuning, so walks are added until that
    fraction of simulated copies shares a key with the original. Exact copies share every key.
    """
    rng = np.random.default_rng([size, n_edits])
    originals = _random_words(rng, _TRIALS, size)
    copies = _apply_random_edits(originals, n_edits, rng)
    walks, missed = [], np.arange(_TRIALS) * size
    while not walks or len(missed) > (1 - recall) * _TRIALS:
        walks.append(_random_walk(size, rng))
        keys, copy_keys = (
            walks[-1].keys(words.ravel(), missed) for words in (originals, copies)
        )
        missed = missed[(keys != copy_keys).all(axis=0)]
    _, *fields = zip(*walks)
    return Walks(size, *map(np.concatenate, fields))


def closest_matches(
    patterns: np.ndarray, lengths: np.ndarray, regions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the span of each region with the minimum edit distance to its pattern (Sellers, 1980).

    Each pattern is the first ``lengths`` words of its row. Returns the edit distance, start and
    exclusive end for each row.
    """
    # Cells encode distance * edit_cost + span start, so taking the minimum tracks both.
    edit_cost = regions.shape[1] + 1
    insertion_costs = np.arange(edit_cost) * edit_cost
    costs = np.tile(np.arange(edit_cost), (len(regions), 1))
    final_costs = np.empty_like(costs)
    for prefix_len, word in enumerate(patterns.T, start=1):
        substitution_costs = costs[:, :-1] + (regions != word[:, None]) * edit_cost
        costs += edit_cost
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - insertion_costs, axis=1) + insertion_costs
        final_costs[lengths == prefix_len] = costs[lengths == prefix_len]
    return *np.divmod(final_costs.min(axis=1), edit_cost), final_costs.argmin(axis=1)
