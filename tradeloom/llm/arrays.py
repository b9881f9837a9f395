"""NumPy helpers for ragged arrays stored as concatenated variable-length rows."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

_GOLDEN_RATIO = 0x9E3779B97F4A7C15


def slice_by_cost(costs: np.ndarray, budget: int) -> list[slice]:
    """Split rows into contiguous slices costing at most ``budget``, excluding their last row."""
    cost_offsets = np.cumsum(costs, dtype=np.int64) - costs
    starts = np.flatnonzero(np.diff(cost_offsets // budget, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*starts, len(costs)])]


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row ``lengths``."""
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    return row_ids, np.arange(len(row_ids)) - (np.cumsum(lengths) - lengths)[row_ids]


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values with the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class SubstringHashes:
    """A position-independent 64-bit rolling hash with constant-time lookup for any substring."""

    def __init__(self, symbols: np.ndarray, seed: int = 0):
        base = pow(_GOLDEN_RATIO, 2 * seed + 1, 1 << 64)
        powers = np.cumprod(np.full(len(symbols), base, np.uint64))
        self._inverse_powers = np.cumprod(
            np.full(len(symbols), pow(base, -1, 1 << 64), np.uint64)
        )
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(powers * symbols + powers, out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hash the substrings from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )
