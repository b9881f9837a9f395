"""Sort selected suffixes of a byte string using polynomial hash comparisons.

Prefix hashes test substring equality in constant time, so a binary search finds the longest common
prefix (LCP) of two suffixes, and the next byte determines their order. A bottom-up mergesort
vectorizes the comparisons at each level. The result is verified against the raw bytes, so a hash
collision affects only running time.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tradeloom.llm.arrays import ragged_indices

MODULUS = (1 << 31) - 1


class _Suffixes:
    """Substrings of ``data`` defined by ``starts`` and ``lengths``, addressed by index."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ):
        self.longest = int(lengths.max())
        self.data = np.pad(data, (0, self.longest + 1))
        self.starts = starts
        self.lengths = lengths
        self.modulus = modulus
        powers = np.ones(1, np.uint64)
        while (remaining := len(data) + 1 - len(powers)) > 0:
            powers = np.append(
                powers, powers[:remaining] * pow(base, len(powers), modulus) % modulus
            )
        self.sums = np.append(np.uint64(0), np.cumsum(powers[:-1] * data))
        # These factors make a substring's hash independent of its start offset.
        self.scales = powers[::-1][starts]

    def common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length of each pair by comparing hashes."""
        pairs = np.stack([left, right])
        starts = self.starts[pairs]
        scales = self.scales[pairs]
        start_sums = self.sums[starts]
        max_lcp = self.lengths[pairs].min(axis=0)
        lcp = np.zeros_like(max_lcp)
        for bit in reversed(range(self.longest.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), max_lcp)
            hashes = (
                (self.sums[starts + candidate] - start_sums)
                % self.modulus
                * scales
                % self.modulus
            )
            lcp = np.where(hashes[0] == hashes[1], candidate, lcp)
        return lcp

    def in_order(
        self, left: np.ndarray, right: np.ndarray, lcp: np.ndarray
    ) -> np.ndarray:
        """Return whether left <= right lexicographically for each pair, given its LCP length."""
        is_smaller = (
            self.data[self.starts[left] + lcp] < self.data[self.starts[right] + lcp]
        )
        return (lcp == self.lengths[left]) | (is_smaller & (lcp < self.lengths[right]))

    def true_common_lengths(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the exact LCP length of each pair by comparing bytes."""
        windows = sliding_window_view(self.data, self.longest + 1)
        mismatches = windows[self.starts[left]] != windows[self.starts[right]]
        mismatches[
            np.arange(len(left)), np.minimum(self.lengths[left], self.lengths[right])
        ] = True
        return mismatches.argmax(axis=1)


def _mergesort(suffixes: _Suffixes, positions: np.ndarray) -> np.ndarray:
    """Sort each group of consecutive suffixes, given their ``positions`` within the group."""
    order = np.arange(len(positions))
    for level in range(int(positions.max()).bit_length()):
        width = 1 << level
        # Binary search for each right-run element's insertion point in its left run.
        right_idx = np.flatnonzero(positions & width)
        left_starts = right_idx - positions[right_idx] % (2 * width)
        insertion_points = np.zeros_like(right_idx)
        for bit in reversed(range(level + 1)):
            candidate = np.minimum(insertion_points + (1 << bit), width)
            pair = order[left_starts + candidate - 1], order[right_idx]
            is_ordered = suffixes.in_order(*pair, suffixes.common_lengths(*pair))
            insertion_points = np.where(is_ordered, candidate, insertion_points)
        merged = np.full_like(order, -1)
        merged[right_idx - width + insertion_points] = order[right_idx]
        merged[merged < 0] = order[positions & width == 0]
        order = merged
    return order


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of each group of consecutive suffixes.

    Suffix ``n`` is the ``lengths[n]`` bytes of ``data`` starting at ``starts[n]``. The suffix array
    lists suffix indices in sorted order. The LCP array holds each suffix's common prefix length
    with its predecessor, or -1 for the first in a group. Both are exact: if the hash-based order
    fails byte-level verification, the sort is retried with another base.
    """
    _, positions = ragged_indices(group_sizes)
    successor_idx = np.flatnonzero(positions)
    for attempt in count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = _Suffixes(data, starts, lengths, base, modulus)
        order = _mergesort(suffixes, positions)
        adjacent_pairs = order[successor_idx - 1], order[successor_idx]
        lcp = np.full(len(order), -1)
        lcp[successor_idx] = suffixes.true_common_lengths(*adjacent_pairs)
        if suffixes.in_order(*adjacent_pairs, lcp[successor_idx]).all():
            return order, lcp
