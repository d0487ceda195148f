"""Exact inner products of count vectors with one signed vector, computed on bit planes.

A plane holds one bit of every component, packed 64 components per machine word. The inner product of two planes is
the popcount of their bitwise AND. The inner product of two vectors is the sum over all plane pairs, each weighted by
both place values (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
"""

from collections.abc import Iterator

import numpy as np


class SignedPlanes:
    """An integer vector stored as two's complement bit planes. The highest plane has a negative place value."""

    def __init__(self, values: np.ndarray):
        self.n_words = -(-len(values) // 64)
        n_bits = int(np.abs(values).max()).bit_length()
        self.place_values = [*(2**bit for bit in range(n_bits)), -(2**n_bits)]
        self.planes = [
            _build_plane(np.flatnonzero(values >> bit & 1), self.n_words)
            for bit in range(n_bits + 1)
        ]

    def sums(self, rows: np.ndarray, components: np.ndarray, n_rows: int) -> np.ndarray:
        """For each row, sum the vector's values at that row's `components`, including duplicates."""
        totals = np.zeros(n_rows, np.int64)
        for count_place_value, active_rows, count_planes in iter_count_planes(
            rows, components, self.n_words
        ):
            for place_value, plane in zip(self.place_values, self.planes):
                popcounts = np.bitwise_count(count_planes & plane).sum(
                    axis=1, dtype=np.int64
                )
                totals[active_rows] += count_place_value * place_value * popcounts
        return totals


def iter_count_planes(
    rows: np.ndarray, components: np.ndarray, n_words: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Count the occurrences of each (row, component) pair and yield the counts one bit at a time.

    Yields the bit's place value, the rows in which any count has that bit set, and a plane for each of those rows.
    """
    flat_indices, counts = np.unique(
        rows * (64 * n_words) + components, return_counts=True
    )
    for bit in range(int(counts.max(initial=0)).bit_length()):
        row, component = np.divmod(flat_indices[counts >> bit & 1 == 1], 64 * n_words)
        active_rows, inverse = np.unique(row, return_inverse=True)
        planes = _build_plane(
            inverse * (64 * n_words) + component, len(active_rows) * n_words
        )
        yield 2**bit, active_rows, planes.reshape(len(active_rows), n_words)


def _build_plane(set_bits: np.ndarray, n_words: int) -> np.ndarray:
    plane = np.zeros(n_words, np.uint64)
    np.add.at(plane, set_bits >> 6, np.uint64(1) << (set_bits & 63).astype(np.uint64))
    return plane
