"""Best-fit-decreasing bin packing, as in Ding et al., "Fewer truncations improve language modeling" (2024)."""

from __future__ import annotations

from collections import defaultdict

import numpy as np


class FreeSpaceTree:
    """Segment tree that indexes open bins by free space.

    Each node stores the maximum free space of any bin in its subtree, so finding the best-fit bin takes
    O(log capacity) time regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def add(self, bin_id: int, free_space: int) -> None:
        """Insert a bin with the given free space. Full bins are ignored."""
        if free_space:
            self._bins[free_space].append(bin_id)
            self._set(free_space, free_space)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove the best-fit bin for ``size`` and return ``(bin_id, free_space)``, or None if no bin fits."""
        if self._largest[1] < size:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= size else 2 * node + 1
        free_space = node - self._leaves
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set(free_space, 0)
        return bin_id, free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._largest[node] != value:
            self._largest[node] = value
            value = max(value, self._largest[node ^ 1])
            node //= 2


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Sizes must be 1 to ``capacity``; ties keep their input order."""
    bins = np.zeros(len(sizes), np.int64)
    offsets = np.zeros(len(sizes), np.int64)
    open_bins, n_bins = FreeSpaceTree(capacity), 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(size) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        open_bins.add(bin_id, free_space - size)
    return bins, offsets
