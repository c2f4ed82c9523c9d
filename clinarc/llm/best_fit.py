"""Best-fit-decreasing packing with a segment tree over remaining capacities."""

from __future__ import annotations

import numpy as np


class CapacityTree:
    """How many open windows have each remaining capacity, as a segment tree.

    ``tightest(n)`` finds the smallest capacity of at least ``n`` that some window
    has, in steps logarithmic in the window length.
    """

    def __init__(self, length: int):
        self._leaves = 1 << length.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, capacity: int, window: int) -> None:
        self._windows[capacity].append(window)
        self._change(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (capacity, window) of the tightest open window that holds ``need``."""
        capacity = self.tightest(need)
        if capacity is None:
            return None
        self._change(capacity, -1)
        return capacity, self._windows[capacity].pop()

    def tightest(self, need: int) -> int | None:
        at = need + self._leaves
        if not self._open[at]:
            while at > 1 and (at & 1 or not self._open[at + 1]):  # up to a right neighbour with a window
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self._leaves:
                at = 2 * at if self._open[2 * at] else 2 * at + 1
        return at - self._leaves

    def _change(self, capacity: int, by: int) -> None:
        at = capacity + self._leaves
        while at:
            self._open[at] += by
            at >>= 1


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(window number, offset) of each piece; lengths are 1 to ``window``.

    Longest first, each piece goes where it leaves the least room; equal lengths
    keep their order.  Windows are filled without gaps from offset 0.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    tree, opened = CapacityTree(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        capacity, number = tree.take(need) or (window, opened)
        opened += number == opened
        bins[i], offsets[i] = number, window - capacity
        if capacity > need:
            tree.add(capacity - need, number)
    return bins, offsets


def cut_lengths(n: int, window: int) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens: full windows, then the rest."""
    return [window] * (n // window) + ([n % window] if n % window else [])
