"""Gradient-boosted decision trees in numpy, with features whose influence has a fixed direction."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Trees for a yes-or-no question, kept as flat node arrays.

    Node n asks whether column ``feature[n]`` is at most ``threshold[n]`` and goes on to
    ``below[n]`` or ``above[n]``; a leaf leads to itself and adds ``value[n]``. All
    rows walk all trees at once. Without trees, every probability is ``prior``.
    """

    def __init__(self, depth: int = 3):
        self.depth, self.prior, self.roots = depth, 0.0, np.empty(0, dtype=np.int64)
        self.feature = self.below = self.above = np.empty(0, dtype=np.int64)
        self.threshold = self.value = np.empty(0)

    def fit(self, rows: np.ndarray, truth: np.ndarray, directions: list[int], trees: int = 60, rate: float = 0.2, bins: int = 64, stiffness: float = 1.0) -> BoostedTrees:
        """Fit to 0/1 answers by Newton steps on the logistic loss.

        ``directions`` has 1 for a column that can only raise the probability, -1 for
        one that can only lower it, 0 for any other. Such a split keeps all leaves
        below it on its side of the middle between both halves, so the whole sum is
        monotonic.
        """
        share = np.clip(truth.mean(), 1e-6, 1 - 1e-6)
        self.prior = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
        cells = np.stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)], axis=1)
        total = np.full(len(rows), self.prior)
        nodes: list[tuple[int, float, int, int, float]] = []
        roots = []
        for _ in range(trees):
            chance = 1 / (1 + np.exp(-total))
            slope, bend = truth - chance, chance * (1 - chance)
            roots.append(len(nodes))
            nodes.append((0, 0.0, len(nodes), len(nodes), 0.0))
            level = [(roots[-1], np.arange(len(rows)), -np.inf, np.inf)]
            for depth in range(self.depth + 1):
                following = []
                for node, inside, low, high in level:
                    best = self._split(cells[inside], slope[inside], bend[inside], directions, bins, stiffness) if depth < self.depth else None
                    if best is None:
                        step = slope[inside].sum() / (bend[inside].sum() + stiffness)
                        value = rate * float(np.clip(step, low, high))
                        nodes[node] = (0, 0.0, node, node, value)
                        total[inside] += value
                        continue
                    column, cell, left, right = best
                    middle = float(np.clip((left + right) / 2, low, high))
                    bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}.get(directions[column], ((low, high),) * 2)
                    goes_below = cells[inside, column] <= cell
                    nodes[node] = (column, float(edges[column][cell]), len(nodes), len(nodes) + 1, 0.0)
                    for part, limits in zip((inside[goes_below], inside[~goes_below]), bounds):
                        following.append((len(nodes), part, *limits))
                        nodes.append((0, 0.0, len(nodes), len(nodes), 0.0))
                level = following
        self.feature, self.below, self.above = (np.array([n[i] for n in nodes], dtype=np.int64) for i in (0, 2, 3))
        self.threshold, self.value = (np.array([n[i] for n in nodes]) for i in (1, 4))
        self.roots = np.array(roots, dtype=np.int64)
        return self

    @staticmethod
    def _split(cells: np.ndarray, slope: np.ndarray, bend: np.ndarray, directions: list[int], bins: int, stiffness: float) -> tuple[int, int, float, float] | None:
        """Column, last bin below, and the step of either half, of the split that lowers the loss most."""
        best, found = 1e-6, None
        whole = slope.sum() ** 2 / (bend.sum() + stiffness)
        for column, direction in enumerate(directions):
            up = np.cumsum(np.bincount(cells[:, column], slope, bins))
            down = np.cumsum(np.bincount(cells[:, column], bend, bins))
            left, right = up / (down + stiffness), (up[-1] - up) / (down[-1] - down + stiffness)
            gain = up * left + (up[-1] - up) * right - whole
            gain[(direction * (right - left) < 0) | (down < 1e-3) | (down[-1] - down < 1e-3)] = 0
            at = int(gain.argmax())
            if gain[at] > best:
                best, found = gain[at], (column, at, float(left[at]), float(right[at]))
        return found

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of a yes for each row."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth if len(self.roots) else 0):
            smaller = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(smaller, self.below[at], self.above[at])
        return 1 / (1 + np.exp(-self.prior - self.value[at].sum(axis=1)))
