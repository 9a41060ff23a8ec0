"""A generalised additive model with pairwise interactions, learnt by cyclic boosting.

Every feature has a lookup table over its bins, and chosen pairs of features
have one over a coarse grid.  Boosting visits the tables in turn and adds a
shrunken shallow tree to each, so a score is a sum of looked-up values and can
be read feature by feature.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


def _sums(bins: np.ndarray, size: int, gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.bincount(bins, gradient, size), np.bincount(bins, weight, size)


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[int, float]:
    """The best place to cut the bins in two, and what it gains (0, 0.0 if nothing does)."""
    if len(g) < 2:
        return 0, 0.0
    gl, hl = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gain = _gain(gl, hl) + _gain(g.sum() - gl, h.sum() - hl) - _gain(g.sum(), h.sum())
    at = int(gain.argmax())
    return (at + 1, float(gain[at])) if gain[at] > 1e-9 else (0, 0.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values, bin by bin, of a tree of the given depth over one feature."""
    cut = _split(g, h)[0] if depth else 0
    if not cut:
        return np.full(len(g), g.sum() / (h.sum() + 1.0))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])


def _grid_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over two features: one cut along the first axis, then one along the second in each part; and its gain."""
    best, total = (np.full(g.shape, g.sum() / (h.sum() + 1.0)), 0.0), _gain(g.sum(), h.sum())
    for cut in range(1, len(g)):
        parts = [(g[:cut].sum(0), h[:cut].sum(0), cut), (g[cut:].sum(0), h[cut:].sum(0), len(g) - cut)]
        gain = sum(_gain(a.sum(), b.sum()) + _split(a, b)[1] for a, b, _ in parts) - total
        if gain > best[1]:
            best = np.concatenate([np.tile(_tree(a, b, 1), (n, 1)) for a, b, n in parts]), float(gain)
    return best


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    grids: list[np.ndarray] = field(default_factory=list)

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(features), self.base)
        for j, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, j], "right")]
        for (i, j), grid in zip(self.pairs, self.grids):
            total += grid[np.searchsorted(self.coarse[i], features[:, i], "right"),
                          np.searchsorted(self.coarse[j], features[:, j], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Cuts at quantiles, half-way between neighbouring values."""
    values = np.unique(column)
    at = np.unique(np.searchsorted(values, np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])))
    at = at[(at > 0) & (at < len(values))]
    return (values[at - 1] + values[at]) / 2


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 64, pairs: int = 8) -> AdditiveModel:
    """Learn the tables.  Without rows every score is 0.5; with one label only, near that label."""
    n, width = features.shape
    positive = (labels.sum() + 0.5) / (n + 1)
    model = AdditiveModel([_edges(features[:, j], bins) if n else np.array([]) for j in range(width)],
                          float(np.log(positive / (1 - positive))), [])
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if not n or labels.min() == labels.max():
        return model
    binned = [np.searchsorted(e, features[:, j], "right") for j, e in enumerate(model.edges)]
    total = np.full(n, model.base)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for bin_of, table in zip(binned, model.tables):
            step = rate * _tree(*_sums(bin_of, len(table), *slope()))
            table += step
            total += step[bin_of]

    model.coarse = [_edges(features[:, j], 8) for j in range(width)]
    rough = [np.searchsorted(e, features[:, j], "right") for j, e in enumerate(model.coarse)]

    def cells(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        return rough[i] * shape[1] + rough[j], shape

    def tree(i: int, j: int) -> tuple[np.ndarray, float]:
        cell, shape = cells(i, j)
        g, h = _sums(cell, shape[0] * shape[1], *slope())
        return _grid_tree(g.reshape(shape), h.reshape(shape))

    model.pairs = sorted(combinations(range(width), 2), key=lambda p: -tree(*p)[1])[:pairs]
    model.grids = [np.zeros(cells(*p)[1]) for p in model.pairs]
    for _ in range(rounds // 3):
        for pair, grid in zip(model.pairs, model.grids):
            step = rate * tree(*pair)[0]
            grid += step
            total += step.ravel()[cells(*pair)[0]]
    return model
