"""A generalised additive model with pairwise interactions for yes-or-no labels.

Each feature has a table with a value per bin, and some pairs of features have a table with
a value per cell. A row's score is the logistic function of the sum of its table entries.
The tables are learnt by cyclic boosting: shallow trees on one feature, or one pair, at a
time add a small step to that table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8


@dataclass
class AdditiveModel:
    edges: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_tables: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)
    base: float = 0.0

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of ``features``."""
        total = np.full(len(features), self.base)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column)]
        cells = {j: np.searchsorted(self.pair_edges[j], features[:, j])
                 for pair in self.pair_tables for j in pair}
        for (a, b), table in self.pair_tables.items():
            total += table[cells[a], cells[b]]
        return 1 / (1 + np.exp(-total))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) \
        if len(column) else np.zeros(0)


def _gain(slope, curve):
    return slope**2 / (curve + 1.0)


def _tree_step(slope: np.ndarray, curve: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values, per bin, of a tree that splits the bins' order at most ``depth`` deep."""
    s, c = np.cumsum(slope), np.cumsum(curve)
    if depth and len(slope) > 1:
        gain = _gain(s[:-1], c[:-1]) + _gain(s[-1] - s[:-1], c[-1] - c[:-1])
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _gain(s[-1], c[-1]) + 1e-9:
            return np.concatenate([_tree_step(slope[:cut], curve[:cut], depth - 1),
                                   _tree_step(slope[cut:], curve[cut:], depth - 1)])
    return np.full(len(slope), s[-1] / (c[-1] + 1.0))


def _pair_step(slope: np.ndarray, curve: np.ndarray) -> tuple[np.ndarray, float]:
    """Cell values of the best tree that cuts each feature of the pair once, and its gain."""
    s, c = slope.cumsum(0).cumsum(1), curve.cumsum(0).cumsum(1)
    quarters = lambda t: (t[:-1, :-1], t[:-1, -1:] - t[:-1, :-1], t[-1:, :-1] - t[:-1, :-1],
                          t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + t[:-1, :-1])
    if min(slope.shape) < 2:
        return np.zeros(slope.shape), 0.0
    parts = list(zip(quarters(s), quarters(c)))
    gain = sum(_gain(*part) for part in parts)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    a, b, d, e = (part[0][i, j] / (part[1][i, j] + 1.0) for part in parts)
    step = np.empty(slope.shape)
    step[:i + 1, :j + 1], step[:i + 1, j + 1:], step[i + 1:, :j + 1], step[i + 1:, j + 1:] = \
        a, b, d, e
    return step, float(gain[i, j] - _gain(s[-1, -1], c[-1, -1]))


def fit_additive(features: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 8,
                 rate: float = 0.15) -> AdditiveModel:
    """Learn the tables from rows of features and their 0 or 1 labels.

    Without rows every score is 0.5; with one label only, scores are near that label.
    """
    width = features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel([_edges(c, BINS) for c in features.T],
                          [_edges(c, PAIR_BINS) for c in features.T],
                          base=float(np.log(share / (1 - share))))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if not len(labels) or labels.min() == labels.max():
        return model
    bins = [np.searchsorted(e, c) for e, c in zip(model.edges, features.T)]
    coarse = [np.searchsorted(e, c) for e, c in zip(model.pair_edges, features.T)]
    total = np.full(len(labels), model.base)

    def gradients() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for j in range(width):
            slope, curve = (np.bincount(bins[j], g, len(model.tables[j])) for g in gradients())
            step = rate * _tree_step(slope, curve)
            model.tables[j] += step
            total += step[bins[j]]

    def cells(a: int, b: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.pair_edges[a]) + 1, len(model.pair_edges[b]) + 1)
        return coarse[a] * shape[1] + coarse[b], shape

    def pair_step(a: int, b: int) -> tuple[np.ndarray, float]:
        cell, shape = cells(a, b)
        return _pair_step(*(np.bincount(cell, g, shape[0] * shape[1]).reshape(shape)
                            for g in gradients()))

    strongest = sorted(combinations(range(width), 2), key=lambda ab: -pair_step(*ab)[1])[:pairs]
    model.pair_tables = {ab: np.zeros(cells(*ab)[1]) for ab in strongest}
    for _ in range(rounds // 3):
        for ab in strongest:
            step = rate * pair_step(*ab)[0]
            model.pair_tables[ab] += step
            total += step.ravel()[cells(*ab)[0]]
    return model
