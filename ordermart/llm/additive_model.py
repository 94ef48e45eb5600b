"""A generalised additive model with pairwise interactions, boosted one feature at a time.

Each feature is cut into bins, and the model is a table of one number per bin, plus
tables over the bins of a few pairs of features.  Training goes round the features
in a cycle; each turn fits a tree of a few leaves on one feature to what is left of
the error and adds a small part of it to that feature's table.  The pairs that
explain most of the rest are trained the same way afterwards.  A score is a sum of
table entries, so it is fast and shows what each feature adds.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS, PAIR_BINS = 64, 8
RATE = 0.1
_CALM = 5.0  # weight that draws small leaves to zero


@dataclass
class AdditiveModel:
    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        for column, edges, table in zip(rows.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "right")]
        coarse = [np.searchsorted(edges, column, "right") for column, edges in zip(rows.T, self.pair_edges)]
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[a], coarse[b]]
        return 1 / (1 + np.exp(-total))


def _leaves(slope: np.ndarray, weight: np.ndarray, count: int) -> np.ndarray:
    """A tree of up to `count` leaves over neighbouring bins: the value of each bin."""
    g, h = np.append(0, np.cumsum(slope)), np.append(0, np.cumsum(weight))
    worth = lambda a, b: (g[b] - g[a]) ** 2 / (h[b] - h[a] + _CALM)
    cuts = [0, len(slope)]
    for _ in range(count - 1):
        best = (1e-6, None)
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gain = worth(a, at) + worth(at, b) - worth(a, b)
                best = max(best, (gain.max(), int(at[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    values = [(g[b] - g[a]) / (h[b] - h[a] + _CALM) for a, b in zip(cuts, cuts[1:])]
    return np.repeat(values, np.diff(cuts))


def _split_pair(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts one feature once and each half by the other: gain and values."""
    best = (0.0, np.zeros_like(slope))
    for turned in (False, True):
        g, h = (slope.T, weight.T) if turned else (slope, weight)
        for cut in range(1, len(g)):
            values, gain = np.empty_like(g), 0.0
            for part in (slice(0, cut), slice(cut, None)):
                leaf = _leaves(g[part].sum(0), h[part].sum(0), 2)
                values[part] = leaf
                gain += float((leaf * g[part].sum(0)).sum())
            if gain > best[0]:
                best = (gain, values.T if turned else values)
    return best


def fit(rows: np.ndarray, labels: np.ndarray, rounds: int = 120, pair_count: int = 6, leaves: int = 3) -> AdditiveModel:
    """Trains on features and 0/1 labels; with one kind of label only, every score is its share."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(rate / (1 - rate)))
    cut = lambda column, bins: np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(0)
    edges, pair_edges = ([cut(c, bins) for c in rows.T] for bins in (BINS, PAIR_BINS))
    places = [np.searchsorted(e, c, "right") for e, c in zip(edges, rows.T)]
    coarse = [np.searchsorted(e, c, "right") for e, c in zip(pair_edges, rows.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    model = AdditiveModel(start, edges, tables, pair_edges, [], [])
    if not 0 < labels.sum() < len(labels):
        return model
    total = np.full(len(labels), start)

    def error():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(rounds):
        for place, table in zip(places, tables):
            slope, weight = (np.bincount(place, x, len(table)) for x in error())
            step = RATE * _leaves(slope, weight, leaves)
            table += step
            total += step[place]

    def grid(a, b):
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        return cell, [np.bincount(cell, x, shape[0] * shape[1]).reshape(shape) for x in error()]

    gains = {pair: _split_pair(*grid(*pair)[1])[0] for pair in combinations(range(len(edges)), 2)}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:pair_count]
    model.pair_tables = [np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)) for a, b in model.pairs]
    for _ in range(rounds // 4):
        for pair, table in zip(model.pairs, model.pair_tables):
            cell, sums = grid(*pair)
            step = RATE * _split_pair(*sums)[1]
            table += step
            total += step.ravel()[cell]
    return model
