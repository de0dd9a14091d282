"""An additive model with pairwise interactions, grown by cyclic boosting of shallow trees.

Each feature, and each chosen pair of features, gets a lookup table over its bins. A
boosting round visits the tables in turn and adds a small step of a shallow tree that is
fitted to the current gradient, so that no feature hides another. A prediction is a sum of
table entries and can be read off table by table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

L2 = 1.0


@dataclass
class AdditiveModel:
    """Bin edges, tables of single features and tables of pairs (over coarser bins)."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, k], "right")]
        for a, b, table in self.pairs:
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"), np.searchsorted(self.coarse[b], x[:, b], "right")]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _edges(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + L2)


def _split(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """The best cut of a row of bins: its gain and the first bin on the right (0: no cut)."""
    if len(g) < 2:
        return 0.0, 0
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h) - _gain(g.sum(), h.sum())
    k = int(gains.argmax())
    return (float(gains[k]), k + 1) if gains[k] > 1e-9 else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """Steps of a shallow tree over a row of bins."""
    cut = _split(g, h)[1] if depth else 0
    if not cut:
        return np.full(len(g), g.sum() / (h.sum() + L2))
    return np.concatenate((_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """A tree that cuts the first feature, then the second on either side: gain and steps."""
    best = (-1.0, np.zeros_like(g))
    for cut in range(1, len(g)):
        total, steps = 0.0, np.empty_like(g)
        for rows in (slice(None, cut), slice(cut, None)):
            gr, hr = g[rows].sum(0), h[rows].sum(0)
            gain, _ = _split(gr, hr)
            total += gain + _gain(gr.sum(), hr.sum())
            steps[rows] = _tree(gr, hr, 1)
        if total > best[0]:
            best = (float(total), steps)
    return best


def fit(x: np.ndarray, y: np.ndarray, bins: int = 32, coarse_bins: int = 8, rounds: int = 150, pair_rounds: int = 40, n_pairs: int = 6, rate: float = 0.1) -> AdditiveModel:
    """Fit the model to features ``x`` and labels ``y`` (0 or 1).

    Single features are learned first; then the pairs that explain most of what is left get
    tables of their own. Without rows, every score is 0.5.
    """
    n, width = x.shape
    if not n:
        return AdditiveModel(0.0, [np.zeros(0)] * width, [np.zeros(1)] * width, [np.zeros(0)] * width)
    share = (y.sum() + 0.5) / (n + 1)
    edges, coarse = ([_edges(x[:, k], b) for k in range(width)] for b in (bins, coarse_bins))
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse)
    binned = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(edges)]
    rough = [np.searchsorted(e, x[:, k], "right") for k, e in enumerate(coarse)]
    total = np.full(n, model.intercept)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for k, table in enumerate(model.tables):
            step = rate * _tree(*slopes(binned[k], len(table)), depth=2)
            table += step
            total += step[binned[k]]

    shapes = {(a, b): (len(coarse[a]) + 1, len(coarse[b]) + 1) for a, b in combinations(range(width), 2)}
    cells = {(a, b): rough[a] * shape[1] + rough[b] for (a, b), shape in shapes.items()}

    def pair_tree(pair):
        shape = shapes[pair]
        return _pair_tree(*(s.reshape(shape) for s in slopes(cells[pair], shape[0] * shape[1])))

    chosen = sorted(shapes, key=lambda pair: -pair_tree(pair)[0])[:n_pairs]
    model.pairs = [(a, b, np.zeros(shapes[a, b])) for a, b in chosen]
    for _ in range(pair_rounds):
        for a, b, table in model.pairs:
            step = rate * pair_tree((a, b))[1]
            table += step
            total += step.ravel()[cells[a, b]]
    return model
