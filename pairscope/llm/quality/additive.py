"""A generalised additive model with pairwise interactions, for binary classification.

The log-odds are a sum of lookup tables, each indexed by the bins of one feature or a feature pair.
Tables are learned by cyclic boosting: each in turn is updated with a shallow tree fitted on its own
bins and scaled by the learning rate (Lou et al., 2013, "Accurate Intelligible Models with Pairwise
Interactions").
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

_SINGLE_BINS, _PAIR_BINS = 256, 32
# L2 regularisation added to each leaf's Hessian, so that leaves with few examples take small steps.
_RIDGE = 1.0


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis for each of its features, binned at ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, rows[:, f])
            for f, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _sigmoid(log_odds)


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    n_rounds: int = 40,
    rate: float = 0.05,
    n_pairs: int = 8,
) -> AdditiveModel:
    """Fit a main effect per feature, then the pairwise interactions that best explain the residuals.

    With no training examples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(labels) == 0:
        return AdditiveModel(intercept, ())
    booster = _Booster(labels, intercept)
    non_constant = np.flatnonzero(np.ptp(rows, axis=0)).tolist()

    main_effects = [
        _empty_term({f: _bin_edges(rows[:, f], _SINGLE_BINS)}) for f in non_constant
    ]
    booster.boost(main_effects, rows, n_rounds, rate, depth=2)

    coarse_edges = {f: _bin_edges(rows[:, f], _PAIR_BINS) for f in non_constant}
    bins = {f: np.searchsorted(coarse_edges[f], rows[:, f]) for f in non_constant}

    def compute_gain(term: Term) -> float:
        cells = np.ravel_multi_index([bins[f] for f in term.features], term.table.shape)
        return _find_best_splits(booster.histogram(term, cells))[0]

    candidates = (
        _empty_term({a: coarse_edges[a], b: coarse_edges[b]})
        for a, b in combinations(non_constant, 2)
    )
    interactions = sorted(candidates, key=compute_gain, reverse=True)[:n_pairs]
    booster.boost(interactions, rows, n_rounds, rate, depth=1)
    return AdditiveModel(intercept, (*main_effects, *interactions))


class _Booster:
    """Tracks the log-odds of the training examples and updates them with Newton steps."""

    def __init__(self, labels: np.ndarray, intercept: float) -> None:
        self._labels = labels
        self._log_odds = np.full(len(labels), intercept)

    def histogram(self, term: Term, cells: np.ndarray) -> np.ndarray:
        """Return the residual sums and Hessian sums per table cell, stacked on the first axis."""
        probabilities = _sigmoid(self._log_odds)
        gradient_stats = self._labels - probabilities, probabilities * (
            1 - probabilities
        )
        sums = [
            np.bincount(cells, weights, term.table.size) for weights in gradient_stats
        ]
        return np.reshape(sums, (2, *term.table.shape))

    def boost(
        self,
        terms: list[Term],
        rows: np.ndarray,
        n_rounds: int,
        rate: float,
        depth: int,
    ) -> None:
        term_cells = [(term, term.cells(rows)) for term in terms]
        for term, cells in term_cells * n_rounds:
            step = rate * _grow_tree(self.histogram(term, cells), depth)
            term.table[...] += step
            self._log_odds += step.take(cells)


def _grow_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree and return each cell's leaf value. Each level splits a region once per axis."""
    residual, hessian = histogram.reshape(2, -1).sum(axis=1)
    values = np.full(histogram.shape[1:], residual / (hessian + _RIDGE))
    if depth > 0 and min(values.shape) > 1:
        _, splits = _find_best_splits(histogram)
        for region in product(
            *((slice(split + 1), slice(split + 1, None)) for split in splits)
        ):
            values[region] = _grow_tree(histogram[(slice(None), *region)], depth - 1)
    return values


def _find_best_splits(histogram: np.ndarray) -> tuple[float, tuple[int, ...]]:
    """Return the maximum gain from one split per axis, and the last bin before each split."""
    regions = [histogram]
    for axis in range(1, histogram.ndim):
        sums = (np.split(region.cumsum(axis), [-1], axis) for region in regions)
        regions = [side for left, total in sums for side in (left, total - left)]
    gains = sum(residual**2 / (hessian + _RIDGE) for residual, hessian in regions)
    return float(gains.max()), np.unravel_index(gains.argmax(), gains.shape)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, at midpoints between adjacent observed values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, n_bins) / n_bins)
    upper_idx = np.unique(
        np.searchsorted(distinct, quantiles, "right").clip(1, len(distinct) - 1)
    )
    return (distinct[upper_idx - 1] + distinct[upper_idx]) / 2


def _empty_term(edges: dict[int, np.ndarray]) -> Term:
    table = np.zeros([len(feature_edges) + 1 for feature_edges in edges.values()])
    return Term(tuple(edges), tuple(edges.values()), table)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
