"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A row's log-odds are a sum of table lookups, with one table per feature and one per selected feature pair. The
tables are trained by cyclic boosting: each in turn receives a small update from a shallow tree fitted to its
bins. Each table can be interpreted as the effect of its features.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

N_BINS = 128
BINS_PER_PAIR_BIN = 8
N_PAIR_BINS = N_BINS // BINS_PER_PAIR_BIN
N_CYCLES = 40
N_PAIRS = 6
STEP_SIZE = 0.1
TREE_DEPTH = 2
LEAF_PENALTY = 5.0

Term = tuple[int, ...]


@dataclass(eq=False)
class AdditiveModel:
    """A binary classifier with per-feature bin ``edges`` and lookup ``tables`` keyed by one or two feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, with shape (n_features, n_rows)."""
        return np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(self.edges, features.T)
            ]
        )

    def log_odds(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's log-odds: the intercept plus the contribution of every term."""
        contributions = (
            table.take(_cell_indices(bins, term)) for term, table in self.tables.items()
        )
        return sum(contributions, np.full(bins.shape[1], self.intercept))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        return _sigmoid(self.log_odds(self.bins(features)))


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    n_cycles: int = N_CYCLES,
    n_pairs: int = N_PAIRS,
) -> AdditiveModel:
    """Fit the main effects, then the pairs that best explain the residuals. With no rows, the model predicts 0.5."""
    n_positive = int(labels.sum())
    odds = (n_positive + 1) / (len(labels) - n_positive + 1)
    model = AdditiveModel([_bin_edges(values) for values in features.T], np.log(odds))
    bins = model.bins(features)
    _boost(
        model,
        [(feature,) for feature in range(len(bins))],
        _fit_interval_tree,
        bins,
        labels,
        n_cycles,
    )

    grad_hess = _gradients_and_hessians(model.log_odds(bins), labels)
    gains = {
        pair: _quadrant_gains(
            _histogram(_cell_indices(bins, pair), grad_hess, pair)
        ).max()
        for pair in combinations(range(len(bins)), 2)
    }
    _boost(
        model,
        sorted(gains, key=gains.get, reverse=True)[:n_pairs],
        _fit_quadrant_tree,
        bins,
        labels,
        n_cycles,
    )
    return model


def _boost(
    model: AdditiveModel,
    terms: list[Term],
    fit_tree: Callable,
    bins: np.ndarray,
    labels: np.ndarray,
    n_cycles: int,
) -> None:
    log_odds = model.log_odds(bins)
    cells = {term: _cell_indices(bins, term) for term in terms}
    for term in terms * n_cycles:
        step = STEP_SIZE * fit_tree(
            _histogram(cells[term], _gradients_and_hessians(log_odds, labels), term)
        )
        model.tables[term] = model.tables.get(term, 0) + step
        log_odds += step.take(cells[term])


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Choose edges midway between distinct values: at the widest gaps, to separate clusters, then evenly by rank."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) < N_BINS:
        return midpoints
    widest_gaps = np.argsort(np.diff(distinct), kind="stable")[-BINS_PER_PAIR_BIN:]
    evenly_spaced = np.linspace(
        0, len(midpoints) - 1, N_BINS - 1 - len(widest_gaps)
    ).astype(int)
    return midpoints[np.union1d(widest_gaps, evenly_spaced)]


def _cell_indices(bins: np.ndarray, term: Term) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    return (
        bins[term[0]] // BINS_PER_PAIR_BIN * N_PAIR_BINS
        + bins[term[1]] // BINS_PER_PAIR_BIN
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -40, 40)))


def _gradients_and_hessians(
    log_odds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    predicted = _sigmoid(log_odds)
    return labels - predicted, predicted * (1 - predicted)


def _histogram(
    cells: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray], term: Term
) -> np.ndarray:
    """Return the per-cell gradient sums and Hessian sums, each shaped like the term's table."""
    shape = (N_BINS,) if len(term) == 1 else (N_PAIR_BINS, N_PAIR_BINS)
    return np.stack(
        [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in grad_hess
        ]
    )


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_PENALTY)


def _leaf_value(histogram: np.ndarray) -> np.ndarray:
    """Compute one damped Newton step, shared by all cells in the leaf."""
    return np.full(
        histogram.shape[1:], histogram[0].sum() / (histogram[1].sum() + LEAF_PENALTY)
    )


def _fit_interval_tree(histogram: np.ndarray, depth: int = TREE_DEPTH) -> np.ndarray:
    """Fit a greedy tree to one feature's histogram and return the leaf value for each bin."""
    if depth == 0 or histogram.shape[1] == 1:
        return _leaf_value(histogram)
    cumulative = histogram.cumsum(axis=1)
    split = (
        np.argmax(
            _gain(cumulative[:, :-1]) + _gain(cumulative[:, -1:] - cumulative[:, :-1])
        )
        + 1
    )
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.split(histogram, [split], axis=1)
        ]
    )


def _quadrant_gains(histogram: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting each of two features once, for every pair of split points."""
    cumulative = histogram.cumsum(axis=1).cumsum(axis=2)
    rows = cumulative[:, :, -1:]
    columns = cumulative[:, -1:]
    total = cumulative[:, -1:, -1:]
    quadrants = (
        cumulative,
        rows - cumulative,
        columns - cumulative,
        total - rows - columns + cumulative,
    )
    return sum(map(_gain, quadrants))[:-1, :-1]


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the leaf value for each cell."""
    gains = _quadrant_gains(histogram)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(histogram, [row + 1], axis=1)
    return np.block(
        [
            [_leaf_value(quadrant) for quadrant in np.split(half, [column + 1], axis=2)]
            for half in halves
        ]
    )
