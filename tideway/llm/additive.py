"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Each tree uses a single feature or feature pair, so a term's trees sum to a lookup table.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tideway.llm.labelled import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning and boosting."""

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 100
    pair_cycles: int = 40
    learning_rate: float = 0.05
    l2: float = 2.0


@dataclass(frozen=True)
class Term:
    """A log-odds lookup table over the bins of one or two features. ``edges`` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, features: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bin_indices = [
            np.searchsorted(edges, features[:, column])
            for column, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)

    def histogram(self, cells: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` for each cell of the table."""
        return np.bincount(cells, values, self.table.size).reshape(self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are the intercept plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(features)]
        return sigmoid(log_odds)


def fit_additive(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a main effect for each feature, then the pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model based on the smoothed class prior.
    """
    intercept = float(np.log((weights @ labels + 1) / (weights @ (1 - labels) + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def compute_gradient_stats() -> tuple[np.ndarray, np.ndarray]:
        probability = sigmoid(log_odds)
        return weights * (labels - probability), weights * probability * (
            1 - probability
        )

    def boost(terms: list[Term], cycles: int) -> None:
        terms_with_cells = [(term, term.cells(features)) for term in terms]
        for term, cells in terms_with_cells * cycles:
            residual, hessian = (
                term.histogram(cells, values) for values in compute_gradient_stats()
            )
            fit_tree = (
                _fit_interval_tree if term.table.ndim == 1 else _fit_quadrant_tree
            )
            step = config.learning_rate * fit_tree(residual, hessian, config.l2)
            term.table[...] += step
            log_odds[...] += step.ravel()[cells]

    main_effects = _init_terms(features, 1, config.bins)
    boost(main_effects, config.cycles)
    gradient_stats = compute_gradient_stats()

    def compute_gain(term: Term) -> float:
        cells = term.cells(features)
        residual, hessian = (term.histogram(cells, values) for values in gradient_stats)
        return (residual * _fit_quadrant_tree(residual, hessian, config.l2)).sum()

    interactions = sorted(
        _init_terms(features, 2, config.pair_bins), key=compute_gain, reverse=True
    )[: config.pairs]
    boost(interactions, config.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(features: np.ndarray, order: int, num_bins: int) -> list[Term]:
    """Create a zero-initialised term over quantile bins for every combination of ``order`` features."""
    bin_edges = [
        np.unique(np.quantile(column, np.arange(1, num_bins) / num_bins))
        for column in features.T
    ]
    return [
        Term(
            indices,
            tuple(bin_edges[i] for i in indices),
            np.zeros([len(bin_edges[i]) + 1 for i in indices]),
        )
        for indices in combinations(range(len(bin_edges)), order)
    ]


def _fit_interval_tree(
    residual: np.ndarray, curvature: np.ndarray, l2: float, depth: int = 2
) -> np.ndarray:
    """Fit a greedy tree over the bins of one feature and return the Newton step for each bin."""
    cum_residual = np.cumsum(residual)
    cum_hessian = np.cumsum(curvature)
    if depth == 0 or len(residual) == 1:
        return np.full(len(residual), cum_residual[-1] / (cum_hessian[-1] + l2))
    gains = cum_residual**2 / (cum_hessian + l2) + (
        cum_residual[-1] - cum_residual
    ) ** 2 / (cum_hessian[-1] - cum_hessian + l2)
    split_index = gains[:-1].argmax() + 1
    children = (slice(None, split_index), slice(split_index, None))
    return np.concatenate(
        [
            _fit_interval_tree(residual[child], curvature[child], l2, depth - 1)
            for child in children
        ]
    )


def _fit_quadrant_tree(
    residual: np.ndarray, curvature: np.ndarray, l2: float
) -> np.ndarray:
    """Fit the best tree with one split on each of two features and return the Newton step for each cell.

    The splits are chosen jointly because a pure interaction has no marginal effect on either feature.
    """
    residual_sums = _quadrant_sums(residual)
    hessian_sums = _quadrant_sums(curvature)
    leaf_values = residual_sums / (hessian_sums + l2)
    split_row, split_column = np.unravel_index(
        (residual_sums * leaf_values).sum(axis=0).argmax(), residual.shape
    )
    rows, columns = np.indices(residual.shape)
    return leaf_values[
        2 * (rows > split_row) + (columns > split_column), split_row, split_column
    ]


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for every candidate pair of splits."""
    upper_left = histogram.cumsum(axis=0).cumsum(axis=1)
    upper = upper_left[:, -1:]
    left = upper_left[-1:, :]
    total = upper_left[-1, -1]
    return np.stack(
        [
            upper_left,
            upper - upper_left,
            left - upper_left,
            total - upper - left + upper_left,
        ]
    )
