"""A generalised additive model with pairwise interactions, fitted by cyclic boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Each tree uses one feature or feature pair, so a term's trees sum to a single lookup table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    n_bins: int = 64
    n_pairs: int = 8
    feature_cycles: int = 60
    pair_cycles: int = 30
    learning_rate: float = 0.05
    leaf_penalty: float = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """Models log-odds as an intercept plus one lookup table entry per feature and selected pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> AdditiveModel:
    """Fit to binary (0/1) labels: main effects first, then the highest-gain feature pairs.

    If either class is missing, the model predicts the smoothed positive rate (0.5 for empty input).
    """
    n_positive = int(labels.sum())
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    if n_positive in (0, len(labels)):
        return AdditiveModel([], intercept, {})
    model = AdditiveModel(
        [_edges(values, params.n_bins) for values in features.T], intercept, {}
    )
    booster = _Booster(model, features, labels, params)
    feature_indices = range(features.shape[1])
    booster.cycle([(feature,) for feature in feature_indices], params.feature_cycles)
    pairs = sorted(
        combinations(feature_indices, 2), key=lambda pair: -booster.best_tree(pair)[0]
    )
    booster.cycle(pairs[: params.n_pairs], params.pair_cycles)
    return model


class _Booster:
    """Updates a model's lookup tables with Newton steps on the logistic loss."""

    def __init__(
        self,
        model: AdditiveModel,
        features: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams,
    ):
        self._model = model
        self._labels = labels
        self._boosting = params
        self._bins = model.bins(features)
        self._log_odds = np.full(len(labels), model.intercept)

    def cycle(self, terms: list[tuple[int, ...]], n_cycles: int) -> None:
        for term in terms * n_cycles:
            step = self._boosting.learning_rate * self.best_tree(term)[1]
            self._model.tables[term] = self._model.tables.get(term, 0) + step
            self._log_odds += step[tuple(self._bins[feature] for feature in term)]

    def best_tree(self, term: tuple[int, ...]) -> tuple[float, np.ndarray]:
        """Return the gain and per-bin values of the best depth-two tree for a feature or pair."""
        shape = tuple(len(self._model.edges[feature]) + 1 for feature in term)
        flat_bins = np.ravel_multi_index(
            [self._bins[feature] for feature in term], shape
        )
        predicted = _sigmoid(self._log_odds)
        derivatives = (self._labels - predicted, predicted * (1 - predicted))
        histograms = np.stack(
            [np.bincount(flat_bins, values, np.prod(shape)) for values in derivatives]
        )
        histograms, penalty = histograms.reshape(2, *shape), self._boosting.leaf_penalty
        if len(term) == 1:
            # Pair the feature with itself so that both tree levels split on the same axis.
            gain, values = _fit_two_level_tree(
                np.stack([np.diag(hist) for hist in histograms]), penalty
            )
            return gain, np.diag(values)
        gain, values = _fit_two_level_tree(histograms, penalty)
        transposed_gain, transposed_values = _fit_two_level_tree(
            histograms.transpose(0, 2, 1), penalty
        )
        return (
            (gain, values)
            if gain >= transposed_gain
            else (transposed_gain, transposed_values.T)
        )


def _fit_two_level_tree(
    histograms: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a tree to 2D (residual, Hessian) histograms: split by row, then each child by column."""
    prefix_sums = histograms.cumsum(axis=1).cumsum(axis=2)
    left_sums = np.stack([prefix_sums, prefix_sums[:, -1:] - prefix_sums], axis=1)
    residual, hessian = np.stack([left_sums, left_sums[..., -1:] - left_sums], axis=-1)
    # Axes: (row split side, row split position, column split position, column split side).
    leaf_values = residual / (hessian + penalty)
    gains = (leaf_values * residual).sum(axis=-1)
    row_gains = gains.max(axis=2).sum(axis=0)
    row_split = row_gains.argmax()
    values = np.empty(histograms.shape[1:])
    for side, rows in enumerate((values[: row_split + 1], values[row_split + 1 :])):
        col_split = gains[side, row_split].argmax()
        rows[:, : col_split + 1], rows[:, col_split + 1 :] = leaf_values[
            side, row_split, col_split
        ]
    return row_gains[row_split], values


def _edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges: half at quantiles, half evenly spaced to cover gaps between clusters."""
    steps = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    low, high = np.quantile(values, [0.001, 0.999])
    return np.unique(
        np.concatenate([np.quantile(values, steps), low + steps * (high - low)])
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
