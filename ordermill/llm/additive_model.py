"""A generalised additive model with pairwise interactions (Lou et al., 2013), fitted by cyclic boosting.

Features are binned. The log odds are an intercept plus one entry from each lookup table: one table per feature (the
main effects), and one for each of the few feature pairs that best explain the residuals. Boosting visits the tables
in round-robin order, adding a shallow tree scaled by the learning rate at each step.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class Term:
    """A lookup table over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: list[np.ndarray]
    ) -> Term:
        edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features,
            edges,
            np.zeros([len(feature_edges) + 1 for feature_edges in edges]),
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        contributions = (term.table.ravel()[term.cells(samples)] for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(samples), self.intercept)))


@dataclass(frozen=True)
class BoostingConfig:
    """Boosting hyperparameters. ``prior`` is the prior probability of label 1."""

    cycles: int = 40
    learning_rate: float = 0.1
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 12
    ridge: float = 1.0
    prior: float = 0.8

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> AdditiveModel:
        """Fit a model to 0/1 labels. Return an intercept-only model unless both classes are present."""
        base_rate = (labels.sum() + self.prior) / (len(labels) + 1)
        intercept = float(np.log(base_rate / (1 - base_rate)))
        if len(np.unique(labels)) < 2:
            return AdditiveModel(intercept, ())
        margins = np.full(len(labels), intercept)
        fine_edges = [_compute_bin_edges(values, self.bins) for values in samples.T]
        main_effects = [
            Term.blank((feature,), fine_edges) for feature in range(samples.shape[1])
        ]
        self._boost(main_effects, samples, labels, margins)
        interactions = self._strongest_pairs(samples, labels, margins)
        self._boost(interactions, samples, labels, margins)
        return AdditiveModel(intercept, (*main_effects, *interactions))

    def _boost(
        self,
        terms: list[Term],
        samples: np.ndarray,
        labels: np.ndarray,
        margins: np.ndarray,
    ) -> None:
        """Run cyclic boosting, updating the lookup tables and ``margins`` in place."""
        cells_by_term = [term.cells(samples) for term in terms]
        for _ in range(self.cycles):
            for term, cells in zip(terms, cells_by_term):
                histogram = _build_gradient_histogram(
                    cells, term.table.shape, _compute_loss_derivatives(labels, margins)
                )
                tree = (
                    self._three_leaves(histogram)
                    if term.table.ndim == 1
                    else self._quadrants(histogram)[1]
                )
                term.table[...] += self.learning_rate * tree
                margins += self.learning_rate * tree.ravel()[cells]

    def _strongest_pairs(
        self, samples: np.ndarray, labels: np.ndarray, margins: np.ndarray
    ) -> list[Term]:
        """Return zero-filled terms for the feature pairs with the highest quadrant split gain on the residuals."""
        coarse_edges = [
            _compute_bin_edges(values, self.pair_bins) for values in samples.T
        ]
        bins = [
            np.searchsorted(edges, values)
            for edges, values in zip(coarse_edges, samples.T)
        ]
        derivatives = _compute_loss_derivatives(labels, margins)

        def compute_gain(term: Term) -> float:
            cells = np.ravel_multi_index(
                [bins[feature] for feature in term.features], term.table.shape
            )
            return self._quadrants(
                _build_gradient_histogram(cells, term.table.shape, derivatives)
            )[0]

        terms = [
            Term.blank(pair, coarse_edges)
            for pair in combinations(range(samples.shape[1]), 2)
        ]
        return sorted(terms, key=compute_gain, reverse=True)[: self.pairs]

    def _gain(self, derivative_sums: np.ndarray) -> np.ndarray:
        return derivative_sums[0] ** 2 / (derivative_sums[1] + self.ridge)

    def _leaf(self, histogram: np.ndarray) -> float:
        return histogram[0].sum() / (histogram[1].sum() + self.ridge)

    def _best_cut(
        self, histogram: np.ndarray, start: int, end: int
    ) -> tuple[float, int]:
        """Return the gain and index of the best split in a bin range. If empty bins cause ties, pick the middle one."""
        left = np.cumsum(np.pad(histogram[:, start:end], ((0, 0), (1, 0))), axis=1)
        gains = (
            self._gain(left) + self._gain(left[:, -1:] - left) - self._gain(left[:, -1])
        )
        best_splits = np.flatnonzero(gains == gains.max())
        return gains.max(), start + best_splits[len(best_splits) // 2]

    def _three_leaves(self, histogram: np.ndarray) -> np.ndarray:
        num_bins = histogram.shape[1]
        _, first_split = self._best_cut(histogram, 0, num_bins)
        _, second_split = max(
            self._best_cut(histogram, 0, first_split),
            self._best_cut(histogram, first_split, num_bins),
        )
        leaves = np.split(histogram, sorted((first_split, second_split)), axis=1)
        return np.concatenate(
            [np.full(leaf.shape[1], self._leaf(leaf)) for leaf in leaves]
        )

    def _quadrants(self, histogram: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the gain and leaf values of the best tree with one split on each of two features."""
        top_left = histogram.cumsum(axis=1).cumsum(axis=2)
        top = top_left[:, :, -1:]
        left = top_left[:, -1:, :]
        total = top_left[:, -1:, -1:]
        gains = sum(
            map(
                self._gain,
                (
                    top_left,
                    top - top_left,
                    left - top_left,
                    total - top - left + top_left,
                ),
            )
        )
        row_split, col_split = np.add(np.unravel_index(gains.argmax(), gains.shape), 1)
        tree = np.zeros(gains.shape)
        for row_slice in (slice(row_split), slice(row_split, None)):
            for col_slice in (slice(col_split), slice(col_split, None)):
                tree[row_slice, col_slice] = self._leaf(
                    histogram[:, row_slice, col_slice]
                )
        return gains.max(), tree


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _compute_loss_derivatives(
    labels: np.ndarray, margins: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient (residual) and Hessian of the logistic loss for each sample."""
    probabilities = _sigmoid(margins)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_gradient_histogram(
    cells: np.ndarray,
    shape: tuple[int, ...],
    derivatives: tuple[np.ndarray, np.ndarray],
) -> np.ndarray:
    return np.array(
        [
            np.bincount(cells, values, np.prod(shape)).reshape(shape)
            for values in derivatives
        ]
    )


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Combine quantile edges, which resolve dense ranges, with as many equal-width edges, which split the gaps."""
    fractions = np.linspace(0, 1, num_bins // 2, endpoint=False)
    return np.union1d(
        np.quantile(values, fractions), values.min() + fractions * np.ptp(values)
    )
