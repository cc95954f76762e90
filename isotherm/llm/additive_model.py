"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of terms, each a lookup table over the bins of one or two features. The
tables are learned by cyclic boosting of shallow trees, one term at a time. See Lou et al.,
"Accurate Intelligible Models with Pairwise Interactions" (2013).
"""

import itertools
from dataclasses import dataclass, field

import numpy as np

_BINS = 256
_BINS_PER_PAIR_CELL = 8
_L2_PENALTY = 1.0

Term = tuple[int, ...]


def _cell_indices(bins: np.ndarray, term: Term) -> tuple[np.ndarray, tuple[int, ...]]:
    """Return each row's index into a term's flattened lookup table, and the table's shape."""
    bins_per_cell = 1 if len(term) == 1 else _BINS_PER_PAIR_CELL
    shape = (_BINS // bins_per_cell,) * len(term)
    return (
        np.ravel_multi_index(
            [bins[feature] // bins_per_cell for feature in term], shape
        ),
        shape,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and negated second derivatives of the log-likelihood."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(cells: np.ndarray, shape: tuple[int, ...], derivatives) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + _L2_PENALTY)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1, keepdims=True)
    num_bins = histogram.shape[1]
    if depth == 0 or num_bins == 1:
        return _leaf_value(total).repeat(num_bins)
    left = histogram.cumsum(axis=1)[:, :-1]
    children = np.hsplit(histogram, [1 + np.argmax(_gain(left) + _gain(total - left))])
    return np.concatenate([_fit_interval_tree(child, depth - 1) for child in children])


def _fit_quadrant_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit the best tree that splits each of two features once; return its cell values and gain."""
    prefix_sums = histogram.cumsum(axis=1).cumsum(axis=2)
    rows = prefix_sums[:, :, -1:]
    columns = prefix_sums[:, -1:, :]
    total = prefix_sums[:, -1:, -1:]
    quadrants = [
        prefix_sums,
        rows - prefix_sums,
        columns - prefix_sums,
        total - rows - columns + prefix_sums,
    ]
    gains = sum(map(_gain, quadrants))
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    leaves = np.array(
        [_leaf_value(quadrant[:, split_row, split_col]) for quadrant in quadrants]
    )
    row_indices, col_indices = np.indices(gains.shape)
    return (
        leaves[2 * (row_indices > split_row) + (col_indices > split_col)],
        gains.max(),
    )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Combine quantile bin edges for dense ranges with equal-width edges for sparse ranges."""
    quantiles = np.linspace(0, 1, _BINS // 2 + 1)[1:-1]
    uniform_edges = values.min() + quantiles * np.ptp(values)
    return np.unique(np.concatenate([np.quantile(values, quantiles), uniform_edges]))


@dataclass
class AdditiveModel:
    """A model with bin `edges` per feature and lookup `tables` keyed by each term's features."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: dict[Term, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        pairs: int = 8,
        cycles: int = 60,
        learning_rate: float = 0.05,
    ) -> "AdditiveModel":
        """Boost the main effects, then the top `pairs` interactions by gain on the residuals."""
        model = cls(
            float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        )
        if len(labels) == 0:
            return model
        model.edges = [_compute_bin_edges(values) for values in features.T]
        bins = model._bins(features)
        log_odds = np.full(len(labels), model.intercept)

        def boost(terms: list[Term], fit_tree) -> None:
            term_cells = {term: _cell_indices(bins, term) for term in terms}
            for term in terms * cycles:
                step = learning_rate * fit_tree(
                    _histogram(
                        *term_cells[term], _gradients_and_hessians(labels, log_odds)
                    )
                )
                model.tables[term] = model.tables.get(term, 0) + step
                np.add(log_odds, step.ravel()[term_cells[term][0]], out=log_odds)

        boost([(feature,) for feature in range(len(bins))], _fit_interval_tree)
        derivatives = _gradients_and_hessians(labels, log_odds)
        ranked_pairs = sorted(
            itertools.combinations(range(len(bins)), 2),
            key=lambda pair: -_fit_quadrant_tree(
                _histogram(*_cell_indices(bins, pair), derivatives)
            )[1],
        )
        boost(ranked_pairs[:pairs], lambda histogram: _fit_quadrant_tree(histogram)[0])
        return model

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [np.searchsorted(*pair) for pair in zip(self.edges, features.T)]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of features."""
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[_cell_indices(bins, term)[0]]
        return _sigmoid(log_odds)
