"""Cumulative-link ordinal regression over sparse binary features.

A row's score is the sum of the weights of its features. All grades share that score and differ only in their
thresholds: ``P(grade > k) = sigmoid(score - thresholds[k])``, with thresholds in ascending order. See McCullagh,
"Regression Models for Ordinal Data" (1980).
"""

from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import isin_hashes, reduce_segments, offsets_to_segment_ids
from tillwise.llm.optimizer import Adam, sigmoid

STEPS = 400
LEARNING_RATE = 0.2
MIN_GAP = 0.01


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted ``features``, their non-zero ``weights``, and the ``thresholds`` between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        offsets: np.ndarray,
        grades: np.ndarray,
        penalty: float,
    ) -> "OrdinalModel":
        """Fit zero-based ``grades`` by maximum likelihood, with L1 regularization of strength ``penalty``.

        The features of row ``i`` start at ``offsets[i]``. Weights are constrained to be non-negative, so a feature
        can only raise a grade, and the L1 penalty leaves most of them at exactly zero.
        """
        vocabulary, columns = np.unique(features, return_inverse=True)
        rows = offsets_to_segment_ids(offsets)
        num_thresholds = grades.max(initial=0)
        # gaps holds the first threshold, then the increments; clipping those at MIN_GAP keeps thresholds ordered.
        weights = np.zeros(len(vocabulary))
        gaps = np.ones(num_thresholds)
        weight_optimizer = Adam(weights.shape)
        gap_optimizer = Adam(gaps.shape)
        for step in range(STEPS if num_thresholds else 0):
            scores = reduce_segments(np.add, weights[columns], offsets)
            edges = np.concatenate(([-np.inf], np.cumsum(gaps), [np.inf]))
            # Loss gradients for the lower and upper thresholds of each row's grade, in a form that cannot overflow.
            gap_term = (1 / np.expm1(np.diff(edges)))[grades]
            grad_lo = sigmoid(edges[grades] - scores) + gap_term
            grad_hi = -sigmoid(scores - edges[grades + 1]) - gap_term
            threshold_grad = (
                np.bincount(grades, grad_lo)[1:] + np.bincount(grades, grad_hi)[:-1]
            )
            weight_grad = penalty - np.bincount(
                columns, (grad_lo + grad_hi)[rows], len(vocabulary)
            )
            learning_rate = LEARNING_RATE * min(1, 2 - 2 * step / STEPS)
            weights = np.maximum(
                weights - learning_rate * weight_optimizer.direction(weight_grad), 0
            )
            gaps -= learning_rate * gap_optimizer.direction(
                np.cumsum(threshold_grad[::-1])[::-1]
            )
            gaps[1:] = np.maximum(gaps[1:], MIN_GAP)
        return cls(vocabulary[weights > 0], weights[weights > 0], np.cumsum(gaps))

    def weights_of(self, features: np.ndarray) -> np.ndarray:
        """Look up the weight of each feature, returning 0 for features that are not in the model."""
        weights = np.zeros(len(features))
        known_idx = np.flatnonzero(isin_hashes(features, self.features))
        weights[known_idx] = self.weights[
            np.searchsorted(self.features, features[known_idx])
        ]
        return weights

    def exceedance(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return ``P(grade > k)`` for each row and threshold ``k``."""
        return sigmoid(
            reduce_segments(np.add, self.weights_of(features), offsets)[:, None]
            - self.thresholds
        )
