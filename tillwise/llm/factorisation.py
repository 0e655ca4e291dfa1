"""A factorisation machine for binary classification (Rendle, "Factorization Machines", 2010).

Each feature has a linear weight and a latent vector, and two features interact through the dot product of their
vectors. The sum of all pairwise interactions is half of (the square of the sum minus the sum of the squares), so
scoring a row is linear in its number of features.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillwise.llm.arrays import reduce_segments, offsets_to_segment_ids
from tillwise.llm.optimizer import Adam, sigmoid

BATCH_ROWS = 64
EPOCHS = 1
MIN_STEPS = 300
LEARNING_RATE = 0.05
SPARSE_LEARNING_RATE = 0.5
DECAY = 1e-3


@dataclass(frozen=True)
class FeatureRows:
    """A batch of ``dense`` features and CSR-format sparse features, where ``slots`` holds the feature indices."""

    dense: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters, one column per feature: the linear weight in row 0 and the latent vector in the other rows."""

    bias: np.ndarray
    dense: np.ndarray
    sparse: np.ndarray

    @classmethod
    def untrained(
        cls, num_dense: int, num_sparse: int, rank: int, rng: np.random.Generator
    ) -> "FactorisationMachine":
        """Initialize a model with small random latent vectors, since all-zero vectors would get no gradient."""
        scales = np.array([0] + [0.01] * rank, np.float32)[:, None]
        sparse = scales * rng.standard_normal((rank + 1, num_sparse), np.float32)
        return cls(
            np.zeros(1), scales * rng.standard_normal((rank + 1, num_dense)), sparse
        )

    def probabilities(self, features: FeatureRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return self._forward(features)[0]

    def train(
        self,
        get_features: Callable[[np.ndarray], FeatureRows],
        labels: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimize logistic loss with mini-batch SGD. ``get_features`` maps row indices to their ``FeatureRows``."""
        num_steps = max(MIN_STEPS, math.ceil(EPOCHS * len(labels) / BATCH_ROWS))
        batches = np.resize(rng.permutation(len(labels)), (num_steps, BATCH_ROWS))
        bias_optimizer = Adam(self.bias.shape)
        dense_optimizer = Adam(self.dense.shape)
        for step, batch in enumerate(batches):
            features = get_features(batch)
            lr_scale = min(1, 2 - 2 * step / num_steps)
            probabilities, sums, terms = self._forward(features)
            errors = probabilities - labels[batch]
            row_indices = offsets_to_segment_ids(features.offsets)
            # A weight's gradient is the feature value; a latent vector's is the value times the sum of the other terms.
            sums[0], terms[0] = 1, 0
            dense_grad = (sums * errors) @ features.dense
            dense_grad[1:] -= self.dense[1:] * (errors @ np.square(features.dense))
            sparse_grad = (sums[:, row_indices] - terms) * (
                errors[row_indices] * features.values
            )
            self.bias[:] -= (
                lr_scale * LEARNING_RATE * bias_optimizer.direction(errors.mean())
            )
            self.dense[:] -= (
                lr_scale
                * LEARNING_RATE
                * dense_optimizer.direction(
                    dense_grad / BATCH_ROWS + DECAY * self.dense
                )
            )
            for params, grad in zip(self.sparse, sparse_grad):
                np.subtract.at(
                    params,
                    features.slots,
                    np.float32(lr_scale * SPARSE_LEARNING_RATE / BATCH_ROWS * grad),
                )

    def _forward(
        self, features: FeatureRows
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, per-row sums of parameters times feature values, and the sums' sparse terms."""
        terms = self.sparse.take(features.slots, axis=1) * features.values
        dense_terms = self.dense[:, None] * features.dense
        sums = reduce_segments(np.add, terms, features.offsets) + dense_terms.sum(
            axis=2
        )
        squares = reduce_segments(
            np.add, np.square(terms[1:]), features.offsets
        ) + np.square(dense_terms[1:]).sum(axis=2)
        interactions = sum(np.square(sums[1:]) - squares) / 2
        return sigmoid(self.bias + sums[0] + interactions), sums, terms
