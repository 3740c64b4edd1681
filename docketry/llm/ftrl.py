"""FTRL-proximal logistic regression (McMahan et al., "Ad click prediction", 2013)."""

from dataclasses import dataclass

import numpy as np

from docketry.llm.algebra import sigmoid
from docketry.llm.batches import Ragged


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer. Its state has two rows: adjusted gradient sums and squared gradient sums.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``, so rare
    features still learn quickly after common ones have converged. A weight is exactly 0 until the
    magnitude of its gradient sum exceeds ``l1``.
    """

    alpha: float = 0.4
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 0.1
    batch_rows: int = 16

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the model weights from the optimizer state."""
        grad_sums, sq_sums = state
        excess = np.maximum(np.abs(grad_sums) - self.l1, 0)
        return (
            -np.sign(grad_sums)
            * excess
            / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)
        )

    def learn(
        self,
        state: np.ndarray,
        examples: Ragged,
        labels: np.ndarray,
        feature_values: np.ndarray,
    ) -> None:
        """Update ``state`` in place from examples given as indices into ``feature_values``."""
        row_indices = examples.owners
        for start in range(0, examples.n_rows, self.batch_rows):
            targets = labels[start : start + self.batch_rows]
            span = slice(
                examples.offsets[start], examples.offsets[start + len(targets)]
            )
            active_features, feature_indices = np.unique(
                examples.values[span], return_inverse=True
            )
            example_indices = row_indices[span] - start
            values = feature_values[examples.values[span]]

            weights = self.weights(state[:, active_features])
            margins = np.bincount(
                example_indices, weights[feature_indices] * values, len(targets)
            )
            errors = sigmoid(margins) - targets
            gradient = np.bincount(
                feature_indices, errors[example_indices] * values, len(active_features)
            )

            sq_sums = state[1, active_features]
            sigma = (np.sqrt(sq_sums + gradient**2) - np.sqrt(sq_sums)) / self.alpha
            state[:, active_features] += [gradient - sigma * weights, gradient**2]
