"""Sparse logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse example: unique feature indices, feature values, and a binary label (0 or 1).
TrainingExample = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer with per-feature learning rate ``alpha / (beta + norm of past gradients)``.

    A weight stays at exactly zero until its accumulated gradient exceeds ``l1`` per pass made.
    """

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.3
    l2: float = 0.0
    passes: int = 12
    seed: int = 0

    def fit(
        self, examples: Sequence[TrainingExample], num_features: int
    ) -> tuple[np.ndarray, float]:
        """Fit the model and return its weights and bias. The bias is not regularized."""
        z = np.zeros(num_features)
        grad_norms = np.zeros(num_features)
        num_positives = sum(label for _, _, label in examples)
        bias = np.log((num_positives + 1) / (len(examples) - num_positives + 1))
        bias_norm = 0.0
        rng = np.random.default_rng(self.seed)
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.passes)]
        )
        for step, example_idx in enumerate(order):
            indices, values, label = examples[example_idx]
            active_z = z[indices]
            active_norms = grad_norms[indices]
            weights = self._weights(
                active_z, active_norms, max(step / len(examples), 1)
            )
            error = sigmoid(bias + weights @ values) - label
            gradients = error * values
            grad_norms[indices] = new_norms = np.sqrt(active_norms**2 + gradients**2)
            z[indices] = (
                active_z + gradients - (new_norms - active_norms) / self.alpha * weights
            )
            bias_norm = np.hypot(bias_norm, error)
            bias -= self.alpha * error / (self.beta + bias_norm)
        return self._weights(z, grad_norms, self.passes), float(bias)

    def _weights(
        self, z: np.ndarray, grad_norms: np.ndarray, passes: float
    ) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1 * passes, self.l1 * passes) - z
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
