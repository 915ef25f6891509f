"""Logistic regression trained with FTRL-Proximal (McMahan et al., KDD 2013).

Learning rates are per coordinate, and L1 regularisation leaves most weights at exactly zero.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# A sparse training example: (unique feature indices, feature values, label).
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL-Proximal optimiser with per-coordinate learning rate `alpha / (beta + sqrt(sum of squared gradients))`."""

    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0

    def fit(
        self,
        examples: Iterable[Example],
        size: int,
        lower_bounds: np.ndarray | float = -np.inf,
    ) -> np.ndarray:
        """Fit `size` weights in a single pass over `examples`, clipping to `lower_bounds` after each update."""
        (weights, z, grad_norms), lower_bounds = np.zeros((3, size)), np.full(
            size, lower_bounds
        )
        for indices, values, label in examples:
            active_weights = weights[indices]
            old_norms = grad_norms[indices]
            gradient = (
                (1 + math.tanh(active_weights @ values / 2)) / 2 - label
            ) * values
            grad_norms[indices] = new_norms = np.sqrt(
                old_norms * old_norms + gradient * gradient
            )
            z[indices] = new_z = (
                z[indices]
                + gradient
                - active_weights * (new_norms - old_norms) / self.alpha
            )
            soft_thresholded = np.minimum(np.maximum(new_z, -self.l1), self.l1) - new_z
            unclipped = soft_thresholded / (
                new_norms / self.alpha + (self.beta / self.alpha + self.l2)
            )
            weights[indices] = np.maximum(unclipped, lower_bounds[indices])
        return weights
