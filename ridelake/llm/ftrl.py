"""Multinomial logistic regression trained with FTRL-Proximal, and temperature scaling.

Based on McMahan et al., "Ad click prediction: a view from the trenches" (2013), and Guo et al., "On
calibration of modern neural networks" (2017).
"""

from dataclasses import dataclass

import numpy as np

from ridelake.llm.sparse import SparseRows

_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class FtrlOptimiser:
    """FTRL optimiser with learning rate ``alpha / (beta + sqrt(n))`` and elastic-net penalties.

    The optimiser state has shape (features, 2, classes). For each weight it holds ``z``, the sum of
    adjusted gradients, and ``n``, the sum of squared gradients.
    """

    alpha: float = 0.5
    beta: float = 0.01
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss; exactly 0 where ``|z| <= l1``."""
        z, n = state[:, 0], state[:, 1]
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the state in place, one example at a time, for its active features only."""
        for start, size, label in zip(examples.starts, examples.sizes, labels):
            features = examples.columns[start : start + size]
            values = examples.values[start : start + size]
            active_state = state.take(features, axis=0)
            weights = self.weights(active_state)
            errors = softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_n = active_state[:, 1] + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(active_state[:, 1])) / self.alpha
            active_state[:, 0] += gradient - sigma * weights
            active_state[:, 1] = new_n
            state[features] = active_state


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that minimises log loss on held-out examples.

    Label smoothing allows for one unseen error, so a perfectly classified sample does not make the
    model overconfident. Returns 1 if there are no examples.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1 / num_classes) / (
        num_examples + 1
    )

    def log_loss(temperature: float) -> float:
        return -(targets * np.log(softmax(logits / temperature) + 1e-300)).sum()

    return float(min(_TEMPERATURES, key=log_loss))
