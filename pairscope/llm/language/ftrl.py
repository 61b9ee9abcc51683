"""Multinomial logistic regression using follow-the-regularised-leader, with temperature scaling.

The update rule is FTRL-Proximal (McMahan et al., 2013, "Ad Click Prediction: a View from the
Trenches"). Its L1 penalty leaves most weights at exactly zero.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from pairscope.functions.matrices import softmax_rows
from pairscope.llm.language.ngrams import SparseRows

_TEMPERATURES = np.geomspace(0.02, 50, 401)


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL with elastic-net penalties and a per-weight learning rate of alpha / (beta + sqrt(n)).

    The state has shape (2, classes, buckets) and holds the adjusted gradient sums z and the sums
    of squared gradients n.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.05

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the cumulative regularised loss."""
        z, n = state
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: SparseRows, labels: np.ndarray
    ) -> None:
        """Update ``state`` in place from one mini-batch, changing only its active buckets."""
        active_buckets, indices = np.unique(features.buckets, return_inverse=True)
        z, n = active_state = state[:, :, active_buckets]
        weights = self.weights(active_state)
        errors, _ = softmax_rows(replace(features, buckets=indices).times(weights))
        errors[np.arange(len(labels)), labels] -= 1
        sizes = np.diff(features.offsets)
        gradient = np.stack(
            [np.bincount(indices, features.values * e.repeat(sizes)) for e in errors.T]
        )
        new_n = n + gradient**2
        new_z = z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
        state[:, :, active_buckets] = new_z, new_n


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises held-out cross-entropy, or 1 if there are no examples.

    As in Platt scaling, the target for the true class is (n + 1) / (n + 2), since an error-free
    sample would otherwise drive the temperature to zero. The remaining probability goes to the
    highest-scoring incorrect class.
    """
    n_examples, n_classes = logits.shape
    if n_examples == 0 or n_classes < 2:
        return 1.0
    is_true_class = np.arange(n_classes) == labels[:, None]
    max_other_logits = np.where(is_true_class, -np.inf, logits).max(axis=1)
    target_logit_sum = (
        (n_examples + 1) * logits[is_true_class] + max_other_logits
    ).sum() / (n_examples + 2)
    losses = [
        softmax_rows(logits / t)[1].sum() - target_logit_sum / t for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
