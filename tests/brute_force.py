"""NumPy reference implementations of the library's Spark algorithms, written purely for clarity."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=-1, keepdims=True)


def pairwise_distances(
    points: np.ndarray, centers: np.ndarray, spherical: bool
) -> np.ndarray:
    if spherical:
        return np.column_stack(
            [1 - (points * center).sum(axis=1) for center in centers]
        )
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def cost_after_lloyd_step(
    points: np.ndarray,
    labels: np.ndarray,
    spherical: bool,
    weights: np.ndarray | None = None,
) -> float:
    """Return the cost after moving each center to its cluster mean and reassigning the points."""
    weights = np.ones(len(points)) if weights is None else weights
    cluster_masks = (labels == label for label in np.unique(labels))
    means = np.array(
        [
            np.average(points[mask], axis=0, weights=weights[mask])
            for mask in cluster_masks
        ]
    )
    centers = l2_normalize(means) if spherical else means
    return pairwise_distances(points, centers, spherical).min(axis=1) @ weights


def run_lloyd(
    points: np.ndarray, initial_centers: dict[int, np.ndarray], spherical: bool
) -> tuple[dict[int, np.ndarray], int]:
    """Run Lloyd's algorithm and return the final centers by cluster ID and the iteration count."""
    centers = dict(sorted(initial_centers.items()))
    for iteration in range(1, 101):
        labels = pairwise_distances(
            points, np.array(list(centers.values())), spherical
        ).argmin(axis=1)
        new_centers = {}
        for index, (cluster_id, center) in enumerate(centers.items()):
            members = points[labels == index]
            if len(members):
                new_centers[cluster_id] = (
                    l2_normalize(members.mean(axis=0))
                    if spherical
                    else members.mean(axis=0)
                )
            elif not spherical:
                new_centers[cluster_id] = center
        if spherical:
            converged = all(
                1 - new_centers[cluster_id] @ centers[cluster_id] <= 1e-7
                for cluster_id in new_centers
            )
        else:
            converged = all(
                math.dist(new_centers[cluster_id], centers[cluster_id]) <= 1e-6
                for cluster_id in new_centers
            )
        centers = new_centers
        if converged:
            return centers, iteration
    return centers, 100


def log_sum_exp(scores: np.ndarray) -> np.ndarray:
    max_scores = scores.max(axis=1)
    return max_scores + np.log(np.exp(scores - max_scores[:, None]).sum(axis=1))


class ReferenceEmbeddings:
    """A small in-memory embedding model built from (side, id, vector, bias) rows."""

    def __init__(self, rows: pa.Table) -> None:
        self.inputs, self.labels, self.biases = {}, {}, {}
        for row in rows.sort_by("id").to_pylist():
            if row["side"] == "input":
                self.inputs[row["id"]] = np.array(row["vector"])
            else:
                self.labels[row["id"]] = np.array(row["vector"])
                self.biases[row["id"]] = row["bias"]

    def losses(self, pairs: Sequence[tuple[int, int]]) -> np.ndarray:
        """Return each pair's softmax cross-entropy over all labels."""
        labels = np.array(list(self.labels.values()))
        biases = np.array(list(self.biases.values()))
        logits = np.array(list(self.inputs.values())) @ labels.T + biases
        log_normalizers = dict(zip(self.inputs, log_sum_exp(logits), strict=True))
        return np.array(
            [log_normalizers[x] - self.biases[y] for x, y in pairs]
        ) - self.dots(pairs)

    def bias_losses(self, pairs: Sequence[tuple[int, int]]) -> np.ndarray:
        """Return each pair's softmax cross-entropy using only the label biases."""
        [log_normalizer] = log_sum_exp(np.array([list(self.biases.values())]))
        return np.array([log_normalizer - self.biases[y] for _, y in pairs])

    def dots(self, pairs: Iterable[tuple[int, int]]) -> np.ndarray:
        return np.array([self.inputs[x] @ self.labels[y] for x, y in pairs])

    def lift_over_rematched(self, pairs: Sequence[tuple[int, int]]) -> float:
        inputs, labels = zip(*pairs, strict=True)
        shuffled_pairs = zip(
            inputs, np.random.default_rng(0).permutation(labels), strict=True
        )
        return self.dots(pairs).mean() - self.dots(shuffled_pairs).mean()

    def step(
        self, batches: Iterable[dict], n_labels: int, learning_rate: float
    ) -> None:
        """Apply gradient updates from several batches, all computed from the same parameters."""
        updates = []
        for batch in batches:
            for x, y in batch["pairs"]:
                candidates = [
                    y,
                    *(c for c in batch["negatives"] if c != y and c in self.labels),
                ]
                weights = [
                    math.exp(self.inputs[x] @ self.labels[c] + self.biases[c])
                    / (
                        1
                        - (1 - math.log((c + 2) / (c + 1), n_labels + 1))
                        ** batch["draws"]
                    )
                    for c in candidates
                ]
                for c, weight in zip(candidates, weights, strict=True):
                    gradient = (
                        learning_rate
                        * (weight / sum(weights) - (c == y))
                        / len(batch["pairs"])
                    )
                    updates.append((x, c, gradient, self.inputs[x], self.labels[c]))
        for x, c, gradient, input_vector, label_vector in updates:
            self.inputs[x] = self.inputs[x] - gradient * label_vector
            self.labels[c] = self.labels[c] - gradient * input_vector
            self.biases[c] -= gradient
