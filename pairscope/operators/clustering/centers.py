"""The k-means model: cluster ids, centers and a distance metric."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from pairscope.functions.matrices import (
    rowwise_dot,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from pairscope.functions.vectors import is_normalizable, is_valid_vector

# Squared Euclidean distance between the unnormalized vectors.
EUCLIDEAN = "euclidean"
# One minus the dot product of the vectors normalized to unit length.
COSINE = "cosine"

# Broadcast size limit per job, since every task receives all centers in use.
MAX_CENTER_BYTES = 256 << 20


def max_centers(dim: int) -> int:
    """Return how many centers of dimension ``dim`` fit within the broadcast limit."""
    return MAX_CENTER_BYTES // (8 * dim)


def batch_k_values(k_values: Iterable[int], dim: int) -> Iterator[list[int]]:
    """Split the distinct K values into ascending batches whose centers fit in one broadcast."""
    batch: list[int] = []
    for k in sorted(set(k_values)):
        if batch and sum(batch) + k > max_centers(dim):
            yield batch
            batch = []
        batch.append(k)
    if batch:
        yield batch


def is_valid_point(vector_col: str, dim: int, metric: str) -> Column:
    """Check whether a vector is valid for computing distances under ``metric``."""
    if metric not in (EUCLIDEAN, COSINE):
        raise ValueError(f"metric must be {EUCLIDEAN!r} or {COSINE!r}, not {metric!r}")
    return (
        is_normalizable(vector_col, dim)
        if metric == COSINE
        else is_valid_vector(vector_col, dim)
    )


def scale_for_metric(matrix: np.ndarray, metric: str) -> np.ndarray:
    """Cast a matrix to float64, normalizing its rows if ``metric`` is cosine."""
    matrix = matrix.astype(np.float64, copy=False)
    return normalize_rows(matrix) if metric == COSINE else matrix


def to_points(vectors: pa.Array | pa.ChunkedArray, dim: int, metric: str) -> np.ndarray:
    """Convert vectors that passed ``is_valid_point`` to a matrix scaled for ``metric``."""
    return scale_for_metric(to_matrix(vectors, dim), metric)


@dataclass(frozen=True, eq=False)
class Centers:
    """Cluster centers sorted by id. ``vectors[i]`` is the center of cluster ``numbers[i]``."""

    numbers: np.ndarray
    vectors: np.ndarray
    metric: str

    def __len__(self) -> int:
        return len(self.numbers)

    @property
    def dim(self) -> int:
        """The dimension of each center."""
        return self.vectors.shape[1]

    @classmethod
    def of(cls, vectors, metric: str = EUCLIDEAN) -> Centers:
        """Build a model with zero-based ids from vectors, such as MLlib's ``clusterCenters()``."""
        return cls(
            np.arange(len(vectors)), scale_for_metric(np.array(vectors), metric), metric
        )

    def renumbered(self) -> Centers:
        """Return the same centers with consecutive cluster ids starting at 0."""
        return replace(self, numbers=np.arange(len(self)))

    def to_arrow(self, **columns: np.ndarray) -> pa.Table:
        """Return an Arrow table of ``cluster``, ``center`` and any extra per-center columns."""
        return pa.table(
            {"cluster": self.numbers, "center": to_vectors(self.vectors), **columns}
        )

    def to_frame(self, spark: SparkSession, **columns: np.ndarray) -> DataFrame:
        """Return the result of ``to_arrow`` as a DataFrame."""
        return spark.createDataFrame(self.to_arrow(**columns))


def collect_models(df: DataFrame, dim: int, metric: str) -> dict[int, Centers]:
    """Collect one model per ``k`` from a DataFrame of ``k``, ``cluster_no`` and ``center``.

    Centers that are invalid for ``metric`` are dropped.
    """
    valid_centers = df.filter(is_valid_point("center", dim, metric)).select(
        "k", "cluster_no", "center"
    )
    rows = valid_centers.limit(max_centers(dim) + 1).toArrow().sort_by("cluster_no")
    if len(rows) > max_centers(dim):
        raise ValueError(
            f"more than {max_centers(dim)} centres; use fewer models at a time"
        )
    k_values = rows["k"].to_numpy()
    cluster_ids = rows["cluster_no"].to_numpy()
    vectors = to_points(rows["center"], dim, metric)
    return {
        int(k): Centers(cluster_ids[k_values == k], vectors[k_values == k], metric)
        for k in np.unique(k_values)
    }


def collect_model(df: DataFrame, k: int, dim: int, metric: str) -> Centers:
    """Collect the model for ``k``, or return an empty model if ``df`` has no centers for it."""
    models = collect_models(df.filter(df["k"] == k), dim, metric)
    return models.get(k, Centers.of(np.empty((0, dim)), metric))


def check_broadcast_size(models: Mapping[int, np.ndarray]) -> None:
    """Raise ``ValueError`` if the total size of the centers exceeds ``MAX_CENTER_BYTES``."""
    n_bytes = sum(vectors.nbytes for vectors in models.values())
    if n_bytes > MAX_CENTER_BYTES:
        raise ValueError(
            f"{n_bytes} bytes of centres exceed the limit of {MAX_CENTER_BYTES}"
        )


def paired_distances(left: np.ndarray, right: np.ndarray, metric: str) -> np.ndarray:
    """Return the distances between corresponding rows of ``left`` and ``right``."""
    if metric == COSINE:
        return 1.0 - rowwise_dot(left, right)
    diffs = left - right
    return rowwise_dot(diffs, diffs)
