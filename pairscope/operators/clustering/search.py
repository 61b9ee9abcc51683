"""Exact nearest-center search over a block of points within one task."""

from __future__ import annotations

import numpy as np

from pairscope.functions.matrices import iter_row_blocks, rowwise_dot
from pairscope.operators.clustering.centers import paired_distances

_ORIGIN_CENTERS = 15


def nearest(
    points: np.ndarray, centers: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest center index and distance. Ties go to the lowest index."""
    return find_nearest_with_lower_bound(points, centers, metric)[:2]


def find_nearest_with_lower_bound(
    points: np.ndarray,
    centers: np.ndarray,
    metric: str,
    exclude: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``nearest``, plus a lower bound on the Euclidean distance to every other center.

    A single-precision matrix product ranks the centers by x.c - |c|^2 / 2, which gives the same
    order as either metric. When the top two scores are within rounding error, the candidates are
    compared in double precision, so the result matches a brute-force search.

    ``exclude`` gives one center index per point to skip, and requires at least two centers.
    """
    dim = centers.shape[1]
    float32_info = np.finfo(np.float32)
    origin = np.median(centers[:_ORIGIN_CENTERS], axis=0)
    error_bound = _score_error_bound(centers)
    scale = max(max_abs_value(points), max_abs_value(centers)) or 1.0
    center_matrix, center_sq_norms = _prepare_scoring_centers(
        centers, origin, scale, error_bound
    )

    center_indices = np.empty(len(points), dtype=np.int64)
    distances = np.empty(len(points))
    sq_lower_bounds = np.empty(len(points))
    for block in iter_row_blocks(len(points), max(len(centers), 16 * dim)):
        point_matrix, point_sq_norms = _to_augmented_float32(
            points[block], origin, scale
        )
        scores = point_matrix @ center_matrix.T
        if exclude is not None:
            scores[np.arange(len(scores)), exclude[block]] = -np.inf
        rows = np.arange(len(scores))
        best = scores.argmax(axis=1)
        margins = (
            error_bound * (point_sq_norms + 2 * center_sq_norms[best])
            + float32_info.tiny
        )
        top_scores = scores[rows, best]
        scores[rows, best] = -np.inf
        runner_up_scores = scores[rows, scores.argmax(axis=1)]
        ambiguous = np.flatnonzero(runner_up_scores >= top_scores - margins)
        if len(ambiguous):
            scores[rows, best], runner_up_scores[ambiguous] = (
                top_scores,
                top_scores[ambiguous],
            )
            candidate_mask = (
                scores[ambiguous] >= (top_scores - margins)[ambiguous, None]
            )
            best[ambiguous] = _find_nearest_candidate(
                points[block][ambiguous], centers, candidate_mask, metric
            )
        center_indices[block], distances[block] = best, paired_distances(
            points[block], centers[best], metric
        )
        sq_lower_bounds[block] = point_sq_norms - 2 * (runner_up_scores + margins)
    return center_indices, distances, scale * np.sqrt(np.maximum(sq_lower_bounds, 0.0))


class DistanceBounds:
    """Distance bounds from the scores used by ``find_nearest_with_lower_bound``, without a search.

    Valid for any centers whose ``max_abs_value`` is at most ``scale``.
    """

    def __init__(self, points: np.ndarray, scale: float) -> None:
        self._origin = np.median(points[:_ORIGIN_CENTERS], axis=0)
        self._extent = max(scale, max_abs_value(points)) or 1.0
        self._error = _score_error_bound(points)
        self._left, sq_norms = _to_augmented_float32(points, self._origin, self._extent)
        self._squares = (
            sq_norms * np.float64(1 - 2 * self._error) - np.finfo(np.float32).tiny
        )

    def within(self, centers: np.ndarray, assignments: np.ndarray) -> np.ndarray:
        """Return an upper bound on each point's distance to its assigned row of ``centers``."""
        is_used = np.bincount(assignments, minlength=len(centers)) > 0
        center_matrix, _ = _to_augmented_float32(
            centers[is_used], self._origin, self._extent
        )
        compact_indices = (np.cumsum(is_used) - 1)[assignments]
        sq_distances = np.empty(len(assignments))
        for block in iter_row_blocks(len(assignments), 16 * center_matrix.shape[1]):
            diffs = center_matrix.take(compact_indices[block], axis=0)
            diffs -= self._left[block]
            sq_distances[block] = rowwise_dot(diffs, diffs)
        sq_distances += (
            self._error * (2 * sq_distances + self._squares)
            + 2 * np.finfo(np.float32).tiny
        )
        return self._extent * np.sqrt(sq_distances)

    def beyond(
        self,
        rows: np.ndarray | slice,
        centers: np.ndarray,
        members: np.ndarray,
        assignments: np.ndarray,
    ) -> np.ndarray:
        """Return a lower bound on the distance from each point in ``rows`` to all ``members``.

        A point's assigned center is excluded. ``members`` and ``assignments`` are row indices into
        ``centers``. ``assignments`` has an entry for every point, not just those in ``rows``.
        """
        assignments = assignments[rows]
        if len(assignments) == 0 or len(members) == 0:
            return np.full(len(assignments), np.inf)
        center_matrix, _ = _prepare_scoring_centers(
            centers[members], self._origin, self._extent, self._error
        )
        member_indices = np.full(len(centers), -1)
        member_indices[members] = np.arange(len(members))
        member_indices = member_indices[assignments]
        top_scores = np.empty(len(assignments))
        for block in iter_row_blocks(
            len(assignments), max(len(members), 8 * center_matrix.shape[1])
        ):
            if isinstance(rows, slice):
                scores = center_matrix @ self._left[rows][block].T
            else:
                scores = center_matrix @ self._left.take(rows[block], axis=0).T
            points_in_group = np.flatnonzero(member_indices[block] >= 0)
            scores[member_indices[block][points_in_group], points_in_group] = -np.inf
            top_scores[block] = scores.max(axis=0)
        return self._extent * np.sqrt(
            np.maximum(self._squares[rows] - 2 * top_scores, 0.0)
        )

    def guess(
        self, centers: np.ndarray, group_ids: np.ndarray, n_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's top-scoring center and per-group distance lower bounds for the rest.

        ``group_ids`` gives the group of every center. Both results come from one matrix product.
        """
        order = np.argsort(group_ids, kind="stable")
        used_groups, starts = np.unique(group_ids[order], return_index=True)
        center_matrix, _ = _prepare_scoring_centers(
            centers[order], self._origin, self._extent, self._error
        )
        best = np.empty(len(self._left), dtype=np.int64)
        top_scores = np.full((n_groups, len(best)), -np.inf)
        for block in iter_row_blocks(
            len(best), max(len(centers), 8 * center_matrix.shape[1])
        ):
            scores = self._left[block] @ center_matrix.T
            best[block] = scores.argmax(axis=1)
            scores[np.arange(len(scores)), best[block]] = -np.inf
            top_scores[used_groups, block] = np.maximum.reduceat(
                scores, starts, axis=1
            ).T
        return order[best], self._extent * np.sqrt(
            np.maximum(self._squares - 2 * top_scores, 0.0)
        )


def max_abs_value(matrix: np.ndarray) -> float:
    """Return the largest absolute value in a matrix."""
    return max(matrix.max(initial=0.0), -matrix.min(initial=0.0))


def _score_error_bound(matrix: np.ndarray) -> float:
    return (matrix.shape[1] + 4) * float(np.finfo(np.float32).eps)


def _prepare_scoring_centers(
    centers: np.ndarray, origin: np.ndarray, scale: float, error_bound: float
) -> tuple[np.ndarray, np.ndarray]:
    center_matrix, sq_norms = _to_augmented_float32(centers, origin, scale)
    # Add each center's own error term to its score, so that one distant center doesn't widen the
    # error margin for all the others.
    center_matrix[:, -1] = (error_bound - 0.5) * sq_norms
    return center_matrix, sq_norms


def _to_augmented_float32(
    matrix: np.ndarray, origin: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray]:
    """Shift and scale the rows to limit float32 rounding error, and append a column of ones.

    Also return the squared norms of the scaled rows, excluding the appended column.
    """
    augmented = np.ones((len(matrix), matrix.shape[1] + 1), dtype=np.float32)
    scaled = np.divide(matrix - origin, scale, out=augmented[:, :-1])
    return augmented, rowwise_dot(scaled, scaled)


def _find_nearest_candidate(
    points: np.ndarray, centers: np.ndarray, candidate_mask: np.ndarray, metric: str
) -> np.ndarray:
    """Return each point's nearest center among those selected by its row of ``candidate_mask``."""
    distances = np.full(candidate_mask.shape, np.inf)
    all_rows, all_columns = np.divmod(np.flatnonzero(candidate_mask), len(centers))
    for block in iter_row_blocks(len(all_rows), centers.shape[1]):
        rows = all_rows[block]
        columns = all_columns[block]
        distances[rows, columns] = paired_distances(
            points[rows], centers[columns], metric
        )
    return distances.argmin(axis=1)
