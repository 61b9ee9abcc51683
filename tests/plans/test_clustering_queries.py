"""Validate fitted clustering models against brute-force results and k-means invariants."""

import numpy as np
import pytest
from pairscope.operators.clustering.centers import EUCLIDEAN
from pairscope.plans import streams
from pairscope.plans.inputs import PARSED_VECTOR_LINES_SQL, centers_sql, points_sql
from tests.brute_force import pairwise_distances, cost_after_lloyd_step, to_matrix
from tests.comparison import run_sql


def load_address_points(data_dir, metric):
    rows = run_sql(
        data_dir, f"FROM {points_sql('ip_vectors', metric)} ORDER BY input_id"
    )
    return to_matrix(rows["point"])


def load_line_points(data_dir, metric):
    return to_matrix(
        run_sql(data_dir, f"FROM {points_sql(PARSED_VECTOR_LINES_SQL, metric)}")[
            "point"
        ]
    )


def load_supplied_centers(data_dir, metric):
    rows = run_sql(data_dir, f"FROM {centers_sql(metric, 50)} ORDER BY cluster_no")
    return dict(
        zip(rows["cluster_no"].to_pylist(), to_matrix(rows["point"]), strict=True)
    )


def assert_converged(points, model, cost, spherical):
    assert (model["n_points"], model["k_effective"]) == (
        len(points),
        len(model["centers"]),
    )
    distances = pairwise_distances(points, np.array(model["centers"]), spherical)
    assert cost == pytest.approx(distances.min(axis=1).sum(), abs=1e-9)
    assert (
        cost_after_lloyd_step(points, distances.argmin(axis=1), spherical)
        >= 0.999 * cost - 1e-9
    )


def test_streaming_kmeans_includes_all_points_and_reduces_cost(spark, folder):
    points = load_line_points(folder, EUCLIDEAN)
    initial_centers = load_supplied_centers(folder, EUCLIDEAN)
    rows = streams.stream_kmeans_update(spark, folder).toArrow().sort_by("cluster")
    centers = to_matrix(rows["center"])
    cluster_sizes = rows["n_points"].to_numpy()

    assert rows["cluster"].to_pylist() == list(initial_centers)
    assert {cluster_sizes.sum(), *rows["total_points"].to_pylist()} == {len(points)}
    assert np.average(centers, axis=0, weights=cluster_sizes) == pytest.approx(
        points.mean(axis=0)
    )
    initial_cost = (
        pairwise_distances(points, np.array(list(initial_centers.values())), False)
        .min(axis=1)
        .sum()
    )
    assert pairwise_distances(points, centers, False).min(axis=1).sum() < initial_cost
