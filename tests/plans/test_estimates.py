"""Check that approximate queries match brute-force results within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from pairscope.operators.clustering.centers import COSINE, EUCLIDEAN
from pairscope.plans import model_upkeep, neighbors
from pairscope.plans.inputs import centers_sql, points_sql
from tests.brute_force import log_sum_exp, to_matrix
from tests.comparison import run_sql

SITES_WITH_BIAS_SQL = (
    f"(FROM {points_sql('site_vectors', EUCLIDEAN)} WHERE isfinite(bias))"
)


def index_by_name(names):
    return {name: index for index, name in enumerate(names.to_pylist())}


def assert_ranking_precision(rows, query_index, item_index, exact_scores, k):
    """Assert that the (query, rank, item, score) tuples in ``rows`` have precision@k >= 0.9."""
    assert Counter(row[0] for row in rows) == dict.fromkeys(query_index, k)
    assert len({(query, item) for query, _, item, _ in rows}) == len(rows)
    ranked_scores = np.full((len(query_index), k), np.nan)
    for query, rank, item, score in rows:
        assert score == pytest.approx(
            exact_scores[query_index[query], item_index[item]]
        )
        ranked_scores[query_index[query], rank - 1] = score
    assert (np.diff(ranked_scores, axis=1) <= 0).all()
    assert (
        ranked_scores >= np.sort(exact_scores, axis=1)[:, [-k]] - 1e-9
    ).mean() >= 0.9


def test_approx_cluster_assignment_is_within_tolerance(spark, folder):
    ips = run_sql(folder, f"FROM {points_sql('ip_vectors', COSINE)} ORDER BY input_id")
    centers = run_sql(folder, f"FROM {centers_sql(COSINE, 2000)}")
    distances = 1 - to_matrix(ips["point"]) @ to_matrix(centers["point"]).T

    rows = (
        neighbors.spherical_assign_approx(spark, folder).orderBy("input_id").toPandas()
    )
    assert list(rows.input_id) == ips["input_id"].to_pylist()
    center_indices = rows.cluster.map(index_by_name(centers["cluster_no"]))
    assert rows.distance.to_numpy() == pytest.approx(
        distances[rows.index, center_indices]
    )
    assert (rows.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    assert rows.distance.sum() <= 1.02 * distances.min(axis=1).sum()


def test_approx_similar_sites_precision(spark, folder):
    sites = run_sql(folder, f"FROM {points_sql('site_vectors', COSINE)}")
    similarities = to_matrix(sites["point"]) @ to_matrix(sites["point"]).T
    np.fill_diagonal(similarities, -np.inf)
    rows = neighbors.similar_sites_approx(spark, folder).collect()
    assert_ranking_precision(
        rows,
        index_by_name(sites["site"]),
        index_by_name(sites["site"]),
        similarities,
        10,
    )


def test_approx_top_sites_per_ip_precision(spark, folder):
    ips = run_sql(folder, f"FROM {points_sql('ip_vectors', EUCLIDEAN)}")
    sites = run_sql(folder, f"FROM {SITES_WITH_BIAS_SQL}")
    exact_scores = to_matrix(ips["point"]) @ to_matrix(sites["point"]).T + to_matrix(
        sites["bias"]
    )
    rows = neighbors.top_sites_per_ip_approx(spark, folder).collect()
    assert_ranking_precision(
        rows, index_by_name(ips["ip"]), index_by_name(sites["site"]), exact_scores, 5
    )


def test_new_ip_embeddings_reduce_cross_entropy(spark, folder):
    sites = run_sql(folder, f"FROM {SITES_WITH_BIAS_SQL}")
    examples = run_sql(
        folder,
        f"SELECT ip, site FROM impressions SEMI JOIN {SITES_WITH_BIAS_SQL} USING (site)"
        f" ANTI JOIN {points_sql('ip_vectors', EUCLIDEAN)} USING (ip) WHERE ip NOTNULL",
    )
    rows = model_upkeep.embed_new_ips(spark, folder).collect()
    assert {row.ip: row.n_rows for row in rows} == Counter(examples["ip"].to_pylist())

    vectors_by_ip = {row.ip: row.vector for row in rows}
    site_index = index_by_name(sites["site"])
    vectors = np.array([vectors_by_ip[ip] for ip in examples["ip"].to_pylist()])
    labels = [site_index[site] for site in examples["site"].to_pylist()]

    def cross_entropy(inputs):
        logits = inputs @ to_matrix(sites["point"]).T + to_matrix(sites["bias"])
        return (log_sum_exp(logits) - logits[range(len(labels)), labels]).mean()

    assert cross_entropy(vectors) <= 0.9 * cross_entropy(0 * vectors)
