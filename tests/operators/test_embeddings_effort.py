"""Test that training and evaluation avoid expensive recomputation and balance work across tasks."""

import numpy as np
import pytest

from pairscope.operators.embeddings import full_softmax
from tests.operators.test_embeddings import random_model


def test_mean_loss_scores_all_panels_in_one_udf_call(spark):
    pairs_df = spark.range(20).selectExpr(
        "id AS input_id", "3 * id AS label_id", "id % 2 AS part"
    )
    model_df = random_model(spark, 20, 90, 4)
    losses_df = full_softmax.estimate_mean_losses(
        pairs_df, model_df, 4, "part", panel_size=30, n_panels=2
    )
    plan = losses_df._jdf.queryExecution().optimizedPlan().toString()
    [udf_node] = [line for line in plan.splitlines() if "ArrowEvalPython" in line]
    assert udf_node.count("input_vector") == 1

    panel_losses = (
        full_softmax.estimate_input_losses(pairs_df, model_df, 4, seed, 30).toPandas()
        for seed in range(2)
    )
    means = np.array(
        [pdf.groupby(pdf.input_id % 2).loss.mean() for pdf in panel_losses]
    )
    actual = losses_df.toPandas().sort_values("part")
    np.testing.assert_allclose(actual.estimated_loss, means.mean(axis=0), atol=1e-6)
    np.testing.assert_allclose(
        actual.standard_error, np.ptp(means, axis=0) / 2, atol=1e-6
    )


@pytest.mark.parametrize("spread", [1, 200])
def test_pooled_logsumexp_matches_per_panel_results_for_small_and_large_norms(spread):
    rng = np.random.default_rng(8)
    labels = rng.normal(size=(1500, 6))
    inputs = (rng.normal(size=(60, 6)) * np.geomspace(0.01, 500, 60)[:, None]).repeat(
        2, axis=0
    )
    sampled_ids = (rng.permutation(1500)[:700] for _ in range(3))
    panels = [(ids, labels[ids], rng.normal(0, spread, 700)) for ids in sampled_ids]

    pool = full_softmax._pool_panels(panels)
    assert len(pool[0]) == len({label for ids, _, _ in panels for label in ids})
    expected = np.column_stack(
        [full_softmax._logsumexp_scores(inputs, *params) for _, *params in panels]
    )
    actual = full_softmax._pooled_logsumexp_scores(inputs, *pool)
    np.testing.assert_allclose(actual, expected, rtol=0, atol=5e-6)
