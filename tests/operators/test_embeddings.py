import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from pairscope.functions.matrices import to_vectors
from pairscope.operators.embeddings.full_softmax import (
    PANEL_SIZE,
    assign_label_panels,
    fold_in,
    estimate_input_losses,
    estimate_mean_losses,
)
from pairscope.operators.embeddings.parameters import (
    PARAMETERS,
    initialize_vectors,
    latest_checkpoint,
    save_checkpoint,
)
from pairscope.runtime.workspace import checkpoint
from tests.brute_force import ReferenceEmbeddings
from tests.comparison import assert_same_rows

MODEL_SCHEMA = "side string, id bigint, vector array<double>, bias double"
BATCHES_SCHEMA = (
    "lane bigint, shard int, batch bigint, input_ids array<bigint>, label_ids array<bigint>,"
    " negatives array<bigint>, draws int"
)


def random_model(spark, n_inputs, n_labels, dim):
    rng = np.random.default_rng(0)
    is_label = np.arange(n_inputs + n_labels) >= n_inputs
    columns = {
        "side": np.where(is_label, "label", "input"),
        "id": np.r_[:n_inputs, :n_labels],
        "vector": to_vectors(rng.normal(0, 1.5 / math.sqrt(dim), (len(is_label), dim))),
        "bias": pa.array(rng.normal(size=len(is_label)), mask=~is_label),
    }
    return spark.createDataFrame(pa.table(columns))


def random_batch(rng, n_ids, n_labels, size=8):
    labels = np.floor(np.exp(rng.random(size) * math.log(n_ids + 1))).astype(int) - 1
    pairs = list(
        zip(rng.integers(n_ids, size=size).tolist(), labels.tolist(), strict=True)
    )
    return {
        "pairs": pairs,
        "negatives": rng.permutation(n_labels)[:3].tolist(),
        "draws": 4,
    }


def assert_same_model(actual, expected):
    for attr in ("inputs", "labels", "biases"):
        values = (
            np.array(list(getattr(model, attr).values()))
            for model in (actual, expected)
        )
        np.testing.assert_allclose(*values, atol=1e-5)


def test_initial_vectors_differ_by_seed_side_and_id():
    ids = np.arange(-2, 50)
    vectors = [
        initialize_vectors(np.full(len(ids), is_label), ids, 3, seed)
        for seed, is_label in itertools.product(range(-2, 9), [False, True])
    ]
    assert len(np.unique(np.vstack(vectors), axis=0)) == len(vectors) * len(ids)


def test_small_label_panel_approximates_full_softmax(spark):
    model_df = random_model(spark, 100, 20_000, 16)
    pairs = [(x, 7 * x) for x in range(100)]
    exact_losses = ReferenceEmbeddings(model_df.toArrow()).losses(pairs)
    pairs_df = spark.createDataFrame(pairs, "input_id bigint, label_id bigint")
    errors = (
        estimate_input_losses(pairs_df, model_df, 16)
        .orderBy("input_id")
        .toPandas()
        .loss
        - exact_losses
    )
    assert 0 < np.abs(errors).mean() <= 0.05 and np.abs(errors).max() <= 0.5


def test_mean_loss_with_many_labels_is_within_four_standard_errors(spark):
    model_df = random_model(spark, 100, 3 * PANEL_SIZE, 16)
    pairs = [(x, 7 * x) for x in range(100)] + [(0, 1)] * 50
    pairs_df = spark.createDataFrame(pairs, ["input_id", "label_id"]).selectExpr(
        "*", "0 AS part"
    )
    [actual] = estimate_mean_losses(pairs_df, model_df, 16, "part").collect()
    error = abs(
        actual.estimated_loss
        - ReferenceEmbeddings(model_df.toArrow()).losses(pairs).mean()
    )
    assert actual.n_pairs == 150 and 0 < error < 4 * actual.standard_error < 0.03


def test_panels_cover_all_labels_and_are_unbiased(spark):
    model_df = random_model(spark, 0, 3000, 4)
    panels_df, n_panels = assign_label_panels(
        model_df, 4, min_panels=3, size=200, seed=0
    )
    panels_pdf = panels_df.toPandas().assign(
        weight=lambda pdf: np.exp(pdf.offset) / n_panels
    )
    biases = model_df.toPandas().sort_values("id").bias
    assert list(panels_pdf.groupby("label_id").weight.sum()) == pytest.approx(
        list(np.exp(biases))
    )
    assert (
        n_panels == panels_pdf.panel.nunique() == 15
        and panels_pdf.groupby("panel").size().max() < 2 * 200
    )


def test_fold_in_with_many_labels_approximates_full_softmax(spark):
    model_df = random_model(spark, 30, 3 * PANEL_SIZE, 8)
    rng = np.random.default_rng(6)
    reference = ReferenceEmbeddings(model_df.toArrow())
    labels, biases = (
        np.array(list(params.values()))
        for params in (reference.labels, reference.biases)
    )
    logits = np.array(list(reference.inputs.values())) @ labels.T + biases
    sampled_ids = np.array(
        [(logits + rng.gumbel(size=logits.shape)).argmax(1) for _ in range(40)]
    ).T
    pairs = [(x, int(y)) for x, label_ids in enumerate(sampled_ids) for y in label_ids]

    expected = np.zeros((30, 8))
    targets = labels[sampled_ids].mean(axis=1)
    for _ in range(100):
        weights = np.exp(expected @ labels.T + biases)
        expected += (
            targets
            - weights @ labels / weights.sum(axis=1, keepdims=True)
            - 0.5 / 40 * expected
        )
    pairs_df = spark.createDataFrame(pairs, ["input_id", "label_id"])
    actual = [
        row.vector
        for row in sorted(fold_in(pairs_df, model_df, 8, "input_id").collect())
    ]
    assert np.linalg.norm(actual - expected) < 0.1 * np.linalg.norm(expected)


def test_latest_checkpoint_preserves_invalid_values(spark, tmp_path):
    rows = [
        ("input", 0, None, None),
        ("label", 0, [None, math.inf], math.nan),
        ("label", 1, [], 1.0),
    ]
    model_df = spark.createDataFrame(rows, MODEL_SCHEMA)
    assert latest_checkpoint(spark, str(tmp_path)) is None
    save_checkpoint(model_df, str(tmp_path), 1000)
    save_checkpoint(model_df.limit(1), str(tmp_path), 900)
    restored = latest_checkpoint(spark, str(tmp_path))
    assert restored.details["step"] == 1000
    assert_same_rows(restored.table(PARAMETERS).toArrow(), model_df.toArrow())
