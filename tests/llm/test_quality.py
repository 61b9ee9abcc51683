"""Tests for the quality classifier. All prose and junk samples are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from pairscope.llm.quality.additive import fit_additive_model
from pairscope.llm.quality.classifier import score_quality, train_quality_classifier
from pairscope.llm.quality.features import FEATURES, extract_features
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_words

LABELS_SCHEMA = "doc_id long, quality int"


def make_document_text(doc_id: int) -> str:
    """Return prose for even IDs and one of three kinds of junk text for odd IDs."""
    words = random_words(doc_id, 20 + doc_id % 50)
    junk_texts = [
        " ".join(words[:1] * len(words)),
        "!! ".join(words).upper(),
        " | ".join(words),
    ]
    return junk_texts[doc_id % 3] if doc_id % 2 else " ".join(words).capitalize() + "."


def test_rejects_unseen_junk_despite_noisy_labels(spark):
    rows = [(doc_id, make_document_text(doc_id)) for doc_id in range(400)]
    docs_df = create_documents_df(
        spark, [*rows, *rows[:1] * 200, (None, "no id"), (-1, None)]
    )
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)]
    noisy_labels = [
        (None, 1),
        (-1, 0),
        (301, None),
        (303, 7),
        (1, 1),
        *((-n, 0) for n in range(2, 900)),
    ]
    model = train_quality_classifier(
        docs_df,
        spark.createDataFrame(labels + noisy_labels, LABELS_SCHEMA),
        max_examples=200,
    )
    scores = score_quality(docs_df.filter("doc_id >= 300"), model).collect()
    assert len(scores) == 100 and all(
        round(row.score) == 1 - row.doc_id % 2 for row in scores
    )


@pytest.mark.parametrize(
    ("marks", "low", "high"), [([], 0.5, 0.5), ([(0, 1), (1, 1)], 0.7, 1.0)]
)
def test_trains_with_no_labels_or_single_class(spark, marks, low, high):
    docs_df = create_documents_df(
        spark, enumerate(["Some words.", "More words here.", None, ""])
    )
    model = train_quality_classifier(
        docs_df, spark.createDataFrame(marks, LABELS_SCHEMA)
    )
    assert all(
        low <= row.score <= high for row in score_quality(docs_df, model).collect()
    )


def test_features_match_hand_computed_values():
    [row] = extract_features(pa.array(["Go go go!\nGo go go!\n12 é#"]))
    actual = dict(zip(FEATURES, row, strict=True))
    expected = {
        "upper_share": 2 / 25,
        "digit_share": 2 / 25,
        "symbol_share": 1 / 25,
        "word_length": 18 / 8,
        "doubled_word_share": 2 / 8,
        "distinct_word_share": 4 / 8,
        "top_trigram_share": 2 / 6,
        "distinct_line_share": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_features_are_independent_of_other_texts_in_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "x",
        "x x",
        make_document_text(0),
    ]
    unbatched = np.vstack([extract_features(pa.array([text])) for text in texts])
    assert (
        np.array_equal(extract_features(pa.array(texts)), unbatched)
        and not unbatched[0].any()
    )


def test_additive_model_learns_nonlinear_effects_and_needs_pairs_for_interactions():
    rng = np.random.default_rng(0)
    x_train, x_test = rng.uniform(-1, 1, (2, 4000, 5))

    def compute_accuracy(label_fn, **options) -> float:
        model = fit_additive_model(x_train, label_fn(x_train).astype(int), **options)
        return np.mean((model.probabilities(x_test) > 0.5) == label_fn(x_test))

    def label_by_interaction(features: np.ndarray) -> np.ndarray:
        return features[:, 1] * features[:, 3] > 0

    assert (
        compute_accuracy(lambda features: np.abs(features[:, 0]) < 0.5, n_pairs=0)
        > 0.98
    )
    assert (
        compute_accuracy(label_by_interaction, n_pairs=0)
        < 0.6
        < 0.95
        < compute_accuracy(label_by_interaction, n_pairs=1)
    )
