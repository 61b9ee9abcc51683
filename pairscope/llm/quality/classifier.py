"""Train and apply the quality classifier."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from pairscope.functions.matrices import to_matrix, to_vectors
from pairscope.functions.sampling import uniform
from pairscope.llm.batches import apply_kernel, clean_text
from pairscope.llm.quality.additive import AdditiveModel, fit_additive_model
from pairscope.llm.quality.features import FEATURES, extract_features

# Favour recall: dropping a good document is assumed to cost more than keeping a bad one.
ACCEPTANCE_THRESHOLD = 0.3


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    label: str = "quality",
    max_examples: int = 30_000,
) -> AdditiveModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``, joined on ``doc_id``.

    At most ``max_examples`` documents are sampled by a hash of their id. Only their ids are
    broadcast and only their features are collected. Null ids and other labels are ignored.
    Duplicate ids count as one example with the minimum label.
    """
    valid_labels = (
        labels.select("doc_id", col(label).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    # Downsample first so that tasks don't each send max_examples ids to the final limit task.
    sample_key = uniform(0, "doc_id")
    candidates = valid_labels.filter(
        sample_key * valid_labels.count() < 2 * max_examples + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    features = apply_kernel(
        lambda texts: to_vectors(extract_features(texts)),
        "array<double>",
        clean_text("text"),
    )
    examples = (
        docs.select("doc_id", col(text).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = to_matrix(examples["features"], len(FEATURES))
    return fit_additive_model(feature_matrix, examples["label"].to_numpy())


def score_quality(
    docs: DataFrame, model: AdditiveModel, text: str = "text", score: str = "score"
) -> DataFrame:
    """Add ``score``, the probability of label 1, computed independently from each full text.

    A null text is scored as an empty one, whose features are all 0. A model trained on no examples
    predicts 0.5. All rows, including duplicates, and all columns are preserved, except that an
    existing ``score`` column is replaced.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_features(texts)))

    return docs.withColumn(
        score, apply_kernel(predict_batch, "double", clean_text(text))
    )
