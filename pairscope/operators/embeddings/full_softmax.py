"""Full softmax approximation with a per-input cost that is independent of the label count.

The softmax denominator is estimated without bias from a weighted sample of labels, called a
*panel*: labels that can score high are always included, and the rest are sampled and upweighted.
For loss evaluation, panels are drawn by priority sampling (Duffield, Lund and Thorup, 2007), and
several panels give a standard error. For fitting vectors, every label is assigned to at least one
of many panels.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    stddev,
    transform,
)

from pairscope.functions.matrices import (
    iter_row_blocks,
    rowwise_dot,
    softmax_rows,
    to_matrix,
    to_vectors,
)
from pairscope.functions.sampling import seeded_hash, uniform
from pairscope.functions.vectors import dot, norm, vector_sum
from pairscope.operators.embeddings.parameters import (
    select_input_parameters,
    select_label_parameters,
)
from pairscope.operators.skew import look_up
from pairscope.runtime.concurrency import run_concurrently
from pairscope.runtime.sizing import get_shuffle_partitions, choose_partition_count
from pairscope.runtime.workspace import checkpoint

PANEL_SIZE = 4096
# Target number of new input vectors fitted against each panel.
INPUTS_PER_PANEL = 256

# exp() of a dot product up to this magnitude neither overflows nor underflows.
_SAFE_EXPONENT = 300
# The equivalent limit for float32, with headroom for the weights.
_SAFE_SINGLE_EXPONENT = 25
# Maximum number of labels per float32 partial sum. Partial sums are accumulated in float64.
_LABELS_PER_SUM = 512


def broadcast_label_panel(
    parameters: DataFrame, dim: int, seed: int, size: int = PANEL_SIZE
) -> Broadcast:
    """Broadcast at most ``size`` label vectors and their offsets (bias plus log sample weight)."""
    _, vectors, offsets = _sample_panel(parameters, dim, seed, size)
    return parameters.sparkSession.sparkContext.broadcast((vectors, offsets))


def label_means(
    pairs: DataFrame, parameters: DataFrame, dim: int, *by: str
) -> DataFrame:
    """Return ``n_pairs`` and the labels' ``mean_vector`` and ``mean_bias`` for each ``by`` group.

    Only pairs with a known label are included. A score is linear in the label's parameters, so
    these aggregates are sufficient statistics for the loss.
    """
    counts = pairs.groupBy(*by, "label_id").agg(count("*").alias("n"))
    return (
        look_up(counts, count_in=pairs, label_id=select_label_parameters(parameters))
        .groupBy(*by)
        .agg(
            F.sum("n").alias("n_pairs"),
            vector_sum("label_vector", dim, weight="n").alias("total"),
            (F.sum(col("bias") * col("n")) / F.sum("n")).alias("mean_bias"),
        )
        .withColumn(
            "mean_vector", transform("total", lambda value: value / col("n_pairs"))
        )
        .drop("total")
    )


def estimate_input_losses(
    pairs: DataFrame,
    parameters: DataFrame,
    dim: int,
    seed: int = 0,
    panel_size: int = PANEL_SIZE,
) -> DataFrame:
    """Estimate the mean ``loss`` of each ``input_id`` over its ``n_pairs`` known to the model.

    The loss is the cross-entropy over all labels.
    """
    loss = _estimate_loss(broadcast_label_panel(parameters, dim, seed, panel_size), dim)
    return _score_inputs(pairs, parameters, dim).select(
        "input_id", "n_pairs", loss.alias("loss")
    )


def estimate_mean_losses(
    pairs: DataFrame,
    parameters: DataFrame,
    dim: int,
    by: str,
    seed: int = 0,
    panel_size: int = PANEL_SIZE,
    n_panels: int = 8,
) -> DataFrame:
    """Return ``n_pairs``, ``estimated_loss`` and its ``standard_error`` for each ``by`` value.

    The estimate is the mean over independent panels, and the error is derived from their standard
    deviation. A label that appears in several panels is scored only once. Scores use float32 where
    that is numerically safe, which changes an input's loss by about 1e-6.
    """
    spark = pairs.sparkSession
    seeds = range(seed * n_panels, (seed + 1) * n_panels)
    panels = run_concurrently(
        spark,
        lambda panel_seed: _sample_panel(parameters, dim, panel_seed, panel_size),
        seeds,
    )
    pooled_panels = spark.sparkContext.broadcast(_pool_panels(panels))

    @arrow_udf("array<double>")
    def logsumexp_udf(vectors: pa.Array) -> pa.Array:
        return to_vectors(
            _pooled_logsumexp_scores(to_matrix(vectors, dim), *pooled_panels.value)
        )

    per_panel = posexplode(logsumexp_udf("input_vector")).alias("panel", "log_total")
    mean_loss = F.sum((col("log_total") - col("mean_score")) * col("n_pairs")) / F.sum(
        "n_pairs"
    )
    return (
        _score_inputs(pairs, parameters, dim, by)
        .select(by, "n_pairs", "mean_score", per_panel)
        .groupBy(by, "panel")
        .agg(F.sum("n_pairs").alias("n_pairs"), mean_loss.alias("loss"))
        .groupBy(by, "n_pairs")
        .agg(
            avg("loss").alias("estimated_loss"),
            (stddev("loss") / n_panels**0.5).alias("standard_error"),
        )
    )


def fold_in(
    pairs: DataFrame,
    parameters: DataFrame,
    dim: int,
    by: str,
    seed: int = 0,
    ridge: float = 0.5,
    iterations: int = 12,
    panel_size: int = PANEL_SIZE,
) -> DataFrame:
    """Fit an input ``vector`` for each ``by`` value from its ``n_pairs``, with labels frozen.

    Each vector minimises its pairs' summed cross-entropy plus ``ridge`` times half its squared L2
    norm, which keeps a vector fitted to only one or two pairs finite. Its negative samples are one
    of the panels from ``assign_label_panels``.
    """
    means = checkpoint(label_means(pairs, parameters, dim, by).drop("mean_bias"))
    panels, n_panels = assign_label_panels(
        parameters, dim, -(-means.count() // INPUTS_PER_PANEL), panel_size, seed
    )

    def fit_vectors(inputs: pa.Table, panel: pa.Table) -> pa.Table:
        targets = to_matrix(inputs["mean_vector"], dim)
        l2_weights = ridge / inputs["n_pairs"].to_numpy()[:, None]
        labels = to_matrix(panel["label_vector"], dim)
        offsets = panel["offset"].to_numpy()
        fitted = np.empty(targets.shape, dtype=np.float32)
        for block in iter_row_blocks(len(targets), len(labels)):
            fitted[block] = _run_newton_steps(
                targets[block], l2_weights[block], labels, offsets, iterations
            )
        return inputs.select([by, "n_pairs"]).append_column(
            "vector", to_vectors(fitted)
        )

    inputs = means.withColumn(
        "panel", pmod(seeded_hash(seed, by), n_panels).cast("int")
    )
    n_partitions = choose_partition_count(pairs.sparkSession, n_panels)
    left, right = (
        df.repartitionById(n_partitions, "panel").groupBy("panel")
        for df in (inputs, panels)
    )
    schema = f"{means.select(by, 'n_pairs').schema.toNullable().toDDL()}, vector array<float>"
    return left.cogroup(right).applyInArrow(fit_vectors, schema)


def assign_label_panels(
    parameters: DataFrame, dim: int, min_panels: int, size: int, seed: int
) -> tuple[DataFrame, int]:
    """Return rows of ``panel``, ``label_id``, ``label_vector`` and ``offset``, and the panel count.

    Each label is assigned to a fraction of the panels proportional to its weight, and to at least
    one. Its offset is its bias minus the log of that fraction. A panel holds at most about
    ``2 * size`` labels.
    """
    labels = select_label_parameters(parameters).withColumn(
        "reach", _label_log_weight(dim)
    )
    n_labels, max_log_weight = labels.agg(count("*"), F.max("reach")).first()
    weight = exp(col("reach") - (max_log_weight or 0.0))
    total_weight = labels.agg(F.sum(weight)).first()[0] or 1.0
    n_panels = max(1, min_panels, -(-n_labels // size))

    target_copies = ceil(n_panels * least(size * weight / total_weight, lit(1.0)))
    first_panel = pmod(seeded_hash(seed, "label_id"), n_panels)
    panels = (
        labels.withColumn("copies", greatest(target_copies, lit(1)))
        .withColumn(
            "seat", explode(sequence(first_panel, first_panel + col("copies") - 1))
        )
        .select(
            (col("seat") % n_panels).cast("int").alias("panel"),
            "label_id",
            "label_vector",
            (col("bias") - log(col("copies") / n_panels)).alias("offset"),
        )
    )
    return panels, n_panels


def _label_log_weight(dim: int) -> Column:
    """Return a label's log weight: its maximum score over all unit-norm inputs."""
    return col("bias") + norm("label_vector", dim)


def _sample_panel(
    parameters: DataFrame, dim: int, seed: int, size: int
) -> tuple[np.ndarray, ...]:
    """Draw a priority sample of the labels and return their ids, vectors and offsets."""
    sample = (
        select_label_parameters(parameters)
        .withColumn("reach", _label_log_weight(dim))
        .withColumn("priority", col("reach") - log(uniform(seed, "label_id")))
        .orderBy(desc("priority"), "label_id")
        .limit(size + 1)
        .toArrow()
    )
    threshold = sample["priority"][size].as_py() if len(sample) > size else -np.inf
    sample = sample.slice(0, size)
    offsets = sample["bias"].to_numpy() + np.maximum(
        threshold - sample["reach"].to_numpy(), 0.0
    )
    return (
        sample["label_id"].to_numpy(),
        to_matrix(sample["label_vector"], dim),
        offsets,
    )


def _pool_panels(
    panels: Sequence[tuple[np.ndarray, ...]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated labels' vectors and their offsets per panel (-inf where absent)."""
    unique_ids, first_indices = np.unique(
        np.concatenate([ids for ids, _, _ in panels]), return_index=True
    )
    offsets = np.full((len(unique_ids), len(panels)), -np.inf)
    for panel, (ids, _, panel_offsets) in enumerate(panels):
        offsets[np.searchsorted(unique_ids, ids), panel] = panel_offsets
    return np.vstack([vectors for _, vectors, _ in panels])[first_indices], offsets


def _score_inputs(
    pairs: DataFrame, parameters: DataFrame, dim: int, *by: str
) -> DataFrame:
    means = label_means(pairs, parameters, dim, *by, "input_id")
    joined = means.join(select_input_parameters(parameters), "input_id")
    mean_score = dot("input_vector", "mean_vector", dim) + col("mean_bias")
    spark = joined.sparkSession
    # AQE would otherwise coalesce these partitions, which are small in bytes but expensive per row.
    n_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    repartitioned = joined.withColumn("mean_score", mean_score).repartition(
        n_partitions, "input_id"
    )
    return repartitioned.sortWithinPartitions("input_id")


def _estimate_loss(panel: Broadcast, dim: int) -> Column:
    @arrow_udf("double")
    def logsumexp_udf(vectors: pa.Array) -> pa.Array:
        return pa.array(_logsumexp_scores(to_matrix(vectors, dim), *panel.value))

    return logsumexp_udf("input_vector") - col("mean_score")


def _logsumexp_scores(
    inputs: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute ln(sum(exp(score))) for each input. Consecutive duplicates are scored only once."""
    is_first = _is_run_start(inputs)
    inputs = inputs[is_first]
    max_offset = offsets.max()
    left = np.column_stack([inputs, np.ones(len(inputs))])
    right = np.vstack([labels.T, offsets - max_offset])
    dot_bounds = np.sqrt(
        rowwise_dot(inputs, inputs) * rowwise_dot(labels, labels).max()
    )
    log_sums = np.full(len(inputs), max_offset)
    for block in iter_row_blocks(len(inputs), len(labels)):
        scores = left[block] @ right
        if dot_bounds[block].max() < _SAFE_EXPONENT:
            log_sums[block] += np.log(np.exp(scores, out=scores).sum(axis=1))
        else:
            log_sums[block] += softmax_rows(scores)[1]
    return log_sums[np.cumsum(is_first) - 1]


def _pooled_logsumexp_scores(
    inputs: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute ``_logsumexp_scores`` per ``offsets`` column, with one exp() per input and label."""
    is_first = _is_run_start(inputs)
    inputs, max_offsets = inputs[is_first], offsets.max(axis=0)
    dot_bounds = np.sqrt(
        rowwise_dot(inputs, inputs) * rowwise_dot(labels, labels).max()
    )
    is_safe = dot_bounds < _SAFE_SINGLE_EXPONENT
    log_sums = np.empty((len(inputs), len(max_offsets)))

    left, right, weights = (
        matrix.astype(np.float32)
        for matrix in (inputs[is_safe], labels, np.exp(offsets - max_offsets))
    )
    sums = np.zeros((len(left), len(max_offsets)))
    for block in iter_row_blocks(len(left), 4 * _LABELS_PER_SUM):
        for start in range(0, len(right), _LABELS_PER_SUM):
            label_block = slice(start, start + _LABELS_PER_SUM)
            scores = left[block] @ right[label_block].T
            sums[block] += np.exp(scores, out=scores) @ weights[label_block]
    log_sums[is_safe] = max_offsets + np.log(sums)

    if not is_safe.all():
        for panel, panel_offsets in enumerate(offsets.T):
            in_panel = panel_offsets > -np.inf
            log_sums[~is_safe, panel] = _logsumexp_scores(
                inputs[~is_safe], labels[in_panel], panel_offsets[in_panel]
            )
    return log_sums[np.cumsum(is_first) - 1]


def _is_run_start(inputs: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of identical rows."""
    is_first = np.ones(len(inputs), dtype=bool)
    is_first[1:] = (inputs[1:] != inputs[:-1]).any(axis=1)
    return is_first


def _run_newton_steps(
    targets: np.ndarray,
    l2_weights: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Run Newton steps using the Hessian at zero.

    A step that does not reduce a row's loss is rejected, and that row's step size is halved.
    """
    labels, offsets = labels.astype(np.float32), offsets.astype(np.float32)

    def compute_loss_and_gradient(inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probabilities, log_sums = softmax_rows(
            inputs.astype(np.float32) @ labels.T + offsets
        )
        losses = log_sums + rowwise_dot(inputs, 0.5 * l2_weights * inputs - targets)
        return losses, probabilities @ labels - targets + l2_weights * inputs

    [prior], _ = softmax_rows(offsets[None, :].astype(np.float64))
    centered = labels - prior @ labels
    eigvals, eigvecs = np.linalg.eigh((centered.T * prior) @ centered)

    inputs = np.zeros_like(targets)
    step_sizes = np.ones((len(targets), 1))
    losses, gradients = compute_loss_and_gradient(inputs)
    for _ in range(iterations):
        trial = (
            inputs
            - step_sizes
            * ((gradients @ eigvecs) / (np.abs(eigvals) + l2_weights))
            @ eigvecs.T
        )
        trial_losses, trial_gradients = compute_loss_and_gradient(trial)
        improved = trial_losses < losses
        inputs[improved], losses[improved] = trial[improved], trial_losses[improved]
        gradients[improved] = trial_gradients[improved]
        step_sizes[~improved] *= 0.5
    return inputs
