"""Initialize, save and restore the parameter rows of an embedding model."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, inline, lit, struct, when

from pairscope.functions.matrices import iter_row_blocks, to_vectors
from pairscope.functions.sampling import SPLITMIX_STEP, splitmix64
from pairscope.functions.vectors import is_valid_vector, is_finite
from pairscope.sources.snapshots import (
    TableParts,
    Snapshot,
    iter_snapshots_newest_first,
    get_table_parts,
    save_snapshot,
)

INPUT = "input"
LABEL = "label"
PARAMETERS = "parameters"
PARAMETER_COLUMNS = ("side", "id", "vector", "bias")

EMBEDDING_DIM = 400
# Initial values are drawn uniformly from [-INITIAL_RANGE, INITIAL_RANGE].
INITIAL_RANGE = 0.05


def stack_sides(ip_vectors: DataFrame, site_vectors: DataFrame) -> DataFrame:
    """Union a stored model's IP and site tables into parameter rows with a ``name`` column."""
    inputs = ip_vectors.select(
        lit(INPUT).alias("side"),
        F.col("input_id").alias("id"),
        F.col("ip").alias("name"),
        "vector",
    )
    labels = site_vectors.select(
        lit(LABEL).alias("side"),
        F.col("label_id").alias("id"),
        F.col("site").alias("name"),
        "vector",
        "bias",
    )
    return inputs.unionByName(labels, allowMissingColumns=True)


def explode_sides(input_col: str, label_col: str, output_col: str) -> Column:
    """Explode each pair into an input row and a label row, with ``side`` and ``output_col``."""
    side_cols = ((INPUT, input_col), (LABEL, label_col))
    return inline(
        array(
            *(
                struct(lit(side).alias("side"), F.col(col).alias(output_col))
                for side, col in side_cols
            )
        )
    )


def filter_valid_parameters(parameters: DataFrame, dim: int) -> DataFrame:
    """Keep rows with a vector of ``dim`` finite values and, for labels, a finite bias."""
    has_valid_bias = (F.col("side") == INPUT) | is_finite("bias")
    return parameters.filter(is_valid_vector("vector", dim) & has_valid_bias)


def filter_trainable_parameters(parameters: DataFrame, dim: int) -> DataFrame:
    """Keep valid rows, excluding negative label ids, which the sampler does not support."""
    return filter_valid_parameters(parameters, dim).filter(
        (F.col("side") == INPUT) | (F.col("id") >= 0)
    )


def select_input_parameters(parameters: DataFrame) -> DataFrame:
    """Select the input rows as ``input_id`` and ``input_vector``."""
    return parameters.filter(F.col("side") == INPUT).select(
        F.col("id").alias("input_id"), F.col("vector").alias("input_vector")
    )


def select_label_parameters(parameters: DataFrame) -> DataFrame:
    """Select the label rows as ``label_id``, ``label_vector`` and ``bias``."""
    return parameters.filter(F.col("side") == LABEL).select(
        F.col("id").alias("label_id"),
        F.col("vector").alias("label_vector"),
        F.col("bias").cast("double"),
    )


def get_label_space_size(df: DataFrame) -> int:
    """Return the number of labels the sampler draws from: the maximum ``label_id`` plus one."""
    max_label_id = df.agg(F.max("label_id")).first()[0]
    return 0 if max_label_id is None else max(max_label_id + 1, 0)


def initialize_vectors(
    is_label: np.ndarray, ids: np.ndarray, dim: int, seed: int
) -> np.ndarray:
    """Generate a random initial float32 vector for each row.

    A vector depends only on the seed, side and id, so it is the same regardless of when or where
    the row is initialized.
    """
    stream_seeds = splitmix64(
        np.uint64(2 * seed % (1 << 64)) + is_label.astype(np.uint64)
    )
    row_seeds = splitmix64(stream_seeds + ids.astype(np.uint64))
    increments = np.arange((dim + 1) // 2, dtype=np.uint64) * SPLITMIX_STEP
    vectors = np.empty((len(ids), dim), dtype=np.float32)
    for block in iter_row_blocks(len(ids), 16 * dim):
        # Each 64-bit word gives two signed 32-bit values.
        vectors[block] = splitmix64(row_seeds[block, None] + increments).view(np.int32)[
            :, :dim
        ]
    vectors *= INITIAL_RANGE / (1 << 31)
    return vectors


def initialize_parameters(
    ids: DataFrame, dim: int = EMBEDDING_DIM, seed: int = 0
) -> DataFrame:
    """Add an initial ``vector`` and, for labels, a zero ``bias`` to rows of ``side`` and ``id``."""

    @arrow_udf("array<float>")
    def initialize_udf(is_label: pa.Array, row_ids: pa.Array) -> pa.Array:
        return to_vectors(
            initialize_vectors(np.asarray(is_label), np.asarray(row_ids), dim, seed)
        )

    is_label = F.col("side") == LABEL
    return ids.withColumns(
        {"vector": initialize_udf(is_label, "id"), "bias": when(is_label, 0.0)}
    )


def save_model(
    parameters: TableParts,
    path: str,
    details: Mapping[str, Any] | None = None,
    **tables: DataFrame,
) -> Snapshot:
    """Save the model parameters partitioned by side, along with any additional ``tables``."""
    return save_snapshot(
        get_table_parts(parameters)[0].sparkSession,
        path,
        {PARAMETERS: parameters, **tables},
        details,
        {PARAMETERS: "side"},
    )


def checkpoint_path(checkpoint_dir: str, step: int) -> str:
    """Return the path of the checkpoint for ``step`` under ``checkpoint_dir``."""
    return f"{checkpoint_dir}/step={step}"


def save_checkpoint(
    parameters: DataFrame,
    checkpoint_dir: str,
    step: int,
    details: Mapping[str, Any] | None = None,
    **tables: DataFrame,
) -> Snapshot:
    """Save a checkpoint of the model after ``step`` batches."""
    details = {**(details or {}), "step": step}
    return save_model(
        parameters, checkpoint_path(checkpoint_dir, step), details, **tables
    )


def latest_checkpoint(spark: SparkSession, checkpoint_dir: str) -> Snapshot | None:
    """Return the checkpoint with the highest step, if any. Incomplete checkpoints are skipped."""
    return next(
        (
            snapshot
            for _, snapshot in iter_snapshots_newest_first(
                spark, checkpoint_dir, "step"
            )
        ),
        None,
    )
