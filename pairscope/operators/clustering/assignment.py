"""Apply k-means models to a table of vectors. Cluster assignment does not shuffle the vectors."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, when

from pairscope.functions.matrices import sum_by_key
from pairscope.operators.clustering.centers import (
    Centers,
    check_broadcast_size,
    is_valid_point,
    to_points,
)
from pairscope.operators.clustering.search import nearest
from pairscope.runtime.sizing import repartition_small_input

_NEAREST_SCHEMA = "struct<cluster: bigint, distance: double>"
_CLUSTER_STATS_SCHEMA = "k bigint, cluster bigint, n_points bigint, cost double"


def broadcast_centers(spark: SparkSession, models: Mapping[int, Centers]) -> Broadcast:
    """Check the size limit, then broadcast each model's cluster ids and centers."""
    check_broadcast_size({k: model.vectors for k, model in models.items()})
    return spark.sparkContext.broadcast(
        {k: (m.numbers, m.vectors) for k, m in models.items()}
    )


def nearest_center(spark: SparkSession, vector_col: str, model: Centers) -> Column:
    """Return a struct of the nearest ``cluster`` and its ``distance``; ties go to the lowest id.

    The result is null if the vector is invalid for the model's metric or the model is empty.
    """
    if len(model) == 0:
        return lit(None).cast(_NEAREST_SCHEMA)
    broadcast = broadcast_centers(spark, {0: model})
    dim = model.dim
    metric = model.metric

    @arrow_udf(_NEAREST_SCHEMA)
    def find_nearest(vectors: pa.Array) -> pa.Array:
        cluster_ids, centers = broadcast.value[0]
        center_indices, distances = nearest(
            to_points(vectors, dim, metric), centers, metric
        )
        assignments = pa.StructArray.from_arrays(
            [cluster_ids[center_indices], distances], ["cluster", "distance"]
        )
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        return assignments.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return find_nearest(when(is_valid_point(vector_col, dim, metric), col(vector_col)))


def assign_clusters(
    df: DataFrame, model: Centers, vector_col: str = "vector"
) -> DataFrame:
    """Add the ``cluster`` and ``distance`` columns from ``nearest_center`` to every row."""
    assignment = nearest_center(df.sparkSession, vector_col, model)
    return df.withColumn("_nearest", assignment).select(*df.columns, "_nearest.*")


def assign_points(
    df: DataFrame, model: Centers, vector_col: str = "vector"
) -> DataFrame:
    """Like ``assign_clusters``, but drop rows that cannot be assigned to a cluster."""
    is_assignable = is_valid_point(vector_col, model.dim, model.metric) & lit(
        len(model) > 0
    )
    return assign_clusters(df.filter(is_assignable), model, vector_col)


def compute_cluster_stats(
    df: DataFrame, models: Mapping[int, Centers], vector_col: str = "vector"
) -> DataFrame:
    """Compute ``n_points`` and ``cost`` (total distance) for each ``cluster`` of each model ``k``.

    All models are evaluated in one pass and must have the same dimension and metric. An empty
    cluster gets a row of zeros.
    """
    spark = df.sparkSession
    if not models:
        return spark.createDataFrame([], _CLUSTER_STATS_SCHEMA)
    first_model = next(iter(models.values()))
    broadcast = broadcast_centers(spark, models)
    dim = first_model.dim
    metric = first_model.metric

    def build_stats_batch(
        k: int, cluster_ids: np.ndarray, totals: np.ndarray
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(cluster_ids), k),
            cluster_ids,
            totals[:, 0].astype(np.int64),
            totals[:, 1],
        ]
        return pa.record_batch(columns, ["k", "cluster", "n_points", "cost"])

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_points(batch.column(0), dim, metric)
            for k, (cluster_ids, centers) in broadcast.value.items():
                center_indices, distances = nearest(points, centers, metric)
                used_indices, totals = sum_by_key(
                    center_indices,
                    np.column_stack([np.ones_like(distances), distances]),
                )
                yield build_stats_batch(k, cluster_ids[used_indices], totals)

    points = repartition_small_input(
        df.filter(is_valid_point(vector_col, dim, metric)).select(vector_col)
    )
    zero_stats = [
        build_stats_batch(k, model.numbers, np.zeros((len(model), 2)))
        for k, model in models.items()
    ]
    return (
        points.mapInArrow(compute_partial_stats, _CLUSTER_STATS_SCHEMA)
        .union(spark.createDataFrame(pa.Table.from_batches(zero_stats)))
        .groupBy("k", "cluster")
        .agg(F.sum("n_points").alias("n_points"), F.sum("cost").alias("cost"))
    )
