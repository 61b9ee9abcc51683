"""Cache points for the repeated passes of k-means fitting."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import FloatType, StructType

from pairscope.functions.matrices import to_matrix
from pairscope.operators.clustering.centers import (
    check_broadcast_size,
    is_valid_point,
    scale_for_metric,
)
from pairscope.operators.clustering.search import nearest
from pairscope.operators.clustering.totals import (
    SLABS_SCHEMA,
    ClusterTotals,
    MultiModelTotals,
    totals_bytes,
)
from pairscope.runtime.sizing import repartition_small_input

_BLOCKS_SCHEMA = "points binary, weights binary"

_VALUES_PER_BLOCK = 1 << 17


class PointBlock(NamedTuple):
    """A block of points scaled for their metric, with their weights and the source row."""

    points: np.ndarray
    weights: np.ndarray
    row: dict[str, pa.Scalar]


class PointSet:
    """The valid vectors of a table, cached on the executors as dense ``blocks``.

    A pass reads each block once for all models and returns only aggregates, whose size depends on
    the models alone. The cache keeps its lineage, so a lost block is recomputed.
    Use as a context manager to unpersist the blocks on exit.
    """

    def __init__(
        self,
        rows: DataFrame,
        dim: int,
        metric: str,
        vector: str = "vector",
        weight: str | None = None,
    ) -> None:
        self.spark = rows.sparkSession
        self.dim = dim
        self.metric = metric
        # Blocks keep the input precision, which halves the bytes read per pass for float32 vectors.
        is_float32 = isinstance(rows.schema[vector].dataType.elementType, FloatType)
        self._dtype = dtype = np.float32 if is_float32 else np.float64
        self.block_size = block_size = max(1, _VALUES_PER_BLOCK // dim)

        def serialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in (
                    batch.slice(start, block_size)
                    for start in range(0, len(batch), block_size)
                ):
                    points = to_matrix(block[0], dim, dtype)
                    weights = block[1].to_numpy()
                    serialized = {
                        "points": [points.tobytes()],
                        "weights": [weights.tobytes()],
                    }
                    yield pa.record_batch(serialized)

        weights = col(weight).cast("double") if weight else lit(1.0)
        valid_rows = rows.where(is_valid_point(vector, dim, metric) & (weights > 0))
        valid_rows = repartition_small_input(
            valid_rows.select(vector, weights.alias("weight"))
        )
        self.blocks = valid_rows.mapInArrow(serialize_blocks, _BLOCKS_SCHEMA).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        block_stats = self.blocks.select(length("weights"), spark_partition_id()).toDF(
            "n", "task"
        )
        weight_bytes, max_partition_id = block_stats.agg(
            F.sum("n"), F.max("task")
        ).first()
        self.count: int = (weight_bytes or 0) // 8
        self.n_tasks: int = (max_partition_id or 0) + 1

    def __enter__(self) -> PointSet:
        return self

    def __exit__(self, *_: object) -> None:
        self.blocks.unpersist()

    def totals(
        self, models: Mapping[int, np.ndarray], with_sums: bool = True
    ) -> dict[int, ClusterTotals]:
        """Assign every point to its nearest center in each model, and aggregate by cluster."""
        if not models:
            return {}
        check_broadcast_size(models)
        n_centers = {k: len(centers) for k, centers in models.items()}
        metric = self.metric
        dim = self.dim if with_sums else 0

        def aggregate_partition(
            blocks: Iterator[PointBlock], models: Mapping[int, np.ndarray]
        ) -> Iterator[dict]:
            partial_totals = MultiModelTotals(n_centers, dim)
            for points, weights, _ in blocks:
                for k, centers in models.items():
                    center_indices, distances = nearest(points, centers, metric)
                    partial_totals.add(k, center_indices, points, weights, distances)
            return partial_totals.slabs()

        max_bytes = totals_bytes(self.count * len(models), dim)
        with self.scan(aggregate_partition, dict(models), SLABS_SCHEMA) as slabs:
            return MultiModelTotals(n_centers, dim).gather(
                slabs, self.n_tasks, max_bytes
            )

    @contextmanager
    def scan(
        self,
        partition_fn: Callable[[Iterator[PointBlock], Any], Iterable[dict]],
        broadcast_value: Any,
        schema: str,
        blocks: DataFrame | None = None,
    ) -> Iterator[DataFrame]:
        """Apply ``partition_fn`` to each partition's blocks and yield the resulting DataFrame.

        The result is only valid inside the ``with`` block. ``broadcast_value`` is broadcast to the
        tasks, so the caller must check its size, and it must hold only plain Python and NumPy
        values. ``blocks`` may be a copy of the cached blocks with extra columns.
        """
        broadcast = self.spark.sparkContext.broadcast(broadcast_value)
        spark_schema = StructType.fromDDL(schema)
        dim = self.dim
        metric = self.metric
        dtype = self._dtype
        arrow_schema = to_arrow_schema(spark_schema)

        def deserialize_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[PointBlock]:
            for batch in batches:
                for i in range(len(batch)):
                    row = {name: batch[name][i] for name in batch.column_names}
                    points = np.frombuffer(row["points"].as_buffer(), dtype).reshape(
                        -1, dim
                    )
                    weights = np.frombuffer(row["weights"].as_buffer())
                    yield PointBlock(scale_for_metric(points, metric), weights, row)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in partition_fn(deserialize_blocks(batches), broadcast.value):
                yield pa.RecordBatch.from_pylist([row], arrow_schema)

        try:
            yield (self.blocks if blocks is None else blocks).mapInArrow(
                process_partition, spark_schema
            )
        finally:
            broadcast.destroy()
