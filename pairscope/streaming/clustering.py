"""Streaming clustering jobs for incoming embedding files."""

from __future__ import annotations

import logging
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pairscope.functions.matrices import to_matrix
from pairscope.operators.clustering.assignment import assign_points
from pairscope.operators.clustering.centers import EUCLIDEAN, Centers, is_valid_point
from pairscope.operators.clustering.points import PointSet
from pairscope.operators.clustering.store import load_centers
from pairscope.sources.batch_table import BatchTable
from pairscope.sources.snapshots import SnapshotSeries, iter_snapshots_newest_first
from pairscope.sources.vector_files import parse_vector_lines
from pairscope.streaming.base import StreamJob

log = logging.getLogger(__name__)


class ClusterAssignmentJob(StreamJob):
    """Assign vectors to clusters with a saved model, quarantining invalid ones in ``set_aside``."""

    def __init__(self, spark: SparkSession, output: str, model_dir: str) -> None:
        super().__init__(spark, output)
        self._model = load_centers(spark, model_dir)
        self._labelled = BatchTable(spark, f"{output}/labelled")
        self._set_aside = BatchTable(spark, f"{output}/set_aside")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_vector_lines(batch_df, self._model.dim)
        invalid_df = parsed_df.filter(
            ~is_valid_point("vector", self._model.dim, self._model.metric)
        )
        self._set_aside.append(invalid_df.select("file_name", "line"), batch_id)
        assigned_df = assign_points(parsed_df, self._model)
        self._labelled.append(
            assigned_df.select("file_name", "site", "cluster", "distance"), batch_id
        )

    def result(self) -> DataFrame:
        return self._labelled.read(
            "file_name string, site string, cluster bigint, distance double"
        )


class StreamingKMeansJob(StreamJob):
    """Single-pass Euclidean k-means that assigns points using the centers at the start of a batch.

    Each center is the running mean of its assigned points. The model is saved after each batch to
    ``model/batch=<id>``, and each run retains its latest ``keep_models`` versions. Invalid lines
    are quarantined in ``set_aside``.
    """

    def __init__(
        self, spark: SparkSession, output: str, start: Centers, keep_models: int = 3
    ) -> None:
        super().__init__(spark, output)
        self._start = start
        self._models = SnapshotSeries(spark, keep_models)
        self._set_aside = BatchTable(spark, f"{output}/set_aside")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, model, sizes = self._latest()
        if last_batch_id >= batch_id or len(model) == 0:
            return
        parsed_df = parse_vector_lines(batch_df, model.dim)
        with PointSet(parsed_df, model.dim, EUCLIDEAN) as points:
            batch_totals = points.totals({0: model.vectors})[0]
        has_new_points = batch_totals.sizes > 0
        vectors = model.vectors.copy()
        sums = vectors * sizes[:, None] + batch_totals.sums
        sizes = sizes + batch_totals.sizes
        vectors[has_new_points] = sums[has_new_points] / sizes[has_new_points, None]

        invalid_df = parsed_df.filter("NOT valid").select("file_name", "line")
        n_invalid = self._set_aside.append(invalid_df, batch_id).count()
        centers_df = replace(model, vectors=vectors).to_frame(
            self.spark, n_points=sizes
        )
        self._models.save(
            f"{self.output}/model/batch={batch_id}", {"centers": centers_df.coalesce(1)}
        )
        log.info(
            "batch %d: %d points, %d invalid lines", batch_id, points.count, n_invalid
        )

    def result(self) -> DataFrame:
        _, model, sizes = self._latest()
        total_points = np.full(len(model), sizes.sum())
        centers_df = model.to_frame(
            self.spark, n_points=sizes, total_points=total_points
        )
        return centers_df.select("cluster", "n_points", "total_points", "center")

    def _latest(self) -> tuple[int, Centers, np.ndarray]:
        """Return the batch ID, centers and cluster sizes of the latest saved model."""
        batch_id, snapshot = next(
            iter_snapshots_newest_first(self.spark, f"{self.output}/model", "batch"),
            (-1, None),
        )
        if snapshot is None:
            return batch_id, self._start, np.zeros(len(self._start), dtype=np.int64)
        centers_table = snapshot.table("centers").toArrow().sort_by("cluster")
        model = replace(
            self._start, vectors=to_matrix(centers_table["center"], self._start.dim)
        )
        return batch_id, model, centers_table["n_points"].to_numpy()
