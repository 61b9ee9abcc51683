"""Distributed connected components for graphs too large for a single machine.

Two steps alternate until every component is a star around its smallest node (after Kiveris et al.,
2014, "Connected Components in MapReduce and Beyond"). Each task contracts its local edges, then
each edge's smaller endpoint is replaced with its parent (pointer jumping). Neither step adds edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from pairscope.runtime.workspace import ScratchSpace

_MAX_BUFFERED_EDGES = 1 << 21
_STAR_EDGES_SCHEMA = "node long, root long, own boolean"


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two id columns in either order; self-loops and duplicates are allowed. The result
    is materialised in ``scratch``.
    """
    src, dst = edges.columns
    previous = scratch.keep(
        edges.select(greatest(src, dst), least(src, dst)).toDF("node", "root")
    )
    # Contract before the first shuffle so that a high-degree node has only one edge per task.
    edges = previous.mapInArrow(_contract_partition_edges, _STAR_EDGES_SCHEMA)
    while True:
        partitioned = (
            edges.select("node", "root")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        stars = scratch.keep(
            partitioned.mapInArrow(_contract_partition_edges, _STAR_EDGES_SCHEMA)
        )
        scratch.discard(previous)
        if _has_converged(stars):
            return stars.select("node", "root")
        # Both sides are materialised, so Spark can split a partition skewed by a large star.
        parents = stars.filter("own").select(
            col("node").alias("root"), col("root").alias("up")
        )
        edges = stars.join(parents.hint("merge"), "root", "left")
        edges = edges.withColumn("root", coalesce("up", "root"))
        previous = stars


def _has_converged(stars: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = stars.select(posexplode(array("root", "node")).alias("is_child", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0


def _contract_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, buffering a bounded number of edges at a time."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_EDGES:
            yield _build_star_edges(pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer))


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    """Link each node to its smallest connected node. ``own`` flags source nodes of ``edges``."""
    ids, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["root"].to_numpy()], return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    roots = local_connected_components(len(ids), src, dst)
    is_source = np.bincount(src, minlength=len(ids)) > 0
    return pa.record_batch({"node": ids, "root": ids[roots], "own": is_source}).filter(
        ids != ids[roots]
    )


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute connected components in memory using root hooking and pointer jumping."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
