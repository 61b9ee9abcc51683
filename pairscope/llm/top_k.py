"""Exact top-k search by inner product, with block-max pruning.

Candidates are partitioned into segments, and each segment into small blocks that store the maximum
and minimum of every term (dimension). Summed over a query's terms, these give an upper bound on the
scores in a block. A query scores blocks in descending order of that bound and stops when the next
bound is below its k-th score (Mallia et al., 2024, "Faster Learned Sparse Retrieval with Block-Max
Pruning").

Neither side is broadcast. A task gets one segment and one group of queries, both of bounded size,
and returns k rows per query.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from pairscope.llm.batches import find_run_offsets
from pairscope.runtime.sizing import choose_partition_count

_LONG = np.iinfo(np.int64)
_NO_ENTRIES = np.empty((3, 0), dtype=np.int64)
_MAX_BUFFERED_BOUNDS = 1 << 20


def quantize(
    vectors: DataFrame, vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """Quantize each component x to floor(scale * x), as a long.

    Rows whose vector is null, or contains a null or non-finite component, are dropped.
    """
    is_finite = forall(vector_col, lambda x: F.abs(x) < float("inf"))
    quantized = transform(vector_col, lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_finite).withColumn(vector_col, quantized)


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 32,
    task_rows: int = 1 << 15,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as query_id, rank, vec_id and score.

    Vectors are arrays of integers; missing and null components count as 0. Ties go to the smaller
    id. Scores are exact, but clamped to the range of a long. Rows with a null id or vector are
    dropped, and other columns are ignored. Duplicate candidates are ranked separately, while
    queries are deduplicated by id, keeping the greatest vector. If either table is empty, so is the
    result. A task holds about ``task_rows`` rows from each side.
    """
    spark = candidates.sparkSession
    columns = col(id_col).cast("long").alias("id"), col(vector_col).cast(
        "array<long>"
    ).alias("vector")
    unique_queries = (
        queries.select(*columns)
        .dropna()
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    valid_candidates = candidates.select(*columns).dropna()
    n_groups = max(1, -(-queries.count() // task_rows))
    n_segments = max(
        spark.sparkContext.defaultParallelism, -(-candidates.count() // task_rows)
    )

    def bucket_and_replicate(
        rows: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        return (
            rows.withColumn(bucket_col, pmod(xxhash64("id"), n_buckets))
            .withColumn(
                replica_col, explode(sequence(lit(0), lit(n_replicas - 1).cast("long")))
            )
            .repartition(
                choose_partition_count(spark, 4 * n_groups * n_segments),
                "group",
                "segment",
            )
            .groupBy("group", "segment")
        )

    def search_cogroup(query_group: pa.Table, segment: pa.Table) -> pa.Table:
        return search_segment(query_group, segment, k, skip_own_id, block_rows)

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        bucket_and_replicate(unique_queries, "group", n_groups, "segment", n_segments)
        .cogroup(
            bucket_and_replicate(
                valid_candidates, "segment", n_segments, "group", n_groups
            )
        )
        .applyInArrow(search_cogroup, "query_id long, vec_id long, score long")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def search_segment(
    queries: pa.Table, segment: pa.Table, k: int, skip_own_id: bool, block_rows: int
) -> pa.Table:
    """Index one segment and return its top ``k`` rows for each query."""
    results = [_NO_ENTRIES]
    if len(queries) and len(segment):
        query_matrix, candidate_matrix = _to_exact_matrices(
            queries["vector"], segment["vector"]
        )
        index = BlockIndex(segment["id"].to_numpy(), candidate_matrix, block_rows)
        query_ids = queries["id"].to_numpy()
        batch_size = max(1, _MAX_BUFFERED_BOUNDS // max(index.n_blocks, block_rows))
        for start in range(0, len(query_matrix), batch_size):
            batch = slice(start, start + batch_size)
            results.append(
                index.search(query_ids[batch], query_matrix[batch], k, skip_own_id)
            )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


class BlockIndex:
    """Blocks of rows with per-term minima and maxima. A block's rows are its forward index.

    Rows are sorted by their largest-magnitude term to keep each block's bounds tight.
    """

    def __init__(self, ids: np.ndarray, rows: np.ndarray, block_rows: int) -> None:
        dominant_terms = np.abs(rows).argmax(axis=1)
        order = np.lexsort(
            (ids, rows[np.arange(len(rows)), dominant_terms] > 0, dominant_terms)
        )
        rows, starts = rows[order], np.arange(0, len(rows), block_rows)
        self._ids = np.split(ids[order], starts[1:])
        self._forward = np.split(rows, starts[1:])
        self._maxima = np.maximum.reduceat(rows, starts).T
        self._minima = np.minimum.reduceat(rows, starts).T
        self.n_blocks = len(starts)
        self.n_blocks_scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, skip_own_id: bool
    ) -> np.ndarray:
        """Return the query ids, row ids and scores of each query's top ``k`` rows.

        Queries run in lockstep, each in its own block order, and the number of blocks doubles at
        every step. All queries that reach a block in the same step share one matrix product.
        """
        bounds = _clip_to_long(
            queries.clip(min=0) @ self._maxima + queries.clip(max=0) @ self._minima
        )
        block_order = np.argsort(~bounds, axis=1)
        top_k = _TopKBuffer(len(queries), k)
        for step in range(self.n_blocks.bit_length()):
            step_blocks = block_order[:, (1 << step) - 1 : (2 << step) - 1]
            # A block whose bound equals the k-th score may still contain a tie with a smaller id.
            should_score = (
                np.take_along_axis(bounds, step_blocks, axis=1)
                >= top_k.last_scores[:, None]
            )
            if not should_score.any():
                break
            block_hits = self._scored(
                np.nonzero(should_score)[0], step_blocks[should_score], queries, top_k
            )
            hits = np.hstack([_NO_ENTRIES, *block_hits])
            top_k.add(hits[:, query_ids[hits[0]] != hits[1]] if skip_own_id else hits)
        return np.vstack([query_ids[top_k.entries[0]], top_k.entries[1:]])

    def _scored(
        self,
        query_indices: np.ndarray,
        blocks: np.ndarray,
        queries: np.ndarray,
        top_k: _TopKBuffer,
    ) -> Iterator[np.ndarray]:
        """Score (query, block) pairs and yield the rows that qualify for the query's top k."""
        self.n_blocks_scored += len(blocks)
        order = np.argsort(blocks)
        query_indices = query_indices[order]
        blocks = blocks[order]
        for start, end in pairwise(find_run_offsets(blocks).tolist()):
            block_queries = query_indices[start:end]
            ids = self._ids[blocks[start]]
            scores = _clip_to_long(
                queries[block_queries] @ self._forward[blocks[start]].T
            )
            rows, columns = np.nonzero(scores >= top_k.last_scores[block_queries, None])
            if len(rows):
                block_queries = block_queries[rows]
                ids = ids[columns]
                scores = scores[rows, columns]
                qualifies = (scores > top_k.last_scores[block_queries]) | (
                    ids <= top_k.last_ids[block_queries]
                )
                yield np.stack([block_queries, ids, scores])[:, qualifies]


class _TopKBuffer:
    """Running top-k ``entries`` of (query index, id, score), and each query's k-th id and score."""

    def __init__(self, n_queries: int, k: int) -> None:
        self.entries, self._k = _NO_ENTRIES, k
        self.last_scores = np.full(n_queries, _LONG.min)
        self.last_ids = np.full(n_queries, _LONG.max)

    def add(self, hits: np.ndarray) -> None:
        query_indices, ids, scores = merged = np.hstack([self.entries, hits])
        merged = merged[:, np.lexsort((ids, ~scores, query_indices))]
        ranks = np.arange(1, merged.shape[1] + 1) - np.searchsorted(
            merged[0], merged[0]
        )
        self.entries, (filled_queries, ids, scores) = (
            merged[:, ranks <= self._k],
            merged[:, ranks == self._k],
        )
        self.last_ids[filled_queries], self.last_scores[filled_queries] = ids, scores


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Build equal-width matrices in the fastest dtype that keeps their dot products exact."""
    column_lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(lengths.max()) for lengths in column_lengths))
    matrices, score_bound = [], width
    for column, lengths in zip(columns, column_lengths):
        matrix = np.zeros((len(column), width), dtype=np.int64)
        is_present = np.arange(width) < lengths[:, None]
        matrix[is_present] = pc.list_flatten(column).fill_null(0).to_numpy()
        score_bound *= max(int(matrix.max()), -int(matrix.min()))
        matrices.append(matrix)
    dtype = (
        np.float64
        if score_bound <= 2**53
        else np.int64 if score_bound <= _LONG.max else object
    )
    return [matrix.astype(dtype) for matrix in matrices]


def _clip_to_long(values: np.ndarray) -> np.ndarray:
    return (
        values.clip(_LONG.min, _LONG.max) if values.dtype == object else values
    ).astype(int)
