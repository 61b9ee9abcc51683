"""Approximate maximum inner product search: find each query's top items without a cross join.

Items are clustered into about sqrt(n) cells by k-means (an inverted file or IVF index, as in Jegou
et al., 2011), and each query is scored only against its highest-ranked cells. The probe count is
calibrated on the data: one pass computes the exact top items for a fixed-size sample of queries,
and the search probes as many cells as that sample needs to reach the target recall.

Cells are packed into shards of bounded size. A single shard is broadcast. With several, queries are
shuffled to the shards they probe in bounded blocks, so many tasks share the load of a hot cell.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
    zip_with,
)

from pairscope.functions.matrices import iter_row_blocks, rowwise_dot, to_matrix
from pairscope.functions.sampling import seeded_hash
from pairscope.operators.clustering.assignment import assign_clusters
from pairscope.operators.clustering.centers import EUCLIDEAN, Centers, max_centers
from pairscope.operators.clustering.lloyd import refine
from pairscope.operators.clustering.points import PointSet
from pairscope.operators.ordering import top_n_per_group
from pairscope.runtime.sizing import choose_partition_count, repartition_small_input
from pairscope.runtime.workspace import checkpoint

log = logging.getLogger(__name__)

SHARD_BYTES = 32 << 20

_CELL_ITERATIONS = 4
_TRIAL_QUERIES = 1000
# Maximum number of (query, cell) entries in the probe mask at a time, at one byte each.
_MAX_MASK_ENTRIES = 1 << 24
_QUERY_BATCH_SIZE = 1 << 14


@dataclass(frozen=True, eq=False)
class _IvfIndex:
    """IVF cell centers, spreads and sizes, and the minimum cells and items to probe per query.

    Centers are in a space scaled by ``scales``, the RMS of each query dimension, so that items are
    close in that space if queries give them similar scores.
    """

    scales: np.ndarray
    centers: np.ndarray
    spreads: np.ndarray
    sizes: np.ndarray
    top: int
    probes: int = 1

    def promise(
        self, queries: np.ndarray, cells: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return the cell scores: each query's expected maximum score in each cell."""
        scaled = queries / self.scales
        norms = np.sqrt(rowwise_dot(scaled, scaled))
        return scaled @ self.centers[cells].T + np.outer(norms, self.spreads[cells])

    def cutoffs(self, cell_scores: np.ndarray) -> np.ndarray:
        """Return each query's cell score cutoff, covering ``probes`` cells and ``top`` items."""
        ranked_cells = np.argsort(-cell_scores, axis=1)
        required_rank = (np.cumsum(self.sizes[ranked_cells], axis=1) < self.top).sum(
            axis=1
        )
        cutoff_rank = np.clip(required_rank, self.probes - 1, len(self.sizes) - 1)
        rows = np.arange(len(cell_scores))
        # The tolerance absorbs rounding error when a shard recomputes the scores of its own cells.
        return cell_scores[rows, ranked_cells[rows, cutoff_rank]] - 1e-9 * np.abs(
            cell_scores
        ).max(axis=1)

    def cutoffs_for(self, queries: np.ndarray) -> np.ndarray:
        """Compute ``cutoffs`` for any number of queries, in blocks to bound memory use."""
        cutoffs = np.empty(len(queries))
        for block in iter_row_blocks(len(queries), len(self.sizes)):
            cutoffs[block] = self.cutoffs(self.promise(queries[block]))
        return cutoffs


def find_top_matches(
    queries: DataFrame,
    items: DataFrame,
    dim: int,
    top: int,
    recall: float = 0.97,
    seed: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``matches`` per ``query``: up to ``top`` (``score``, ``item``) structs, best first.

    ``queries`` must be unique on ``query`` and ``items`` on ``item``; both need a ``vector`` of
    ``dim`` finite values. Scores are exact. ``recall`` is the approximate fraction of all matches
    that are among their query's true top items.
    """
    queries = queries.select("query", col("vector").cast("array<double>"))
    items = items.select("item", col("vector").cast("array<double>"))
    match_type = (
        f"struct<score: double, item: {items.schema['item'].dataType.simpleString()}>"
    )
    schema = f"query {queries.schema['query'].dataType.simpleString()}, matches array<{match_type}>"

    # Duplicate vectors have identical scores, so keeping `top` of each is enough for any query.
    # Sorting on the hash first avoids comparing vectors that differ.
    dedup_keys = [xxhash64("vector"), "vector"]
    items = checkpoint(top_n_per_group(items, dedup_keys, ["item"], top).drop("rank"))
    query_sample = _sample_vectors(
        queries, "query", "vector", _TRIAL_QUERIES, dim, seed
    )
    key_bytes = octet_length(col("item").cast("string"))
    n_items, mean_key_bytes = items.agg(count("*"), avg(key_bytes)).first()
    if n_items == 0 or len(query_sample) == 0:
        return queries.sparkSession.createDataFrame([], schema)

    cells, items = _build_ivf_index(items, n_items, query_sample, top, seed)
    cells = replace(
        cells, probes=_estimate_n_probes(cells, items, query_sample, recall)
    )
    log.info("probing %d of %d cells per query", cells.probes, len(cells.sizes))
    capacity = max(1, shard_bytes // (8 * dim + math.ceil(mean_key_bytes)))
    if n_items <= capacity:
        return _search_broadcast(queries, items, cells, schema)
    return _search_shards(queries, items, cells, query_sample, capacity, schema)


def explode_ranked_matches(matches: DataFrame) -> DataFrame:
    """Return one row per match, with ``query``, 1-based ``rank``, ``item`` and ``score``."""
    exploded = matches.select("query", posexplode("matches").alias("place", "match"))
    return exploded.select(
        "query", (col("place") + 1).alias("rank"), "match.item", "match.score"
    )


def _sample_vectors(
    rows: DataFrame, key: str, vector: str, n: int, dim: int, seed: int
) -> np.ndarray:
    sample = rows.orderBy(seeded_hash(seed, key), key).limit(n)
    return to_matrix(sample.select(vector).toArrow()[vector], dim)


def _build_ivf_index(
    items: DataFrame, n_items: int, query_sample: np.ndarray, top: int, seed: int
) -> tuple[_IvfIndex, DataFrame]:
    dim = query_sample.shape[1]
    scales = np.sqrt((query_sample**2).mean(axis=0))
    scales = np.maximum(scales, 1e-3 * scales.max()) if scales.any() else np.ones(dim)
    items = items.withColumn(
        "stretched", zip_with("vector", lit(scales), lambda a, b: a * b)
    )

    n_cells = min(math.isqrt(n_items), max_centers(dim))
    initial_centers = Centers.of(
        _sample_vectors(items, "item", "stretched", n_cells, dim, seed + 1)
    )
    with PointSet(items, dim, EUCLIDEAN, "stretched") as points:
        fit = refine(points, initial_centers, _CELL_ITERATIONS)
    # The maximum of n normal scores is about sqrt(2 ln n) standard deviations above their mean.
    sizes = np.maximum(fit.sizes, 1)
    spreads = np.sqrt(fit.costs / sizes / dim * 2 * np.log(sizes))
    assigned = assign_clusters(items, fit.centers, "stretched")
    cells = _IvfIndex(scales, fit.centers.vectors, spreads, fit.sizes, top)
    return cells, checkpoint(
        assigned.select("item", "vector", col("cluster").alias("cell"))
    )


def _estimate_n_probes(
    cells: _IvfIndex, items: DataFrame, query_sample: np.ndarray, recall: float
) -> int:
    """Return the number of cells to probe to reach ``recall`` on the sampled queries."""
    top = cells.top

    def find_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_k = _TopKBuffer(len(query_sample), top)
        for batch in batches:
            vectors = to_matrix(batch["vector"], query_sample.shape[1])
            top_k.offer(
                np.arange(len(query_sample)),
                query_sample,
                vectors,
                batch["cell"].to_numpy(),
            )
        counts, scores, cell_ids = top_k.result()
        query_indices = np.repeat(np.arange(len(query_sample)), counts)
        yield pa.record_batch(
            {"query": query_indices, "score": scores, "cell": cell_ids}
        )

    candidates = items.mapInArrow(
        find_partition_top_k, "query bigint, score double, cell bigint"
    )
    ground_truth = top_n_per_group(
        candidates, ["query"], [desc("score"), "cell"], top
    ).toArrow()
    cell_ranks = np.argsort(np.argsort(-cells.promise(query_sample), axis=1), axis=1)
    required_probes = (
        cell_ranks[ground_truth["query"].to_numpy(), ground_truth["cell"].to_numpy()]
        + 1
    )
    return int(np.quantile(required_probes, recall, method="higher"))


def _search_broadcast(
    queries: DataFrame, items: DataFrame, cells: _IvfIndex, schema: str
) -> DataFrame:
    broadcast_items = queries.sparkSession.sparkContext.broadcast(
        items.toArrow().combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], len(cells.scales))
            matches = _search(
                vectors, cells.cutoffs_for(vectors), broadcast_items.value, cells
            )
            yield pa.record_batch({"query": batch["query"], "matches": matches})

    return repartition_small_input(queries).mapInArrow(search_partition, schema)


def _search_shards(
    queries: DataFrame,
    items: DataFrame,
    cells: _IvfIndex,
    query_sample: np.ndarray,
    capacity: int,
    schema: str,
) -> DataFrame:
    """Score each shard's items against the queries that probe it, both in bounded blocks.

    A shard is a contiguous range of cells. Its items are split into slices and its queries into
    blocks, and each task scores one block against one slice. Only the slice is buffered in memory;
    the queries are streamed.
    """
    dim = len(cells.scales)
    partition_keys = ("shard", "block", "slice")
    _, shard_starts, cell_to_shard = np.unique(
        (np.cumsum(cells.sizes) - cells.sizes) // capacity,
        return_index=True,
        return_inverse=True,
    )

    def find_probed_shards(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cell_scores = cells.promise(vectors)
        cutoffs = cells.cutoffs(cell_scores)
        return (
            np.logical_or.reduceat(
                cell_scores >= cutoffs[:, None], shard_starts, axis=1
            ),
            cutoffs,
        )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_row_blocks(len(batch), len(cells.sizes)):
                probe_mask, cutoffs = find_probed_shards(
                    to_matrix(batch["vector"][block], dim)
                )
                rows, shards = np.nonzero(probe_mask)
                routed = (
                    batch[block].take(rows).append_column("shard", pa.array(shards))
                )
                yield routed.append_column("cutoff", pa.array(cutoffs[rows]))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, runs in itertools.groupby(
            _iter_key_runs(batches, [*partition_keys, "asks"]), lambda run: run[0][:-1]
        ):
            item_batches = []
            for (*_, is_query), rows in runs:
                if not is_query:
                    item_batches.append(rows.select(["item", "vector", "cell"]))
                elif item_batches:
                    item_table = pa.Table.from_batches(item_batches).combine_chunks()
                    item_batches = item_table.to_batches()
                    vectors = to_matrix(rows["vector"], dim)
                    matches = _search(
                        vectors, rows["cutoff"].to_numpy(), item_table, cells
                    )
                    yield pa.record_batch({"query": rows["query"], "matches": matches})

    # Adding 3 to the observed count gives a safe upper bound for shards the sample rarely probes.
    probe_rates = np.minimum(
        (find_probed_shards(query_sample)[0].sum(axis=0) + 3) / len(query_sample), 1.0
    )
    n_blocks = np.ceil(probe_rates * queries.count() / capacity).astype(np.int64)
    n_slices = np.maximum(np.add.reduceat(cells.sizes, shard_starts) // capacity, 1)
    n_blocks_col = lit(n_blocks)[col("shard")]
    n_slices_col = lit(n_slices)[col("shard")]

    routed_schema = f"{queries.schema.toDDL()}, shard bigint, cutoff double"
    routed_queries = (
        repartition_small_input(queries)
        .mapInArrow(route_queries, routed_schema)
        .withColumn("block", pmod(xxhash64("query"), n_blocks_col))
        .withColumn("slice", explode(sequence(lit(0), n_slices_col - 1)))
    )
    sharded_items = (
        items.withColumn("shard", lit(cell_to_shard)[col("cell")])
        .withColumn("slice", pmod(xxhash64("item"), n_slices_col))
        .withColumn("block", explode(sequence(lit(0), n_blocks_col - 1)))
    )
    n_partitions = choose_partition_count(
        queries.sparkSession, int((n_blocks * n_slices).sum())
    )
    partial_matches = (
        routed_queries.withColumn("asks", lit(1))
        .unionByName(sharded_items.withColumn("asks", lit(0)), allowMissingColumns=True)
        .repartition(n_partitions, *partition_keys)
        .sortWithinPartitions(*partition_keys, "asks")
        .mapInArrow(search_partition, schema)
    )
    top_matches = F.slice(
        sort_array(flatten(collect_list("matches")), asc=False), 1, cells.top
    )
    return partial_matches.groupBy("query").agg(top_matches.alias("matches"))


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], columns: list[str]
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split sorted rows into bounded runs with equal integer keys, yielding ``(key, rows)``."""
    for batch in batches:
        for offset in range(0, len(batch), _QUERY_BATCH_SIZE):
            rows = batch.slice(offset, _QUERY_BATCH_SIZE)
            keys = np.column_stack([rows[name] for name in columns])
            run_starts = np.flatnonzero(np.diff(keys, axis=0).any(axis=1)) + 1
            for start, end in itertools.pairwise([0, *run_starts.tolist(), len(rows)]):
                yield keys[start].tolist(), rows[start:end]


def _search(
    queries: np.ndarray, cutoffs: np.ndarray, items: pa.Table, cells: _IvfIndex
) -> pa.Array:
    """Return each query's top matches among the ``items`` in the cells it probes."""
    [item_batch] = items.combine_chunks().to_batches()
    # Use a zero-copy view to avoid copying all item vectors for every batch of queries.
    vectors = item_batch["vector"].flatten().to_numpy().reshape(len(items), -1)
    item_cells = item_batch["cell"].to_numpy()
    cell_ids = np.unique(item_cells)
    top_k = _TopKBuffer(len(queries), cells.top)
    chunk_size = max(1, _MAX_MASK_ENTRIES // max(len(queries), 1))
    for cell_chunk in (
        cell_ids[start : start + chunk_size]
        for start in range(0, len(cell_ids), chunk_size)
    ):
        probe_mask = np.empty((len(cell_chunk), len(queries)), dtype=bool)
        for block in iter_row_blocks(
            len(queries), max(len(cell_chunk), queries.shape[1])
        ):
            probe_mask[:, block] = (
                cells.promise(queries[block], cell_chunk) >= cutoffs[block, None]
            ).T
        for cell, query_mask in zip(cell_chunk, probe_mask, strict=True):
            members = np.flatnonzero(item_cells == cell)
            top_k.offer(np.flatnonzero(query_mask), queries, vectors[members], members)
    counts, scores, item_indices = top_k.result()
    item_keys = item_batch["item"].take(item_indices)
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    matches = pa.StructArray.from_arrays([scores, item_keys], ["score", "item"])
    return pa.ListArray.from_arrays(offsets, matches)


class _TopKBuffer:
    """Running top-k scores for each query, with an integer tag per score."""

    def __init__(self, n_queries: int, top: int) -> None:
        self._scores = np.full((n_queries, top), -np.inf)
        self._tags = np.full((n_queries, top), -1)

    def offer(
        self, rows: np.ndarray, queries: np.ndarray, items: np.ndarray, tags: np.ndarray
    ) -> None:
        """Score the queries at indices ``rows`` against the tagged items and update their top k."""
        top = self._scores.shape[1]
        for block in iter_row_blocks(len(rows), len(items)):
            scores = queries[rows[block]] @ items.T
            improved = scores.max(axis=1) > self._scores[rows[block]].min(axis=1)
            improved_rows = rows[block][improved]
            all_scores = np.hstack([self._scores[improved_rows], scores[improved]])
            all_tags = np.hstack(
                [self._tags[improved_rows], np.tile(tags, (len(improved_rows), 1))]
            )
            top_indices = np.argpartition(all_scores, -top, axis=1)[:, -top:]
            self._scores[improved_rows] = np.take_along_axis(
                all_scores, top_indices, axis=1
            )
            self._tags[improved_rows] = np.take_along_axis(
                all_tags, top_indices, axis=1
            )

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return match counts per query and flat score and tag arrays, by query and best first."""
        order = np.argsort(-self._scores, axis=1)
        scores, tags = (
            np.take_along_axis(m, order, axis=1) for m in (self._scores, self._tags)
        )
        filled = tags >= 0
        return filled.sum(axis=1), scores[filled], tags[filled]
