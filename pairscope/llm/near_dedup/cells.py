"""Pairwise comparisons within a cell, a bounded subset of one bucket that fits in task memory.

Each comparison takes a table of complete cells and returns at most two rows per input row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pairscope.functions.matrices import from_packed
from pairscope.llm.batches import find_run_offsets, iter_slices
from pairscope.llm.near_dedup.components import local_connected_components
from pairscope.llm.near_dedup.shingles import SKETCH_WORDS, SimilarityConfig

Comparison = Callable[[pa.Table, SimilarityConfig], pa.Table]


def compare_in_cells(
    rows: DataFrame,
    sort_col: str,
    compare: Comparison,
    similarity: SimilarityConfig,
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to the rows of each ``cell``, sorted by ``sort_col``.

    Most cells have only two or three rows, so many cells are batched into each call.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_cell: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*last_cell, batch])
            last_cell_start = find_run_offsets(table["cell"].to_numpy())[-2]
            last_cell = table[last_cell_start:].to_batches()
            if last_cell_start:
                yield from compare(table[:last_cell_start], similarity).to_batches()
        if last_cell:
            yield from compare(
                pa.Table.from_batches(last_cell), similarity
            ).to_batches()

    return (
        rows.repartition("cell")
        .sortWithinPartitions("cell", sort_col)
        .mapInArrow(compare_partition, schema)
    )


def closest_partners(cells: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Find each document's best lower-id and higher-id duplicate candidates within its cell."""
    ids, (sizes, sketches) = cells["doc_id"].to_numpy(), _unpack_sketches(cells)
    partners = np.zeros((2, len(ids)), dtype=np.int64)
    bounds = np.zeros((2, len(ids)))
    for cell in (
        slice(*span)
        for span in pairwise(find_run_offsets(cells["cell"].to_numpy()).tolist())
    ):
        lower_triangle = np.tril(similarity.closeness(sizes, sketches, cell, cell), -1)
        for axis in (0, 1):
            partners[axis, cell] = cell.start + lower_triangle.argmax(axis)
            bounds[axis, cell] = lower_triangle.max(axis)
    candidates = {
        "doc_id": np.tile(ids, 2),
        "partner": ids[partners.ravel()],
        "bound": bounds.ravel(),
    }
    return pa.table(candidates).filter(bounds.ravel() > 0)


def undecided_rows(cells: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the rows that may match a different component on the other side of their cell."""
    has_candidate = np.zeros(len(cells), dtype=bool)
    roots = cells["root"].to_numpy()
    sizes, sketches = _unpack_sketches(cells)
    for left, right in _iter_cell_sides(cells):
        pair_mask = similarity.closeness(sizes, sketches, left, right) > 0
        pair_mask &= roots[left, None] != roots[right]
        has_candidate[left], has_candidate[right] = pair_mask.any(
            axis=1
        ), pair_mask.any(axis=0)
    return cells.select(["cell", "side", "doc_id", "root"]).filter(has_candidate)


def confirmed_links(cells: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare full shingle sets and return a spanning forest of linked components per cell."""
    texts = cells["text"].combine_chunks()
    roots = cells["root"].to_numpy()
    forests = []
    for left, right in _iter_cell_sides(cells):
        cell, n_left = slice(left.start, right.stop), left.stop - left.start
        sets = [
            s
            for chunk in iter_slices(texts[cell])
            for s in similarity.shingle_sets(chunk)
        ]
        rows, columns = np.nonzero(similarity.link_matrix(sets[:n_left], sets[n_left:]))
        ids, indices = np.unique(roots[cell], return_inverse=True)
        new_roots = ids[
            local_connected_components(
                len(ids), indices[rows], indices[n_left + columns]
            )
        ]
        forests.append(np.stack([ids, new_roots])[:, ids != new_roots])
    return pa.table(list(np.hstack(forests)), ["node", "root"])


def _unpack_sketches(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return cells["n_shingles"].to_numpy(), from_packed(
        cells["sketch"], SKETCH_WORDS, np.uint64
    )


def _iter_cell_sides(cells: pa.Table) -> Iterator[tuple[slice, slice]]:
    """Yield the row slices for ``side`` 0 and ``side`` 1 of each cell."""
    sides = cells["side"].to_numpy()
    for start, end in pairwise(find_run_offsets(cells["cell"].to_numpy()).tolist()):
        split = end - int(sides[start:end].sum())
        yield slice(start, split), slice(split, end)
