"""Per-cluster totals, aggregated within each task and then tree-reduced if too large to collect."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from pairscope.functions.matrices import from_packed, sum_by_key
from pairscope.runtime.sizing import get_shuffle_partitions

# A slab holds the serialized non-zero totals for a bounded range of one model's centers.
SLABS_SCHEMA = "k bigint, slab bigint, totals binary"

_CENTERS_PER_SLAB = 4096
_MAX_FETCH_BYTES = 128 << 20
_FAN_IN = 64

# Column indices of a center's totals. The optional weighted sum of its points comes last.
_POSITION, _SIZE, _WEIGHT, _COST, _SUM = range(5)


class ClusterTotals(NamedTuple):
    """Per-cluster point count, total weight, weighted distance sum and weighted vector sum."""

    sizes: np.ndarray
    weights: np.ndarray
    costs: np.ndarray
    sums: np.ndarray


class MultiModelTotals:
    """Running totals for several models, with ``n_centers`` each and sums of dimension ``dim``."""

    def __init__(self, n_centers: Mapping[int, int], dim: int) -> None:
        self._dim = dim
        self._totals = {
            k: np.zeros((size, _SUM + dim)) for k, size in n_centers.items()
        }

    def add(
        self,
        k: int,
        center_indices: np.ndarray,
        points: np.ndarray,
        weights: np.ndarray,
        distances: np.ndarray | float = 0.0,
    ) -> None:
        """Add points to the clusters at ``center_indices``. A negative weight removes the point."""
        terms = np.zeros((len(points), _SUM + self._dim))
        terms[:, _SIZE], terms[:, _WEIGHT] = np.sign(weights), weights
        terms[:, _COST] = distances * weights
        np.multiply(points[:, : self._dim], weights[:, None], out=terms[:, _SUM:])
        used_indices, sums = sum_by_key(center_indices, terms)
        self._totals[k][used_indices] += sums

    def add_costs(self, k: int, center_indices: np.ndarray, costs: np.ndarray) -> None:
        """Add only costs (weighted distances) to the clusters at ``center_indices``."""
        self._totals[k][:, _COST] += np.bincount(
            center_indices, costs, len(self._totals[k])
        )

    def slabs(self) -> Iterator[dict]:
        """Yield this task's partial totals as rows matching ``SLABS_SCHEMA``."""
        for k, totals in self._totals.items():
            for start in range(0, len(totals), _CENTERS_PER_SLAB):
                used_indices = start + np.flatnonzero(
                    totals[start : start + _CENTERS_PER_SLAB].any(axis=1)
                )
                slab = totals[used_indices]
                slab[:, _POSITION] = used_indices
                yield {"k": k, "slab": start, "totals": slab.tobytes()}

    def gather(
        self, slabs: DataFrame, n_tasks: int, max_bytes: int
    ) -> dict[int, ClusterTotals]:
        """Merge the slabs from ``n_tasks`` tasks and return the totals for each model.

        ``max_bytes`` is an upper bound on the slabs' combined size. The data collected to the
        driver is bounded by the models' size, regardless of the number of tasks.
        """
        width = _SUM + self._dim
        max_task_bytes = sum(t.nbytes for t in self._totals.values())
        while (
            n_tasks > 1 and min(max_bytes, n_tasks * max_task_bytes) > _MAX_FETCH_BYTES
        ):
            n_tasks = math.ceil(n_tasks / _FAN_IN)
            slabs = _tree_reduce_slabs(slabs, n_tasks, width)
        collected = slabs.toArrow()
        for k, slab in zip(
            collected["k"].to_pylist(), collected["totals"], strict=True
        ):
            rows = np.frombuffer(slab.as_buffer()).reshape(-1, width)
            self._totals[k][rows[:, _POSITION].astype(np.int64)] += rows
        return {
            k: ClusterTotals(
                t[:, _SIZE].astype(np.int64), t[:, _WEIGHT], t[:, _COST], t[:, _SUM:]
            )
            for k, t in self._totals.items()
        }


def totals_bytes(n_centers: int, dim: int) -> int:
    """Return the size in bytes of the totals for ``n_centers`` centers."""
    return 8 * n_centers * (_SUM + dim)


def _tree_reduce_slabs(slabs: DataFrame, n_branches: int, width: int) -> DataFrame:
    """Run one tree-reduce level, leaving at most ``n_branches`` partial totals per slab."""

    def merge_slabs(group: pa.Table) -> pa.Table:
        rows = from_packed(group["totals"], width)
        center_indices, sums = sum_by_key(rows[:, _POSITION], rows)
        sums[:, _POSITION] = center_indices
        return group.select(["k", "slab"])[:1].append_column(
            "totals", [[sums.tobytes()]]
        )

    keys = ("k", "slab", "branch")
    n_partitions = max(n_branches, get_shuffle_partitions(slabs.sparkSession))
    branches = slabs.withColumn("branch", spark_partition_id() % n_branches)
    return (
        branches.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .applyInArrow(merge_slabs, SLABS_SCHEMA)
    )
