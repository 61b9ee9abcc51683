"""A merge-on-read table with one row per key, updated by upserts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pairscope.sources.snapshots import (
    Snapshot,
    SnapshotSeries,
    iter_snapshots_newest_first,
)


@dataclass(frozen=True)
class KeyedTable:
    """A versioned Parquet table that ``merge`` reduces to one row per key.

    An upsert writes only a delta, so its cost doesn't grow with the table; deltas are merged on
    read. Every ``fold_every`` versions the table is compacted into a full snapshot, after which
    older versions are no longer read. Those written by this instance are deleted ``keep_folds``
    compactions later, giving in-flight readers time to finish. A version is visible only once it
    is committed, so an interrupted upsert leaves the previous state readable.

    ``merge`` must be an associative aggregation that returns the columns of ``schema``.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = 16
    keep_folds: int = 1

    def read(self) -> DataFrame:
        """Return the current row for each key. Key filters are pushed down to the file scan."""
        live_versions = self._live_versions()
        stored_rows = self._scan(live_versions)
        return self.merge(stored_rows) if len(live_versions) > 1 else stored_rows

    def upsert(
        self, rows: DataFrame, version: int | None = None, merged: bool = False
    ) -> None:
        """Merge ``rows`` into the table.

        For idempotent retries, pass a monotonically increasing ``version``, such as a streaming
        batch ID; versions at or below the latest are skipped. Set ``merged`` if the input already
        has one row per key, to avoid another shuffle.
        """
        live_versions = self._live_versions()
        latest_version = max(live_versions, default=-1)
        if version is None:
            version = latest_version + 1
        elif version <= latest_version:
            return
        should_compact = len(live_versions) >= self.fold_every
        if should_compact:
            rows = rows.unionByName(self._scan(live_versions))
        path = f"{self.path}/version={version}"
        is_full_snapshot = should_compact or not live_versions
        rows = rows if merged and not should_compact else self.merge(rows)
        self._series.save(
            path,
            {"rows": rows},
            {"whole": is_full_snapshot},
            supersedes=is_full_snapshot,
        )

    @cached_property
    def _series(self) -> SnapshotSeries:
        return SnapshotSeries(self.spark, generations=1 + self.keep_folds)

    def _live_versions(self) -> dict[int, Snapshot]:
        live_versions = {}
        for version, snapshot in iter_snapshots_newest_first(
            self.spark, self.path, "version"
        ):
            live_versions[version] = snapshot
            if snapshot.details["whole"]:
                break
        return live_versions

    def _scan(self, versions: dict[int, Snapshot]) -> DataFrame:
        paths = [snapshot.location("rows") for snapshot in versions.values()]
        return self.spark.read.schema(self.schema).parquet(*paths)
