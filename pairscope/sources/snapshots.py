"""Atomic snapshots of multiple tables.

Each write attempt stages its tables in its own directory and then commits a small manifest that
lists them. A directory without a manifest is uncommitted. Readers ignore it, and the next attempt
completes it without deleting or overwriting anything.
"""

from __future__ import annotations

import json
import re
import uuid
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairscope.runtime.concurrency import run_concurrently
from pairscope.runtime.folders import (
    exists,
    resolve_hadoop_path,
    list_folder,
    write_text_atomically,
    read_text_file,
)

_MANIFEST = "_manifest.json"

# A table, given as a single DataFrame or as multiple parts that are written sequentially.
TableParts = DataFrame | Sequence[DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """A committed set of Parquet tables, with JSON metadata in ``details``."""

    spark: SparkSession
    path: str
    attempt: str
    schemas: Mapping[str, Any]
    details: Mapping[str, Any]

    def location(self, name: str) -> str:
        """Return the data directory of the named table."""
        return f"{self.path}/{self.attempt}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read the named table using its saved schema."""
        schema = StructType.fromJson(self.schemas[name])
        return (
            self.spark.read.schema(schema)
            .parquet(self.location(name))
            .select(schema.names)
        )


def get_table_parts(table: TableParts) -> Sequence[DataFrame]:
    """Return the parts of a table, wrapping a single DataFrame in a list."""
    return [table] if isinstance(table, DataFrame) else table


def stage_snapshot(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, TableParts],
    partition_by: Mapping[str, str] | None = None,
) -> str:
    """Write ``tables`` concurrently under ``path`` without committing them.

    ``partition_by`` maps table names to partition columns. Returns the attempt's directory name.
    """
    attempt = f"attempt-{uuid.uuid4().hex}"

    def stage_table(name: str) -> None:
        partition_col = (partition_by or {}).get(name)
        for part_df in get_table_parts(tables[name]):
            part_df.write.parquet(
                f"{path}/{attempt}/{name}", mode="append", partitionBy=partition_col
            )

    run_concurrently(spark, stage_table, tables)
    return attempt


def save_snapshot(
    spark: SparkSession,
    path: str,
    tables: Mapping[str, TableParts],
    details: Mapping[str, Any] | None = None,
    partition_by: Mapping[str, str] | None = None,
) -> Snapshot:
    """Write and commit ``tables``. Fails if ``path`` already contains a committed snapshot."""
    if exists(spark, f"{path}/{_MANIFEST}"):
        raise FileExistsError(f"{path} already holds a complete snapshot")
    manifest = {
        "attempt": stage_snapshot(spark, path, tables, partition_by),
        "schemas": {
            name: get_table_parts(table)[0].schema.jsonValue()
            for name, table in tables.items()
        },
        "details": dict(details or {}),
    }
    write_text_atomically(spark, f"{path}/{_MANIFEST}", json.dumps(manifest, indent=1))
    return Snapshot(spark, path, **manifest)


class SnapshotSeries:
    """Saves successive snapshots and retains only the latest ``generations``.

    A generation is a full snapshot plus the incremental snapshots that follow it. Only snapshots
    saved by this instance are deleted, so each job restart leaves its last generations behind.
    """

    def __init__(self, spark: SparkSession, generations: int = 3) -> None:
        if generations < 1:
            raise ValueError("one generation or more must be kept")
        self._spark = spark
        self._generations = generations
        self._made: deque[list[str]] = deque([[]])

    def save(
        self,
        path: str,
        tables: Mapping[str, DataFrame],
        details: Mapping[str, Any] | None = None,
        supersedes: bool = True,
    ) -> Snapshot:
        """Save a snapshot in a new generation if ``supersedes`` is set, else in the current one."""
        is_new_dir = not exists(self._spark, path)
        snapshot = save_snapshot(self._spark, path, tables, details)
        if supersedes:
            self._made.append([])
        # The manifest is deleted first so readers never find a snapshot with missing tables.
        cleanup_dir = path if is_new_dir else f"{path}/{snapshot.attempt}"
        self._made[-1] += [f"{path}/{_MANIFEST}", cleanup_dir]
        while len(self._made) > self._generations:
            for expired_path in self._made.popleft():
                fs, hadoop_path = resolve_hadoop_path(self._spark, expired_path)
                fs.delete(hadoop_path, True)
        return snapshot


def find_snapshot(spark: SparkSession, path: str) -> Snapshot | None:
    """Return the snapshot at ``path``, or None if it is missing or uncommitted."""
    if not exists(spark, f"{path}/{_MANIFEST}"):
        return None
    return Snapshot(
        spark, path, **json.loads(read_text_file(spark, f"{path}/{_MANIFEST}"))
    )


def load_snapshot(spark: SparkSession, path: str) -> Snapshot:
    """Load the snapshot at ``path``, raising if it is missing or uncommitted."""
    snapshot = find_snapshot(spark, path)
    if snapshot is None:
        raise FileNotFoundError(f"{path} holds no complete snapshot")
    return snapshot


def iter_snapshots_newest_first(
    spark: SparkSession, root: str, version_key: str
) -> Iterator[tuple[int, Snapshot]]:
    """Yield committed (version, snapshot) pairs from ``<root>/<version_key>=*``, newest first."""
    matches = (
        re.fullmatch(rf"{version_key}=(\d+)", name) for name in list_folder(spark, root)
    )
    for version in sorted((int(match[1]) for match in matches if match), reverse=True):
        snapshot = find_snapshot(spark, f"{root}/{version_key}={version}")
        if snapshot is not None:
            yield version, snapshot
