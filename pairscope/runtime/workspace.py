"""Write intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pairscope.runtime.folders import resolve_hadoop_path, list_folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    # Rows can be megabytes each, so don't buffer the default 100 before checking the page size.
    "parquet.page.size.row.check.min": "1",
}


def get_shared_root(spark: SparkSession) -> str:
    """Return the configured root directory shared by all executors.

    If none is configured, only a local session falls back to a temporary directory, which is
    deleted at exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that executors share"
            )
        root = tempfile.mkdtemp(prefix="pairscope-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{get_shared_root(spark)}/pairscope/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating their lineage."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in the ``with`` block.

    Shuffle files otherwise remain until garbage collection, so a long loop can fill the disks.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


class ScratchSpace:
    """Temporary tables for one job, deleted when the ``with`` block exits.

    Each instance uses a new directory, so it can only delete its own tables. The directory is
    under the shared root or, if given, under ``within`` with a hidden name Spark readers ignore.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, within: str | None = None
    ) -> None:
        self._spark = spark
        hidden_name = f"_{prefix}-{uuid.uuid4().hex}"
        self._root = (
            new_temp_path(spark, prefix)
            if within is None
            else f"{within}/{hidden_name}"
        )
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._root)

    def keep(
        self, rows: DataFrame, *partition_by: str, packed: bool = False
    ) -> DataFrame:
        """Materialize ``rows`` as Parquet and read them back to avoid recomputation.

        ``packed`` disables compression and dictionary encoding. Use it for rows that are mostly
        binary-packed floats, which do not compress.
        """
        path = f"{self._root}/{uuid.uuid4().hex}"
        options = _UNCOMPRESSED_PARQUET_OPTIONS if packed else {}
        rows.write.options(**options).partitionBy(*partition_by).parquet(path)
        table = self._spark.read.schema(rows.schema).parquet(path)
        self._paths[table] = path
        return table

    def location(self, table: DataFrame) -> str:
        """Return the directory of a table returned by ``keep``."""
        return self._paths[table]

    def shelves(self) -> BucketStore:
        """Create an empty ``BucketStore`` that is deleted with this scratch space."""
        return BucketStore(self._spark, self._root)

    def discard(self, table: DataFrame) -> None:
        """Delete a table returned by ``keep``. Any other table is ignored."""
        if table in self._paths:
            self._remove(self._paths.pop(table))

    def _remove(self, path: str) -> None:
        fs, hadoop_path = resolve_hadoop_path(self._spark, path)
        fs.delete(hadoop_path, True)


class BucketStore:
    """Binary-packed rows in numbered buckets that can be read and cleared independently.

    Buckets are written to new directories under ``parent_dir``, and only those are ever deleted.
    """

    def __init__(self, spark: SparkSession, parent_dir: str) -> None:
        self._spark, self._within = spark, parent_dir
        self._folders: dict[int, list[str]] = {}
        self._schema = StructType()

    @property
    def numbers(self) -> list[int]:
        """The sorted IDs of the non-empty buckets."""
        return sorted(self._folders)

    def rows(self, numbers: Sequence[int]) -> DataFrame:
        """Read the given non-empty buckets in a single scan."""
        paths = (path for bucket_id in numbers for path in self._folders[bucket_id])
        return self._spark.read.schema(self._schema).parquet(*paths)

    def replace(self, numbers: Sequence[int], rows: DataFrame) -> None:
        """Write ``rows`` partitioned by ``shelf`` and delete old data in buckets ``numbers``."""
        path = f"{self._within}/{uuid.uuid4().hex}"
        with freeing_shuffles(rows.sparkSession):
            rows.write.options(**_UNCOMPRESSED_PARQUET_OPTIONS).partitionBy(
                "shelf"
            ).parquet(path)
        self.clear(numbers)
        self._schema = StructType(
            [field for field in rows.schema if field.name != "shelf"]
        )
        for name in list_folder(self._spark, path):
            if name.startswith("shelf="):
                bucket_id = int(name.removeprefix("shelf="))
                self._folders.setdefault(bucket_id, []).append(
                    f"{path}/shelf={bucket_id}"
                )

    def clear(self, numbers: Sequence[int]) -> None:
        """Delete the data in the given buckets."""
        for path in (
            bucket_dir
            for bucket_id in numbers
            for bucket_dir in self._folders.pop(bucket_id, ())
        ):
            fs, hadoop_path = resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)
