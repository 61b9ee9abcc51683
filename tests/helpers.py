"""Shared test helpers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(tuple(row) for row in df.collect())


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_counts = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def write_files(directory: Path, files: Mapping[str, Sequence[str]]) -> str:
    """Write each file's lines under ``directory`` and return the directory path."""
    for name, lines in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(directory)


def create_lines_df(spark: SparkSession, lines: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(
        [("f", line) for line in lines], "file_name string, line string"
    )
