"""Base class for streaming jobs, with Parquet and text stream sources."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from pairscope.sources.text import scan_lines


def stream_table(
    spark: SparkSession,
    glob: str,
    schema: StructType | str,
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files, reading at most ``max_files`` files per micro-batch."""
    return (
        _create_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(glob, recursiveFileLookup=True)
    )


def stream_lines(
    spark: SparkSession, glob: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from text files, with the same columns as ``scan_lines``.

    ``max_files`` counts part files, so omit it if a multipart file must arrive in one micro-batch.
    """
    return scan_lines(_create_stream_reader(spark, max_files), glob)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one ``output`` directory.

    Spark replays the last batch after a failure, so ``process`` must be idempotent per batch ID.
    """

    output_mode = "append"
    # Whether ``prepare`` is stateful. If so, each batch must be fully evaluated exactly once.
    stateful = False

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.output = spark, output

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval`` or, if unset, until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/_progress")
            .foreachBatch(self._process_cached if self.stateful else self.process)
            .trigger(**trigger)
            .start()
        )

    def _process_cached(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            if batch_df.count():
                self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def _create_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
