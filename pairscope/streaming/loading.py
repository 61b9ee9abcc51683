"""Streaming ingestion of delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscope.jobs.loading import accepted_rows, folder_number, judge_lines
from pairscope.sources.batch_table import BatchTable
from pairscope.sources.delimited import TableFormat
from pairscope.streaming.base import StreamJob

_FILE_KEY = ("delivery_id", "file_name")


class FileIngestionJob(StreamJob):
    """Ingest files at ``<delivery id>/<file name>``, accepting or rejecting each file as a whole.

    The ``verdicts`` table records each file's validation result, with a sample invalid line for
    rejected files.
    """

    def __init__(
        self, spark: SparkSession, output: str, table_format: TableFormat
    ) -> None:
        super().__init__(spark, output)
        self._format = table_format
        self._loaded = BatchTable(spark, f"{output}/table")
        self._verdicts = BatchTable(spark, f"{output}/verdicts")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            folder_number().alias("delivery_id"), "file_name", "line"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = self._format.parse(batch_df)
        validation_df = self._verdicts.append(
            judge_lines(parsed_df, _FILE_KEY), batch_id
        )
        self._loaded.append(
            accepted_rows(parsed_df, validation_df, _FILE_KEY, self._format), batch_id
        )

    def result(self) -> DataFrame:
        return self._loaded.read(
            f"delivery_id bigint, file_name string, {self._format.ddl}"
        )
