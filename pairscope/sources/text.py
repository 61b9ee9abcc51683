"""Read and write text files as DataFrames with one row per line.

A logical *file* is either a plain file or a partition directory ``file_name=<name>`` whose part
files, in name order, contain its lines. The latter lets many tasks write one large file in
parallel. To select it, end the glob in such a directory: ``inbox/delivery_id=*/file_name=part-*``.
"""

from __future__ import annotations

import logging
import math
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    replace,
    struct,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from pairscope.runtime.folders import exists
from pairscope.runtime.sizing import get_shuffle_partitions

log = logging.getLogger(__name__)

MAX_COMPACTED_FILES = 4000

_PARTITIONED_GLOB_PATTERN = re.compile(
    r"(?P<base>.*?)(?P<levels>(?:/\w+=[^/]*)*/file_name=[^/]*)/?"
)
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# monotonically_increasing_id stores the row number within a task in its lower 33 bits.
_IDS_PER_TASK = 1 << 33


def read_lines(spark: SparkSession, glob: str, ordered: bool = False) -> DataFrame:
    """Read all lines of the files matching ``glob``, with the same columns as ``scan_lines``.

    If ``ordered`` is set, sorting a file's rows by ``line_order`` restores the original order.
    A pattern with no matches in an existing directory returns no rows; a missing directory raises
    an error.
    """
    extra_cols = [_line_order()] if ordered else []
    try:
        return scan_lines(spark.read, glob, *extra_cols)
    except AnalysisException as error:
        base_path = re.sub(r"/[^/]*[*?\[{].*", "", glob)
        if error.getCondition() != "PATH_NOT_FOUND" or not exists(spark, base_path):
            raise
        log.warning("no file matches %s", glob)
        return _select_lines_with_source(
            spark.read.text([]), *_plain_file_columns(), *extra_cols
        )


def scan_lines(
    reader: DataFrameReader | DataStreamReader, glob: str, *extra_cols: Column
) -> DataFrame:
    """Read each ``line`` with its source file metadata, using a batch or streaming reader.

    ``file_name`` and ``folder`` name the file and its parent directory. ``file_path`` uniquely
    identifies a file within the scan and sorts files in the same directory by name.
    """
    match = _PARTITIONED_GLOB_PATTERN.fullmatch(glob)
    if match is None:
        return _select_lines_with_source(
            reader.text(glob, recursiveFileLookup=True),
            *_plain_file_columns(),
            *extra_cols,
        )
    partition_cols = re.findall(r"/(\w+)=", match["levels"])
    schema = ", ".join(f"`{name}` string" for name in ["value", *partition_cols])
    raw_df = reader.schema(schema).option("basePath", match["base"]).text(glob)
    # Spark reads an empty partition value as null.
    partition_values = [coalesce(column, lit("")) for column in partition_cols]
    folder = (
        partition_values[-2]
        if len(partition_values) > 1
        else lit(match["base"].rpartition("/")[2])
    )
    return _select_lines_with_source(
        raw_df,
        concat_ws("/", *partition_values),
        folder,
        partition_values[-1],
        *extra_cols,
    )


def write_lines(lines_df: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column to ``part-*`` files in a new directory."""
    lines_df.select(_escape_leading_bom(lit(False))).write.text(output_dir)


def unpack_files(
    archive_df: DataFrame, output_dir: str, partition_by: Sequence[str] = ()
) -> None:
    """Write text files from a DataFrame with ``file_name``, ``line_no`` and ``line`` columns.

    Each column in ``partition_by`` adds a directory level. Lines are range partitioned, so a
    file that accounts for much of the data is written as multiple part files by many tasks.
    """
    partition_cols = [*partition_by, "file_name"]
    (
        archive_df.repartitionByRange(
            get_shuffle_partitions(archive_df.sparkSession), *partition_cols, "line_no"
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, _escape_leading_bom(col("line_no") == 1))
        .write.partitionBy(*partition_cols)
        .text(output_dir)
    )


def unpacked_glob(
    base_dir: str, partition_by: Sequence[str] = (), name_pattern: str = "*"
) -> str:
    """Build a glob for the files written by ``unpack_files`` that match ``name_pattern``."""
    return "/".join(
        [
            base_dir,
            *(f"{column}=*" for column in partition_by),
            f"file_name={name_pattern}",
        ]
    )


def compact_files(
    spark: SparkSession,
    glob: str,
    output_dir: str,
    compaction_factor: int = 10,
    max_files: int = MAX_COMPACTED_FILES,
) -> int:
    """Reduce the number of small text files by ``compaction_factor``, to at most ``max_files``.

    Splits are coalesced without a shuffle. Returns the number of files written to ``output_dir``.
    """
    lines_df = read_lines(spark, glob)
    input_files = {
        re.sub("(/file_name=[^/]*)/[^/]*$", r"\1", path)
        for path in lines_df.inputFiles()
    }
    n_partitions = max(
        1, min(max_files, math.ceil(len(input_files) / compaction_factor))
    )
    write_lines(lines_df.coalesce(n_partitions), output_dir)
    n_written = len(spark.read.text(output_dir).inputFiles())
    log.info("compacted %d files into %d", len(input_files), n_written)
    return n_written


def fail_on_invalid(parsed_df: DataFrame, record_type: str) -> DataFrame:
    """Make any action on the parsed lines fail on the first row that is not ``valid``.

    The check is a filter, so it runs even if the action reads none of the parsed columns.
    """
    message = format_string(
        f"invalid {record_type} line in %s: %s", "file_name", "line"
    )
    return parsed_df.filter(when(col("valid"), True).otherwise(raise_error(message)))


def _select_lines_with_source(
    raw_df: DataFrame,
    file_path: Column,
    folder: Column,
    file_name: Column,
    *extra_cols: Column,
) -> DataFrame:
    source_cols = (
        file_path.alias("file_path"),
        folder.alias("folder"),
        file_name.alias("file_name"),
    )
    return raw_df.select(*source_cols, col("value").alias("line"), *extra_cols)


def _plain_file_columns() -> tuple[Column, Column, Column]:
    """Return a plain file's path, folder and name. A ``column=value`` folder yields its value."""

    def percent_decode(text: Column) -> Column:
        decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
        return when(text.contains("%"), coalesce(decoded, text)).otherwise(text)

    path = col("_metadata.file_path")
    folder = regexp_extract(substring_index(path, "/", -2), "([^/=]*)/", 1)
    return (
        percent_decode(path),
        percent_decode(folder),
        percent_decode(col("_metadata.file_name")),
    )


def _line_order() -> Column:
    return struct(
        col("_metadata.file_name").alias("piece"),
        col("_metadata.file_block_start").alias("offset"),
        monotonically_increasing_id().alias("row"),
    ).alias("line_order")


def _escape_leading_bom(is_first_in_file: Column) -> Column:
    """Return ``line``, doubling its leading byte order mark where a reader would strip it."""
    line = col("line")
    is_first_in_task = monotonically_increasing_id() % _IDS_PER_TASK == 0
    needs_escape = (is_first_in_task | is_first_in_file) & line.startswith(
        _BYTE_ORDER_MARK
    )
    return (
        when(needs_escape, concat(lit(_BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )
