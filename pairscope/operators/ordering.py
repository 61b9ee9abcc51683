"""Number, rank and repeat rows without processing an entire group in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from pairscope.runtime.sizing import checkpoint_and_measure
from pairscope.runtime.workspace import checkpoint

_COPIES_PER_BLOCK = 1 << 16


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, and the ``group_size``.

    A window would sort each group in a single task. Instead, rows are range-partitioned so that a
    large group spans many partitions, and only one row per group and partition goes through a
    window to compute its offset. ``order_by`` should uniquely order the rows of a group. The sorted
    rows are read twice, so they are first persisted with ``materialize``.
    """
    order_by = [*partition_by, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_group": struct(*partition_by) if partition_by else lit(0),
                "_range": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    running_window = Window.partitionBy("_group").orderBy("_range")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sorted_df.groupBy("_group", "_range")
        .agg(F.min("_serial").alias("first"), F.count("*").alias("n"))
        .select(
            "_group",
            "_range",
            (F.sum("n").over(running_window) - col("n") - col("first")).alias("_shift"),
            F.sum("n").over(full_window).alias("group_size"),
        )
    )
    position = (col("_serial") + col("_shift")).alias("position")
    joined = sorted_df.join(
        checkpoint_and_measure(offsets, materialize).for_join(), ["_group", "_range"]
    )
    return joined.select(*df.columns, position, "group_size")


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``rank``.

    For limits up to 1,000, Spark applies the limit within each task before the shuffle, so a large
    group shuffles at most ``limit`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, adding the 0-based copy index as ``index_col``.

    Rows with very large counts are first split into blocks and repartitioned to avoid skew.
    """
    count = col(count_col).cast("bigint")
    first_copy = col("_first_copy")
    zero = lit(0).cast("bigint")
    block_size = lit(_COPIES_PER_BLOCK).cast("bigint")
    single_block_df = df.filter(count.between(1, block_size)).withColumn(
        "_first_copy", zero
    )
    multi_block_df = (
        df.filter(count > block_size)
        .withColumn("_first_copy", explode(sequence(zero, count - 1, block_size)))
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    indices = sequence(first_copy, least(first_copy + block_size, count) - 1)
    return (
        single_block_df.union(multi_block_df)
        .withColumn(index_col, explode(indices))
        .drop(count_col, "_first_copy")
    )
