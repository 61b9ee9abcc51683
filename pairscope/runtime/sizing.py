"""Size estimation for broadcast decisions, and row counting without an extra scan."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, NumericType, StringType

from pairscope.runtime.workspace import checkpoint

_SMALL_INPUT_BYTES = 256 << 20
_ROW_OVERHEAD_BYTES = 32
_TASKS_PER_CORE = 4
# Larger shuffles run in multiple passes. Each pass rescans the input, so the pass count is capped.
TURN_BYTES, _MAX_TURNS = 1 << 29, 4


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, n_work_units: int) -> int:
    """Choose one partition per unit of work, with a cap based on the cluster's parallelism."""
    max_partitions = max(
        get_shuffle_partitions(spark),
        _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return max(1, min(n_work_units, max_partitions))


def choose_shuffle_passes(n_bytes: int) -> int:
    """Choose how many passes to split a shuffle of ``n_bytes`` into, to limit peak disk usage."""
    return max(1, min(-(-n_bytes // TURN_BYTES), _MAX_TURNS))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from input file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the uncompressed size of ``rows`` is within the broadcast threshold.

    Compressed files can expand to thousands of times their size, so a table with a small estimate
    is also measured by a job that stops reading once it has more rows than could fit.
    """
    threshold = get_broadcast_threshold(rows.sparkSession)
    if estimate_size_bytes(rows) > threshold:
        return False
    row_sizes = rows.select(_estimate_row_bytes(rows).alias("size")).limit(
        threshold // _ROW_OVERHEAD_BYTES + 1
    )
    return (row_sizes.agg(F.sum("size")).first()[0] or 0) <= threshold


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before CPU-intensive work.

    A large input already has many splits and is not shuffled.
    """
    if estimate_size_bytes(rows) > _SMALL_INPUT_BYTES:
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


@dataclass(frozen=True)
class MeasuredTable:
    """A checkpointed table, its row count, and whether its measured size allows a broadcast."""

    table: DataFrame
    count: int
    small: bool

    def for_join(self) -> DataFrame:
        """Return the table with a broadcast hint if small, or a sort-merge join hint otherwise."""
        return broadcast(self.table) if self.small else self.table.hint("merge")


def checkpoint_and_measure(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> MeasuredTable:
    """Materialize and measure ``rows`` in one pass, for results with no reliable size estimate."""
    row_bytes = _estimate_row_bytes(rows)
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, F.count("*").alias("n"), F.sum(row_bytes).alias("size")
        )
    )
    metrics = observation.get
    can_broadcast = (metrics["size"] or 0) <= get_broadcast_threshold(rows.sparkSession)
    return MeasuredTable(table, metrics["n"], can_broadcast)


def run_and_count_rows(rows: DataFrame, action: Callable[[DataFrame], object]) -> int:
    """Run ``action`` on ``rows`` and return how many rows it consumed."""
    observation = Observation()
    action(rows.observe(observation, F.count("*").alias("n")))
    return observation.get["n"]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    field_sizes = (
        _estimate_value_bytes(rows[index], field.dataType)
        for index, field in enumerate(rows.schema)
    )
    fixed_bytes = _ROW_OVERHEAD_BYTES + 8 * len(rows.columns)
    return sum(
        (coalesce(size, lit(0)) for size in field_sizes), lit(fixed_bytes).cast("long")
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's variable-length size, excluding the fixed eight bytes per field."""
    if isinstance(data_type, NumericType):
        return lit(0)
    if isinstance(data_type, StringType | BinaryType):
        return octet_length(value)
    if not isinstance(data_type, ArrayType):
        return octet_length(value.cast("string"))
    slot_bytes = 8 * array_size(value).cast("long")
    is_numeric_array = isinstance(data_type.elementType, NumericType)
    return (
        slot_bytes
        if is_numeric_array
        else slot_bytes + octet_length(value.cast("string"))
    )
