"""Compute training progress metrics from worker step logs.

Each log record states that worker ``task_index`` of run ``run_id`` has reached step ``counter``,
and that its last ``n_steps`` steps took ``elapsed_s`` seconds with a total loss of ``loss_sum``.
Records delivered more than once are deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pairscope.functions.arithmetic import ceil_to_multiple
from pairscope.functions.vectors import is_finite

BATCH_SIZE = 64
BLOCK_LINES = 1_000_000
BLOCK_KEY = ("run_id", "task_index", "block_end")


def steps_per_block(
    batch_size: int = BATCH_SIZE, block_lines: int = BLOCK_LINES
) -> int:
    """Return the number of steps in one reporting block."""
    return max(1, block_lines // batch_size)


def assign_report_blocks(step_log: DataFrame, block_steps: int) -> DataFrame:
    """Tag each record with its block's last step and replace non-finite measurements with null."""
    return step_log.select(
        "run_id",
        "task_index",
        ceil_to_multiple(col("counter"), block_steps).alias("block_end"),
        "counter",
        "n_steps",
        *(
            when(is_finite(name), col(name)).alias(name)
            for name in ("loss_sum", "elapsed_s")
        ),
    )


def summarize_complete_blocks(
    totals: DataFrame, block_steps: int, batch_size: int
) -> DataFrame:
    """Compute the mean ``loss`` and ``speed`` (lines per second) of each complete block."""
    seconds = col("elapsed_s")
    return totals.filter(col("n_steps") == block_steps).select(
        *BLOCK_KEY,
        (col("loss_sum") / block_steps).alias("loss"),
        when(seconds > 0, block_steps * batch_size / seconds).alias("speed"),
    )


def compute_block_progress(
    step_log: DataFrame, batch_size: int = BATCH_SIZE, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Compute loss and speed per worker and complete block; null where a measurement is missing."""
    block_steps = steps_per_block(batch_size, block_lines)

    def sum_if_no_nulls(name: str) -> Column:
        return when(count(name) == count("*"), F.sum(name)).alias(name)

    totals = (
        assign_report_blocks(step_log, block_steps)
        .distinct()
        .groupBy(*BLOCK_KEY)
        .agg(
            F.sum("n_steps").alias("n_steps"),
            sum_if_no_nulls("loss_sum"),
            sum_if_no_nulls("elapsed_s"),
        )
    )
    return summarize_complete_blocks(totals, block_steps, batch_size)


def find_stragglers(
    step_log: DataFrame, batch_size: int = BATCH_SIZE, min_speed_ratio: float = 0.8
) -> DataFrame:
    """Compute worker speeds and flag those below ``min_speed_ratio`` times their run's median."""
    speeds = (
        step_log.filter(is_finite("elapsed_s") & (col("elapsed_s") > 0))
        .select("run_id", "task_index", "counter", "n_steps", "elapsed_s")
        .distinct()
        .groupBy("run_id", "task_index")
        .agg(
            (F.sum("n_steps") * batch_size).alias("n_lines"),
            (F.sum("n_steps") * batch_size / F.sum("elapsed_s")).alias("speed"),
        )
    )
    # Each window partition holds only one row per worker, regardless of the size of the run's log.
    median = F.median("speed").over(Window.partitionBy("run_id"))
    return speeds.withColumn("median_speed", median).withColumn(
        "straggler", col("speed") < min_speed_ratio * col("median_speed")
    )
