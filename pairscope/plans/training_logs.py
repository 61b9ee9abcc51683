"""Reports on past training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairscope.operators.progress import compute_block_progress, find_stragglers
from pairscope.sources.tables import read_table


def training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean loss and lines per second for each worker's complete million-line blocks."""
    return compute_block_progress(read_table(spark, data_dir, "step_log"))


BLOCK_PROGRESS_SQL = """
SELECT run_id, task_index, ceil(counter / 15625)::BIGINT * 15625 AS block_end,
       if(count(*) FILTER (isfinite(loss_sum)) = count(*), sum(loss_sum) / 15625, NULL) AS loss,
       if(count(*) FILTER (isfinite(elapsed_s)) = count(*) AND sum(elapsed_s) > 0,
          1000000 / sum(elapsed_s), NULL) AS speed
FROM (SELECT DISTINCT * FROM step_log)
GROUP BY run_id, task_index, block_end
HAVING sum(n_steps) = 15625
"""


def training_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each worker's throughput and flag workers below 80% of their run's median."""
    return find_stragglers(read_table(spark, data_dir, "step_log"))


WORKER_SPEEDS_SQL = """
SELECT *, median(speed) OVER (PARTITION BY run_id) AS median_speed,
       speed < 0.8 * median_speed AS straggler
FROM (
    SELECT run_id, task_index, 64 * sum(n_steps)::BIGINT AS n_lines,
           n_lines / sum(elapsed_s) AS speed
    FROM (SELECT DISTINCT * FROM step_log WHERE isfinite(elapsed_s) AND elapsed_s > 0)
    GROUP BY run_id, task_index
)
"""
