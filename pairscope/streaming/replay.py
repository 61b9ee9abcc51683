"""Backfill by replaying stored data through a streaming job in rounds (``waves``).

Each round's data is moved into an inbox directory with a single rename. The job then resumes from
its checkpoint and stops once it has caught up, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    percentile_approx,
    pmod,
    unix_seconds,
    xxhash64,
)

from pairscope.runtime.folders import make_folder, list_folder, rename
from pairscope.runtime.workspace import new_temp_path
from pairscope.sources.text import unpack_files, unpacked_glob
from pairscope.streaming.base import StreamJob, stream_lines, stream_table

REPLAY_ROUNDS = 3


def replay_table(
    job: StreamJob, df: DataFrame, arrival_col: str, waves: int = REPLAY_ROUNDS
) -> DataFrame:
    """Replay ``df`` through ``job`` in similarly sized rounds, by its ``arrival_col`` timestamp.

    Rows with a null timestamp go in the last round. Returns the job's result.
    """
    spark = df.sparkSession
    replay_dir = new_temp_path(df.sparkSession, "replay")
    arrival_seconds = unix_seconds(arrival_col)
    quantiles = [i / waves for i in range(1, waves + 1)]
    upper_bounds = (
        df.agg(percentile_approx(arrival_seconds, quantiles, accuracy=100)).first()[0]
        or []
    )
    bucket = sum(
        ((arrival_seconds > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    round_id = coalesce(bucket, lit(waves - 1))
    df.withColumn("wave", round_id).write.partitionBy("wave").parquet(
        f"{replay_dir}/waiting"
    )
    make_folder(spark, f"{replay_dir}/inbox")
    return _run_replay(
        job, stream_table(spark, f"{replay_dir}/inbox", df.schema), replay_dir, waves
    )


def replay_files(
    job: StreamJob,
    archive_df: DataFrame,
    partition_by: Sequence[str] = (),
    name_pattern: str = "*",
    waves: int = REPLAY_ROUNDS,
) -> DataFrame:
    """Replay the text files in ``archive_df`` through ``job`` and return its result.

    See ``unpack_files`` for ``archive_df`` and ``partition_by``. Only files matching
    ``name_pattern`` are read, and a file is never split across rounds.
    """
    spark = archive_df.sparkSession
    replay_dir = new_temp_path(archive_df.sparkSession, "replay")
    round_id = pmod(xxhash64(*partition_by, "file_name"), lit(waves))
    unpack_files(
        archive_df.withColumn("wave", round_id),
        f"{replay_dir}/waiting",
        ["wave", *partition_by],
    )
    make_folder(spark, f"{replay_dir}/inbox")
    glob = unpacked_glob(f"{replay_dir}/inbox", ["wave", *partition_by], name_pattern)
    return _run_replay(job, stream_lines(spark, glob), replay_dir, waves)


def _run_replay(
    job: StreamJob, stream_df: DataFrame, replay_dir: str, waves: int
) -> DataFrame:
    pending_partitions = list_folder(job.spark, f"{replay_dir}/waiting")
    for partition in (f"wave={round_id}" for round_id in range(waves)):
        if partition in pending_partitions:
            rename(
                job.spark,
                f"{replay_dir}/waiting/{partition}",
                f"{replay_dir}/inbox/{partition}",
            )
            job.start(stream_df).awaitTermination()
    return job.result()
