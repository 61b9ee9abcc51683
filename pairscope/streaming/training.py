"""Streaming jobs for monitoring worker training logs and training on incoming pairs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
)

from pairscope.functions.sampling import seeded_hash
from pairscope.jobs.training import PairRules
from pairscope.operators.embeddings.packed import PACKED, unpack_rows
from pairscope.operators.embeddings.parameters import PARAMETERS, get_label_space_size
from pairscope.operators.embeddings.training import (
    SHARDED,
    Trainer,
    TrainingSettings,
    count_ids,
    deal_examples,
)
from pairscope.operators.ordering import top_n_per_group
from pairscope.operators.progress import (
    BATCH_SIZE,
    BLOCK_KEY,
    BLOCK_LINES,
    assign_report_blocks,
    summarize_complete_blocks,
    steps_per_block,
)
from pairscope.runtime.workspace import ScratchSpace, checkpoint
from pairscope.sources.batch_table import BatchTable
from pairscope.sources.keyed_table import KeyedTable
from pairscope.sources.pair_files import parse_pair_lines
from pairscope.sources.snapshots import (
    Snapshot,
    SnapshotSeries,
    iter_snapshots_newest_first,
)
from pairscope.sources.tables import create_empty_df
from pairscope.streaming.base import StreamJob

_TOTAL_COLUMNS = ("n_reports", "n_steps", "loss_sum", "elapsed_s")
_MODEL_SCHEMA = "side string, id bigint, n_pairs bigint, n_steps bigint, vector array<float>, bias double"


class TrainingProgressJob(StreamJob):
    """Report progress for each block of a worker's input lines once all its log rows have arrived.

    A block's state is the set of its reports, at most one per step, so each row is counted once
    regardless of duplicate or late delivery.
    """

    output_mode = "update"
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        batch_size: int = BATCH_SIZE,
        block_lines: int = BLOCK_LINES,
    ) -> None:
        super().__init__(spark, output)
        self._batch_size = batch_size
        self._block_steps = steps_per_block(batch_size, block_lines)
        self._blocks = KeyedTable(
            spark,
            f"{output}/blocks",
            "run_id bigint, task_index bigint, block_end bigint,"
            " n_reports int, n_steps bigint, loss_sum double, elapsed_s double",
            _get_latest_block_totals,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        def sum_report_field(name: str, zero: Column) -> Column:
            return aggregate(f"reports.{name}", zero, lambda acc, x: acc + x).alias(
                name
            )

        report = struct("counter", "n_steps", "loss_sum", "elapsed_s")
        return (
            assign_report_blocks(stream_df, self._block_steps)
            .groupBy(*BLOCK_KEY)
            .agg(sort_array(collect_set(report)).alias("reports"))
            .select(
                *BLOCK_KEY,
                size("reports").alias("n_reports"),
                sum_report_field("n_steps", lit(0).cast("bigint")),
                sum_report_field("loss_sum", lit(0.0)),
                sum_report_field("elapsed_s", lit(0.0)),
            )
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._blocks.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return summarize_complete_blocks(
            self._blocks.read(), self._block_steps, self._batch_size
        )


class ContinuousTrainingJob(StreamJob):
    """Train incrementally on incoming pair files, adding embeddings for unseen IDs.

    Each micro-batch writes a checkpoint to ``checkpoints/batch=<id>`` with the model and any pairs
    that did not fill a training batch. These carry over to the next micro-batch, so no pair is
    lost. Invalid lines are quarantined in ``set_aside``. Every checkpoint contains the full model,
    so treat the trigger interval as a checkpoint interval. Each run retains its latest
    ``keep_checkpoints`` checkpoints.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        settings: TrainingSettings = SHARDED,
        keep_checkpoints: int = 3,
    ) -> None:
        super().__init__(spark, output)
        self._settings = replace(settings, epochs=1, max_steps=None, min_legs=1)
        self._checkpoints = SnapshotSeries(spark, keep_checkpoints)
        self._set_aside = BatchTable(spark, f"{output}/set_aside")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id, snapshot = self._latest()
        if last_batch_id >= batch_id:
            return
        parsed_df = parse_pair_lines(batch_df).withColumn("reason", PairRules().fault())
        invalid_df = parsed_df.filter("reason IS NOT NULL").select(
            "file_name", "line", "reason"
        )
        self._set_aside.append(invalid_df, batch_id)
        pair_counts_df = checkpoint(
            parsed_df.filter("reason IS NULL").groupBy("input_id", "label_id").count()
        )
        ids_df = count_ids(pair_counts_df, "count")
        n_labels = get_label_space_size(pair_counts_df)
        step = 0
        packed_df = None
        if snapshot is not None:
            ids_df = ids_df.union(snapshot.table("ids"))
            packed_df = snapshot.table(PARAMETERS)
            pair_counts_df = pair_counts_df.union(
                snapshot.table("waiting").withColumn("count", lit(1))
            )
            pair_counts_df = pair_counts_df.groupBy("input_id", "label_id").agg(
                F.sum("count").alias("count")
            )
            n_labels = max(n_labels, snapshot.details["n_labels"])
            step = snapshot.details["step"]

        settings = replace(self._settings, draw=batch_id)
        examples_df, batches_per_worker, leftover_df = _split_full_batches(
            pair_counts_df, settings
        )
        with ScratchSpace(self.spark, "training") as scratch:
            trainer = Trainer(settings, n_labels, scratch, packed_df)
            trainer.train(examples_df, batches_per_worker)
            packed_df = trainer.packed
            tables = {
                PARAMETERS: (
                    create_empty_df(self.spark, PACKED)
                    if packed_df is None
                    else packed_df
                ),
                "ids": ids_df.groupBy("side", "id").agg(
                    F.sum("n_pairs").alias("n_pairs")
                ),
                "waiting": leftover_df,
            }
            details = {"step": step + trainer.step, "n_labels": n_labels}
            self._checkpoints.save(
                f"{self.output}/checkpoints/batch={batch_id}", tables, details
            )

    def result(self) -> DataFrame:
        """Return one row per ID seen in the pairs, with the model's ``n_steps``."""
        _, snapshot = self._latest()
        if snapshot is None:
            return create_empty_df(self.spark, _MODEL_SCHEMA)
        ids_df = snapshot.table("ids").withColumn(
            "n_steps", lit(snapshot.details["step"]).cast("bigint")
        )
        return unpack_rows(
            ids_df, snapshot.table(PARAMETERS), self._settings.dim, self._settings.seed
        )

    def _latest(self) -> tuple[int, Snapshot | None]:
        return next(
            iter_snapshots_newest_first(
                self.spark, f"{self.output}/checkpoints", "batch"
            ),
            (-1, None),
        )


def _get_latest_block_totals(blocks: DataFrame) -> DataFrame:
    latest_df = blocks.groupBy(*BLOCK_KEY).agg(
        F.max(struct(*_TOTAL_COLUMNS)).alias("totals")
    )
    return latest_df.select(*BLOCK_KEY, "totals.*")


def _split_full_batches(
    pair_counts_df: DataFrame, settings: TrainingSettings
) -> tuple[DataFrame, list[int], DataFrame]:
    """Return the examples in full batches, the batch count per worker, and the leftover pairs."""
    examples_df = checkpoint(deal_examples(pair_counts_df, "count", settings))
    shard_sizes = dict(examples_df.groupBy("shard").count().collect())
    n_leftover = lit(
        [
            shard_sizes.get(worker, 0) % settings.batch_size
            for worker in range(settings.workers)
        ]
    )
    key_cols = ["input_id", "label_id", "copy"]
    order_by = [seeded_hash(settings.batch_seed, *key_cols), *key_cols]
    ranked_df = top_n_per_group(examples_df, ["shard"], order_by, settings.batch_size)
    leftover_df = checkpoint(
        ranked_df.filter(col("rank") <= n_leftover[col("shard")]).select(*key_cols)
    )
    # Safe to broadcast: less than one batch per worker is left over.
    full_batches_df = examples_df.join(broadcast(leftover_df), key_cols, "left_anti")
    return full_batches_df, settings.full_batches(shard_sizes), leftover_df.drop("copy")
