"""Evaluate anomaly reports against the verdicts from manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, floor, max_by, try_divide

from pairscope.runtime.workspace import checkpoint

LEVELS_PER_UNIT = 100


def get_latest_verdicts(audits: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_automated`` verdict for each ``side`` and ``name``."""
    return (
        audits.dropna(subset=["side", "name", "is_automated"])
        .groupBy("side", "name")
        .agg(max_by("is_automated", "audit_id").alias("is_automated"))
    )


def precision_and_recall(suspicion_scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute precision and recall per ``report`` when flagging names at or above each ``level``.

    ``suspicion_scores`` has one row of ``report``, ``side``, ``name`` and ``suspicion`` per scored
    name. A level is a suspicion score in hundredths. Only names with a verdict are counted, and
    recall is over all automated names on the report's side, including unscored ones.
    """
    verdicts = checkpoint(verdicts)
    automated_count = count_if("is_automated")
    totals = verdicts.groupBy("side").agg(automated_count.alias("n_automated"))
    level = floor(LEVELS_PER_UNIT * col("suspicion") + 0.5).alias("level")
    # Each window partition has one row per level, regardless of the number of names.
    cumulative_window = Window.partitionBy("report").orderBy(desc("level"))
    return (
        suspicion_scores.dropna(subset=["suspicion"])
        .join(verdicts, ["side", "name"])
        .groupBy("report", "side", level)
        .agg(count("*").alias("n_flagged"), automated_count.alias("n_hits"))
        .join(totals, "side")
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("n_flagged", "n_hits")
            }
        )
        .select(
            *("report", "level", "n_flagged", "n_hits", "n_automated"),
            (col("n_hits") / col("n_flagged")).alias("precision"),
            try_divide("n_hits", "n_automated").alias("recall"),
        )
    )
