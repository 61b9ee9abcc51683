"""Maintain the current score per IP address and site by upserting each delivery into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pairscope.sources.delimited import SCORES
from pairscope.sources.keyed_table import KeyedTable


def get_current_scores_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table at ``path``, which keeps the highest ``delivery_id`` row per (ip, site).

    Ties within a delivery are broken by the highest ``num``, then the highest ``dot``. Because
    deduplication uses a max aggregation, merges are idempotent and order-independent.
    """
    schema = f"{SCORES.ddl}, delivery_id bigint, first_delivery_id bigint"
    return KeyedTable(spark, path, schema, _get_latest_per_pair)


def merge_deliveries(table: KeyedTable, scores_df: DataFrame) -> None:
    """Upsert score rows into ``table``, dropping rows with a null key (``ip`` or ``site``)."""
    valid_df = scores_df.dropna(subset=["ip", "site"])
    table.upsert(valid_df.withColumn("first_delivery_id", col("delivery_id")))


def _get_latest_per_pair(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("ip", "site")
        .agg(
            F.max(struct("delivery_id", "num", "dot")).alias("latest"),
            F.min("first_delivery_id").alias("first_delivery_id"),
        )
        .select(
            "ip",
            "site",
            "latest.num",
            "latest.dot",
            "latest.delivery_id",
            "first_delivery_id",
        )
    )
