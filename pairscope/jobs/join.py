"""Join two stored tables on a skewed key and write the result."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pairscope.operators.hot_keys import HOT_THRESHOLD, find_hot_keys
from pairscope.operators.skew import SALT_BUCKETS, salted_join
from pairscope.runtime.sizing import repartition_small_input
from pairscope.sources.tables import write_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JoinInput:
    """A directory of Parquet or headerless TSV files with an explicit schema.

    ``columns`` are SQL expressions that select and rename the columns to include in the join.
    """

    path: str
    schema: str
    columns: Sequence[str] = ("*",)
    format: str = "parquet"

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the input and select ``columns``."""
        reader = spark.read.schema(self.schema)
        if self.format == "tsv":
            df = reader.csv(self.path, sep="\t", quote="", mode="FAILFAST")
        else:
            df = reader.format(self.format).load(self.path)
        return df.selectExpr(*self.columns)


@dataclass(frozen=True)
class JoinResult:
    """The written rows, the number of left-side hot keys, and the total number of salted keys."""

    rows: DataFrame
    n_hot_keys: int
    n_spread_keys: int


def run_join(
    spark: SparkSession,
    left: JoinInput,
    right: JoinInput,
    join_keys: Sequence[str],
    output_path: str,
    threshold: int = HOT_THRESHOLD,
    salt_buckets: int = SALT_BUCKETS,
) -> JoinResult:
    """Write a null-safe inner join of ``left`` and ``right`` to the new directory ``output_path``.

    Hot keys (more than ``threshold`` left rows) are salted into up to ``salt_buckets`` buckets so
    no single task gets all their rows. Keys as frequent on the right or in the output are also salted.
    """
    left_df = left.read(spark)
    right_df = right.read(spark)
    hot_keys = find_hot_keys(left_df, join_keys, threshold, right_df)
    if hot_keys.count == 0:
        n_left_hot_keys = 0
        left_df = repartition_small_input(left_df)
    else:
        n_left_hot_keys = hot_keys.table().filter(f"n_rows > {threshold}").count()
    log.info("%d keys have more than %d left rows", n_left_hot_keys, threshold)
    joined_df = salted_join(left_df, right_df, hot_keys, salt_buckets)
    return JoinResult(
        write_table(joined_df, output_path), n_left_hot_keys, hot_keys.count
    )
