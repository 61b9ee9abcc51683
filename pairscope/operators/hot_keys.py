"""Detect hot keys using exact counts, a constant-memory heavy hitters algorithm, or sampling."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from pairscope.runtime.sizing import MeasuredTable, checkpoint_and_measure

log = logging.getLogger(__name__)

FREQUENT_THRESHOLD = 1_000
HOT_THRESHOLD = 100_000

# A key that is hot on neither side still counts as hot if its join output exceeds this multiple
# of the threshold.
JOINED_ROWS_FACTOR = 10
# Approximate number of rows sampled for a key whose row count is right at the threshold.
_ROWS_PER_ESTIMATE = 200


@dataclass(frozen=True)
class HotKeys:
    """Skewed values of the ``keys`` columns, materialized so both join sides see the same set.

    ``loads`` holds each hot key with its ``left_rows`` and ``right_rows`` counts.
    """

    keys: tuple[str, ...]
    loads: MeasuredTable
    threshold: int
    two_sided: bool

    @property
    def count(self) -> int:
        """The number of hot keys."""
        return self.loads.count

    def table(self) -> DataFrame:
        """Return the hot keys with their left-side row counts as ``n_rows``."""
        return self.loads.table.select(*self.keys, col("left_rows").alias("n_rows"))


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], threshold: int = FREQUENT_THRESHOLD
) -> DataFrame:
    """Return the keys whose row count ``n_rows`` exceeds ``threshold``, including null keys."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter(col("n_rows") > threshold)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return each string column's values with relative frequency above ``share``, with ``n_rows``.

    Avoids keeping counts for rare values. The first pass finds at most ``1 / share`` candidates per
    column in constant memory (Karp, Shenker and Papadimitriou, 2003); the second counts only those.
    """
    # Using 1 / share + 1 counters guarantees that no value with a frequency above share is missed.
    candidates = df.freqItems(list(columns), share / (1 + share)).first()
    entries = []
    for column, values in zip(columns, candidates, strict=True):
        is_candidate = col(column).isNull() | col(column).isin(
            [v for v in values if v is not None]
        )
        entry = struct(lit(column).alias("key_column"), col(column).alias("key_value"))
        entries.append(when(is_candidate, entry))
    candidate_values = df.select(inline(array(*entries))).filter(
        "key_column IS NOT NULL"
    )
    return find_frequent_keys(
        candidate_values, ["key_column", "key_value"], int(share * df.count())
    )


def count_rows_per_key(
    left: DataFrame, right: DataFrame | None, keys: Sequence[str], left_weight: int = 1
) -> DataFrame:
    """Count ``left_rows`` (scaled by ``left_weight``) and ``right_rows`` for each key."""
    is_left = col("_on_left")
    tagged_keys = left.select(*keys, lit(True).alias("_on_left"))
    if right is not None:
        tagged_keys = tagged_keys.union(right.select(*keys, lit(False)))
    return tagged_keys.groupBy(*keys).agg(
        (count_if(is_left) * left_weight).alias("left_rows"),
        count_if(~is_left).alias("right_rows"),
    )


def find_hot_keys(
    left: DataFrame,
    keys: Sequence[str],
    threshold: int = HOT_THRESHOLD,
    right: DataFrame | None = None,
    exact: bool = True,
) -> HotKeys:
    """Find the keys with more than ``threshold`` rows in ``left``.

    If ``right`` is given, also include keys that exceed the threshold there, and keys whose join
    output would exceed ``JOINED_ROWS_FACTOR * threshold`` rows.

    If ``exact`` is false, left counts are estimated from a small sample, which avoids shuffling
    every rare key. This is sufficient for a join: the result is the same whichever keys are treated
    as hot, and a key far above the threshold is never missed.
    """
    weight = 1 if exact else max(1, threshold // _ROWS_PER_ESTIMATE)
    left_sample = left.select(*keys).sample(1 / weight, seed=0) if weight > 1 else left
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    key_counts = count_rows_per_key(left_sample, right, keys, weight).filter(
        (greatest(left_rows, right_rows) > threshold)
        | (
            left_rows.cast("double") * right_rows
            > JOINED_ROWS_FACTOR * float(threshold)
        )
    )
    hot_keys = HotKeys(
        tuple(keys),
        checkpoint_and_measure(key_counts),
        threshold,
        two_sided=right is not None,
    )
    log.info(
        "found %d keys of %s that are hot above %d rows",
        hot_keys.count,
        list(keys),
        threshold,
    )
    return hot_keys
