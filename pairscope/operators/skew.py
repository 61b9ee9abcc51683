"""Skew-resistant equi-joins using key salting.

For each hot key, the side with more rows is distributed across salt buckets and the other side is
replicated to every bucket. Each matching pair of rows is joined exactly once, and the work for
that key is split across many tasks. Other keys are unaffected.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import AtomicType, VariantType

from pairscope.functions.sampling import seeded_hash
from pairscope.operators.hot_keys import HOT_THRESHOLD, HotKeys, find_hot_keys
from pairscope.runtime.concurrency import run_concurrently
from pairscope.runtime.sizing import fits_broadcast, get_shuffle_partitions

SALT_BUCKETS = 1_000

# Salt buckets per multiple of the hot-key threshold. Scaling with the row count avoids replicating
# the matching rows a thousand times for a key that barely exceeds the threshold.
_SALTS_PER_THRESHOLD = 10
# Salt buckets are hash-partitioned across tasks, so use several per task to balance the load.
_SALTS_PER_TASK = 8

_SALT = "_skew_salt"
_WAYS = "_skew_ways"
_HEAVY_LEFT = "_skew_heavy_left"


def salt_hot_keys(
    rows: DataFrame,
    hot: HotKeys,
    spread: int = SALT_BUCKETS,
    salt_by: Sequence[str] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``hot`` and ``salt`` columns to the left side of a join. Non-hot keys get salt 0.

    If ``salt_by`` is given, the salt depends only on those columns and the seed. Otherwise it also
    depends on the input partition ID, so even duplicate rows can get different salts.
    """
    salted_df = _add_salt_column(rows, hot, spread, lit(spread), True, salt_by, seed)
    is_hot = col(_HEAVY_LEFT).isNotNull()
    return salted_df.select(
        *rows.columns, is_hot.alias("hot"), col(_SALT).alias("salt")
    )


def replicate_hot_keys(
    rows: DataFrame, hot: HotKeys, spread: int = SALT_BUCKETS
) -> DataFrame:
    """Replicate hot-key rows on a join's right side once per ``salt``. Other rows get salt 0."""
    salted_df = _add_salt_column(rows, hot, spread, lit(spread), is_left=False)
    return salted_df.select(*rows.columns, col(_SALT).alias("salt"))


def salted_join(
    left: DataFrame,
    right: DataFrame,
    hot: HotKeys,
    spread: int | None = None,
    how: str = "inner",
    null_safe: bool = True,
) -> DataFrame:
    """Join on the key columns of ``hot``, salting each hot key in proportion to its load.

    ``spread`` caps the salt buckets per key and defaults to enough to cover every task. The result
    matches an unsalted join regardless of the hot keys or ``spread``. ``how`` must be ``inner`` or
    ``left``. With ``null_safe``, null keys match each other. Join keys appear once in the output;
    other right columns whose names collide with a left column get the suffix ``_right``.
    """
    if how != "inner" and hot.two_sided:
        raise ValueError("only an inner join can spread keys that are hot on the right")
    if hot.count == 0:
        right = broadcast(right) if fits_broadcast(right) else right.hint("merge")
        return _equi_join(left, right, hot.keys, how, null_safe)
    if spread is None:
        spread = max(
            SALT_BUCKETS, _SALTS_PER_TASK * get_shuffle_partitions(left.sparkSession)
        )
    n_salts = _required_salt_count(hot.threshold, spread)
    left = _add_salt_column(left, hot, spread, n_salts, is_left=True).drop(_HEAVY_LEFT)
    right = _add_salt_column(right, hot, spread, n_salts, is_left=False).drop(
        _HEAVY_LEFT
    )
    # Size estimates ignore replication, so without the hint Spark might broadcast the right side.
    return _equi_join(
        left, right.hint("merge"), [*hot.keys, _SALT], how, null_safe
    ).drop(_SALT)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    threshold: int = HOT_THRESHOLD,
    spread: int | None = None,
    null_safe: bool = True,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Inner join using a broadcast or salting, with the same result as ``salted_join``.

    If the right side fits the session's broadcast threshold, it is broadcast to avoid shuffling
    the left side. Otherwise hot keys are estimated and salted on both sides. If ``left`` is
    expensive to compute, pass its source table as ``count_in`` to detect hot keys there instead.
    """
    if fits_broadcast(right):
        return _equi_join(left, broadcast(right), keys, "inner", null_safe)
    hot = find_hot_keys(
        left if count_in is None else count_in, keys, threshold, right, exact=False
    )
    return salted_join(left, right, hot, spread, "inner", null_safe)


def look_up(
    rows: DataFrame,
    how: str = "inner",
    count_in: DataFrame | None = None,
    **tables: DataFrame,
) -> DataFrame:
    """Join lookup tables with unique keys: ``look_up(impressions_df, ip=ips_df, site=sites_df)``.

    Each keyword names the join key. Null keys never match; ``how="left"`` keeps unmatched rows.
    Tables within the session's broadcast threshold are broadcast, and the rest use a salted join.
    See ``skew_join`` for ``count_in``.
    """
    can_broadcast = run_concurrently(rows.sparkSession, fits_broadcast, tables.values())
    broadcast_tables = dict(compress(tables.items(), can_broadcast))
    shuffle_keys = [key for key in tables if key not in broadcast_tables]
    source_df = rows if count_in is None else count_in

    def estimate_hot_keys(key: str) -> HotKeys:
        return find_hot_keys(source_df, [key], HOT_THRESHOLD, exact=False)

    # Run the shuffle joins first to avoid shuffling columns from the broadcast tables.
    for key, hot in zip(
        shuffle_keys,
        run_concurrently(rows.sparkSession, estimate_hot_keys, shuffle_keys),
        strict=True,
    ):
        rows = salted_join(rows, tables[key], hot, how=how, null_safe=False)
    for key, lookup_df in broadcast_tables.items():
        rows = _equi_join(rows, broadcast(lookup_df), [key], how, null_safe=False)
    return rows


def _required_salt_count(threshold: int, spread: int) -> Column:
    """Compute the number of salt buckets for a hot key from its join input and output sizes."""
    max_side_rows = greatest("left_rows", "right_rows")
    load = greatest(max_side_rows, col("left_rows").cast("double") * col("right_rows"))
    target_salts = load * _SALTS_PER_THRESHOLD / max(threshold, 1)
    return ceil(least(target_salts, max_side_rows, lit(spread))).cast("int")


def _add_salt_column(
    rows: DataFrame,
    hot: HotKeys,
    spread: int,
    n_salts: Column,
    is_left: bool,
    salt_by: Sequence[str] | None = None,
    seed: int = 0,
) -> DataFrame:
    """Salt or replicate hot-key rows across ``n_salts`` buckets per key (at most ``spread``)."""
    if spread < 1:
        raise ValueError("spread must be 1 or more")
    hash_cols = salt_by or [spark_partition_id(), *_scalar_columns(rows)]
    salted_df = rows.withColumn(
        _SALT, pmod(seeded_hash(seed, *hash_cols), lit(spread)).cast("int")
    )

    keys = list(hot.keys)
    is_left_heavy = col("left_rows") >= col("right_rows")
    salt_plan_df = hot.loads.table.select(
        *keys, n_salts.alias(_WAYS), is_left_heavy.alias(_HEAVY_LEFT)
    )
    if hot.loads.small:
        salt_plan_df = broadcast(salt_plan_df)
    else:
        # With too many hot keys to broadcast, the lookup is a shuffle join and must be salted too.
        all_salts = explode(sequence(lit(0), lit(spread - 1)))
        salt_plan_df = salt_plan_df.withColumn(_SALT, all_salts).hint("merge")
        keys = [*keys, _SALT]
    joined_df = _equi_join(salted_df, salt_plan_df, keys, "left", null_safe=True)

    salts = (
        when(col(_WAYS).isNull(), array(lit(0)))
        .when(col(_HEAVY_LEFT) == is_left, array(col(_SALT) % col(_WAYS)))
        .otherwise(sequence(lit(0), col(_WAYS) - 1))
    )
    return joined_df.withColumn(_SALT, explode(salts)).drop(_WAYS)


def _scalar_columns(rows: DataFrame) -> list[Column]:
    """Return the scalar columns, which are cheap to hash. Spark cannot hash maps or variants."""
    return [
        rows[index]
        for index, field in enumerate(rows.schema)
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, VariantType)
    ]


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    left_names = {name.lower() for name in left.columns}
    key_aliases = {key: f"_skew_key_{index}" for index, key in enumerate(keys)}
    collisions = {
        name: f"{name}_right" for name in right.columns if name.lower() in left_names
    }
    conditions = [
        equal_null(key, alias) if null_safe else col(key) == col(alias)
        for key, alias in key_aliases.items()
    ]
    renamed_df = right.withColumnsRenamed(collisions | key_aliases)
    return left.join(renamed_df, reduce(operator.and_, conditions), how).drop(
        *key_aliases.values()
    )
