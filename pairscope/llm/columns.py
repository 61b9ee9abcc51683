"""Column expressions and join helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"

# A hash table of this many 64-bit ids takes about 64 MB.
BROADCAST_IDS = 1 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with the associative function ``combine``.

    The stride doubles on each pass, so n elements take O(n log n) steps. Appending to an
    accumulator would copy it n times.
    """

    def scan(array: Column) -> Column:
        last_pass = floor(log2(greatest(size(array), lit(1)))).cast("int")
        strides = transform(
            sequence(lit(0), last_pass), lambda n: F.pow(2, n).cast("int")
        )
        return aggregate(
            strides,
            array,
            lambda acc, stride: transform(
                acc,
                lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(
                    x
                ),
            ),
        )

    return let(values, scan)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add each struct field as a top-level column, overwriting any column with the same name."""
    temp_col = unique_column_name(rows, "record")
    df = rows.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({name: col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a "semi" or "anti" join on ``doc_id``, avoiding a shuffle if possible.

    ``ids`` is counted first, so it should be cheap to compute. It is broadcast if it has at most
    ``BROADCAST_IDS`` rows; otherwise both sides are shuffled for a sort-merge join.
    """
    join_key = unique_column_name(docs, "listed_id")
    ids = ids.select(col("doc_id").alias(join_key))
    ids = broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("merge")
    return docs.join(ids, col("doc_id") == col(join_key), how)
