"""Line-level deduplication across documents, using only Spark SQL.

Aggregations and joins use only line hashes and positions. Each text is shuffled at most once, to
join it with the list of positions to remove.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from pairscope.llm.columns import WHITE_SPACE, let, unique_column_name, expand_struct
from pairscope.runtime.sizing import get_shuffle_partitions
from pairscope.runtime.workspace import ScratchSpace, checkpoint

# Use 128 bits, because 64-bit line hashes would collide in a large corpus.
_HASH_COLUMNS = ["hash_high", "hash_low"]


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (before removal) and ``n_dropped``.

    Text is split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. A key is common if it has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` distinct ``doc_id`` values. Lines with that key are kept in the document with the
    largest ``doc_id`` and removed from all others.

    Null or empty text counts as one empty line and is unchanged. Text with all its lines removed
    becomes empty. Rows with the same ``doc_id`` count as one document and are all returned. Rows
    with a null ``doc_id`` do not count towards ``min_docs``, but still have common lines removed.
    Other columns pass through, except an existing ``n_lines`` or ``n_dropped``.
    """
    with ScratchSpace(docs.sparkSession, "lines") as scratch:
        lines = scratch.keep(_hash_lines(docs, min_chars))
        removals = checkpoint(_find_positions_to_remove(lines, min_docs))

    key_col = unique_column_name(docs, "owner")
    positions_col = unique_column_name(docs, "lost")
    joined = docs.join(
        removals.toDF(key_col, positions_col).hint("merge"),
        _document_key() == col(key_col),
        "left",
    )
    return expand_struct(joined, _rebuild_text(col(positions_col))).drop(
        key_col, positions_col
    )


def _document_key() -> Column:
    """Build a join key that distinguishes different texts even if ids are null or duplicated."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("version"))


def _split_lines() -> Column:
    return split(coalesce("text", lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return (
        docs.select(_document_key().alias("owner"), "text")
        .select("owner", posexplode(_split_lines()).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_chars)
        .withColumn("key", translate("line", ascii_uppercase, ascii_lowercase))
        .select(
            "owner",
            "position",
            *(xxhash64(lit(name), "key").alias(name) for name in _HASH_COLUMNS),
        )
    )


def _find_positions_to_remove(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return the line positions to remove from each affected row.

    Keys are salted by document to avoid skew, so no task aggregates or joins all copies of a line.
    Each common key is replicated only to the salts in which it occurs.
    """
    doc_id = col("owner.doc_id")
    salted = lines.withColumn(
        "salt", pmod(xxhash64(doc_id), get_shuffle_partitions(lines.sparkSession))
    )
    common_keys = (
        salted.repartition(*_HASH_COLUMNS, "salt")
        .groupBy(*_HASH_COLUMNS, "salt")
        .agg(count_distinct(doc_id).alias("n_docs"), F.max(doc_id).alias("keeper"))
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.max("keeper").alias("keeper"),
            collect_list("salt").alias("salts"),
        )
        .filter(col("n_docs") >= min_docs)
        .select(*_HASH_COLUMNS, "keeper", explode("salts").alias("salt"))
    )
    return (
        salted.join(common_keys.hint("merge"), [*_HASH_COLUMNS, "salt"])
        .filter(~doc_id.eqNullSafe(col("keeper")))
        .groupBy("owner")
        .agg(collect_set("position").alias("lost"))
    )


def _rebuild_text(drop_positions: Column) -> Column:
    def rebuild(lines: Column) -> Column:
        keep_positions = array_except(sequence(lit(0), size(lines) - 1), drop_positions)
        deduped_text = array_join(
            transform(keep_positions, lambda position: lines[position]), "\n"
        )
        return struct(
            when(drop_positions.isNull(), col("text"))
            .otherwise(deduped_text)
            .alias("text"),
            size(lines).cast("long").alias("n_lines"),
            coalesce(array_size(drop_positions), lit(0))
            .cast("long")
            .alias("n_dropped"),
        )

    return let(_split_lines(), rebuild)
