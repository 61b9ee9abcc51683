"""Candidate pruning for large buckets of similar documents that are not near-duplicates.

Pages generated from one template share most of their shingles, so they hash to the same buckets,
and comparing all pairs would take quadratic time. A count-based filter prunes them in linear time.

A shingle is *shared* if it occurs in multiple components. The overlap between documents in
different components is at most either one's shared shingle count, and they match only if

    (100 + percent) * overlap >= percent * (the sum of their sizes).

This gives each document an upper bound on the size of a match, stored as ``reach``. A document
stays in a bucket only if it and some member are each within the other's size bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, lit, xxhash64

from pairscope.functions.arithmetic import floor_divide
from pairscope.llm.batches import apply_kernel, to_list_array, sizes_to_offsets
from pairscope.llm.near_dedup.shingles import SimilarityConfig
from pairscope.operators.skew import look_up, skew_join
from pairscope.runtime.sizing import get_shuffle_partitions
from pairscope.runtime.workspace import ScratchSpace


def filter_candidate_members(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the rows of ``members`` that may match a different ``root`` in their ``bucket``.

    The filter has no false negatives. ``texts`` must be unique on (``doc_id``, ``text``). A
    document with multiple texts is kept if any of them may match.
    """
    members = scratch.keep(members)
    texts_with_roots = texts.hint("merge").join(
        members.select("doc_id", "root").distinct(), "doc_id"
    )
    size_bounds = _compute_size_bounds(texts_with_roots, similarity, scratch)
    member_bounds = scratch.keep(members.join(size_bounds.hint("merge"), "doc_id"))
    joined = skew_join(
        member_bounds,
        scratch.keep(_compute_reverse_bounds(member_bounds)),
        ["bucket", "reach"],
    )
    return joined.filter("reach_back >= n_shingles").select(members.columns)


def _compute_size_bounds(
    texts: DataFrame, similarity: SimilarityConfig, scratch: ScratchSpace
) -> DataFrame:
    """Compute each document's minimum ``n_shingles`` and maximum ``reach`` across its texts."""

    def build_shingle_lists(batch: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(batch)
        return to_list_array(
            sizes_to_offsets([*map(len, sets)]), np.concatenate(sets).view(np.int64)
        )

    shingle = explode_outer(
        apply_kernel(build_shingle_lists, "array<long>", col("text"))
    ).alias("shingle")
    partitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "doc_id"
    )
    text_hash = xxhash64("text").alias("version")
    shingles = scratch.keep(
        partitioned.select("*", text_hash).select("doc_id", "version", "root", shingle)
    )
    is_shared = (F.min("root") < F.max("root")).alias("shared")
    shared_shingles = scratch.keep(
        shingles.groupBy("shingle").agg(is_shared).filter("shared")
    )

    max_total_size = floor_divide(
        (100 + similarity.percent) * col("n_shared"), similarity.percent
    )
    size_bounds = scratch.keep(
        look_up(shingles, "left", shingle=shared_shingles)
        .groupBy("doc_id", "version")
        .agg(count("*").alias("size"), count("shared").alias("n_shared"))
        .groupBy("doc_id")
        .agg(
            F.min("size").alias("n_shingles"),
            F.max(max_total_size - col("size")).alias("reach"),
        )
    )
    scratch.discard(shingles)
    return size_bounds


def _compute_reverse_bounds(member_bounds: DataFrame) -> DataFrame:
    """For each size bound (``reach``) in a bucket, find the largest bound of members within it.

    The window has one row per distinct size or bound, regardless of the bucket's member count.
    """
    bounds_by_size = member_bounds.selectExpr(
        "bucket", "n_shingles AS place", "reach AS offered"
    )
    size_points = bounds_by_size.union(
        member_bounds.select("bucket", "reach", lit(None))
    )
    cumulative_window = Window.partitionBy("bucket").orderBy("place")
    return (
        size_points.groupBy("bucket", "place")
        .agg(F.max("offered").alias("offered"))
        .select("bucket", "place", F.max("offered").over(cumulative_window))
        .toDF("bucket", "reach", "reach_back")
    )
