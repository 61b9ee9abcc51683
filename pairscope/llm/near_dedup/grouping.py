"""Group near-duplicate documents without materializing all pairs within a group.

1. A single scan assigns each document to the LSH buckets of its min-max signature. Documents with
   identical shingle sets are linked immediately, and only one representative is processed further.
2. Each document selects its two best candidate matches from its buckets. The verified pairs
   connect almost all duplicates, at a cost linear in the number of documents.
3. If a bucket still spans several components, all cross-component pairs are compared block by
   block, so no edge within a bucket is missed, regardless of its size. Hot buckets are first
   pruned of members that provably have no match.

Joins on potentially skewed keys read materialized tables on both sides, which lets Spark split the
skewed partitions. The data held in Python at any one time is bounded by ``block_rows``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from pairscope.functions.matrices import to_packed
from pairscope.llm.batches import (
    apply_kernel,
    to_list_array,
    clean_text,
    sizes_to_offsets,
)
from pairscope.llm.columns import filter_by_ids, expand_struct
from pairscope.llm.near_dedup import cells
from pairscope.llm.near_dedup.components import connected_components
from pairscope.llm.near_dedup.crowds import filter_candidate_members
from pairscope.llm.near_dedup.shingles import (
    SimilarityConfig,
    fingerprint,
    parity_sketches,
)
from pairscope.runtime.workspace import ScratchSpace, checkpoint

# A bucket with more blocks than this outside its largest component is cheaper to prune first.
_HOT_BUCKET_BLOCKS = 4


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Return one row per ``doc_id``, with n_shingles, component_id, kept and n_rows.

    Text is split into words on ASCII whitespace, with A to Z lowercased. ``component_id`` is the
    smallest id in the connected component, and that document is marked ``kept``. Every edge is
    verified against the complete shingle sets of the full texts.

    A text that is null or has no words matches nothing, not even another such text. The ``n_rows``
    rows that share an id count as one document, which can match on any of its texts and reports
    the size of its largest shingle set. Rows with a null id and all other columns are ignored.
    """
    texts = docs.select(col("doc_id").cast("long"), clean_text(text).alias("text"))
    texts = texts.filter(col("doc_id").isNotNull())
    with ScratchSpace(docs.sparkSession, "near-copies") as scratch:
        signatures = scratch.keep(_compute_signatures(texts, similarity))
        duplicates = scratch.keep(_find_identical_shingle_sets(signatures, scratch))
        members = _find_candidate_buckets(signatures, duplicates, scratch)
        candidates = scratch.keep(
            _get_candidate_texts(texts, members, similarity, scratch)
        )

        initial_edges = _proposed_links(
            members, candidates, similarity, block_rows, scratch
        )
        components = connected_components(initial_edges, scratch)
        remaining_edges = _find_remaining_edges(
            members, candidates, components, similarity, block_rows, scratch
        )
        edges = components.union(remaining_edges).union(
            duplicates.select("doc_id", "first")
        )
        roots = connected_components(edges, scratch).toDF("doc_id", "root")
        return checkpoint(
            signatures.groupBy("doc_id")
            .agg(F.max("n_shingles").alias("n_shingles"), count("*").alias("n_rows"))
            .join(roots, "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                coalesce("root", "doc_id").alias("component_id"),
                col("root").isNull().alias("kept"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    text: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the smallest ``doc_id`` per near-duplicate group.

    If several rows share that id, one with the maximum text value is kept. All rows with a null id
    are kept.
    """
    groups = group_near_duplicates(docs, similarity, text)
    unique_docs = filter_by_ids(docs, groups.filter("NOT kept OR n_rows > 1"), "anti")
    duplicate_ids = groups.filter("kept AND n_rows > 1")
    if duplicate_ids.count() == 0:
        return unique_docs
    rows_by_id = filter_by_ids(docs, duplicate_ids, "semi").groupBy("doc_id")
    deduplicated = rows_by_id.agg(max_by(struct("*"), clean_text(text)).alias("row"))
    return unique_docs.union(deduplicated.select("row.*"))


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batch(batch: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(batch)
        buckets = similarity.buckets([shingles for shingles in sets if len(shingles)])
        offsets = sizes_to_offsets(
            [similarity.bands if len(shingles) else 0 for shingles in sets]
        )
        columns = (
            [*map(len, sets)],
            [*map(fingerprint, sets)],
            to_list_array(offsets, buckets.ravel()),
        )
        return pa.StructArray.from_arrays(
            columns, ["n_shingles", "fingerprint", "buckets"]
        )

    schema = "n_shingles long, fingerprint binary, buckets array<long>"
    return expand_struct(texts, apply_kernel(hash_batch, schema, col("text"))).drop(
        "text"
    )


def _find_identical_shingle_sets(
    signatures: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return documents with the same shingle set as a smaller id; ``first`` is the smallest one."""
    non_empty = signatures.filter("n_shingles > 0").select("fingerprint", "doc_id")
    duplicate_groups = (
        non_empty.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .filter("first < last")
    )
    joined = non_empty.join(scratch.keep(duplicate_groups), "fingerprint")
    return joined.filter("doc_id > first").select("doc_id", "fingerprint", "first")


def _find_candidate_buckets(
    signatures: DataFrame, duplicates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return (bucket, doc_id, size) for each member of a bucket with several distinct shingle sets.

    Highly similar documents collide in most bands, so buckets with the same members are
    deduplicated.
    """
    distinct = signatures.join(duplicates, ["doc_id", "fingerprint"], "anti")
    entries = scratch.keep(
        distinct.select("doc_id", explode("buckets").alias("bucket"))
    )
    membership_key = struct(F.min("doc_id"), F.sum(F.hash("doc_id")))
    bucket_sizes = (
        entries.groupBy("bucket")
        .agg(count("*").alias("size"), membership_key.alias("members"))
        .filter("size > 1")
        .groupBy("size", "members")
        .agg(F.min("bucket").alias("bucket"))
        .drop("members")
    )
    return scratch.keep(entries.join(scratch.keep(bucket_sizes), "bucket"))


def _get_candidate_texts(
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the texts, shingle counts and sketches of documents that share a bucket."""

    def sketch_batch(batch: pa.Array) -> pa.Array:
        sets = similarity.shingle_sets(batch)
        columns = [list(map(len, sets)), to_packed(parity_sketches(sets))]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "sketch"])

    ids = scratch.keep(members.select("doc_id").distinct())
    sketches = apply_kernel(sketch_batch, "n_shingles long, sketch binary", col("text"))
    return expand_struct(filter_by_ids(texts, ids, "semi").distinct(), sketches)


def _n_blocks(n_rows: str, block_rows: int) -> Column:
    return ceil(col(n_rows) / block_rows)


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("bucket", "doc_id"), n_blocks)


def _proposed_links(
    members: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return verified edges from each document to its best lower-id and higher-id candidates."""
    cell = xxhash64("bucket", _assign_block(_n_blocks("size", block_rows))).alias(
        "cell"
    )
    rows = members.select(cell, "doc_id").join(
        candidates.drop("text").hint("merge"), "doc_id"
    )
    schema = "doc_id long, partner long, bound double"
    pairs = (
        cells.compare_in_cells(
            rows, "doc_id", cells.closest_partners, similarity, schema
        )
        .groupBy("doc_id", col("partner") < col("doc_id"))
        .agg(min_by("partner", struct(-col("bound"), "partner")).alias("partner"))
        .select(
            least("doc_id", "partner").alias("a"),
            greatest("doc_id", "partner").alias("b"),
        )
        .distinct()
    )

    def verify_pairs(text_pairs: pa.StructArray) -> pa.Array:
        sets_a, sets_b = map(similarity.shingle_sets, text_pairs.flatten())
        return pa.array(map(similarity.links, sets_a, sets_b), pa.bool_())

    texts = candidates.select("doc_id", "text").hint("merge")
    return (
        scratch.keep(pairs)
        .join(texts.toDF("a", "text_a"), "a")
        .join(texts.toDF("b", "text_b"), "b")
        .filter(apply_kernel(verify_pairs, "boolean", struct("text_a", "text_b")))
        .select("a", "b")
    )


def _find_remaining_edges(
    members: DataFrame,
    candidates: DataFrame,
    components: DataFrame,
    similarity: SimilarityConfig,
    block_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return edges between the partial ``components`` that share a bucket.

    Every cross-component pair has at least one document outside the bucket's largest component, so
    each block of those documents is compared with each block of all members. Sketches rule out most
    pairs in a cell, and texts are fetched only for the rows that still need exact verification.
    """
    member_roots = members.join(
        components.toDF("doc_id", "root"), "doc_id", "left"
    ).drop("size")
    member_roots = scratch.keep(
        member_roots.withColumn("root", coalesce("root", "doc_id"))
    )
    mixed_buckets = scratch.keep(_find_multi_component_buckets(member_roots))
    hot_buckets = mixed_buckets.filter(
        col("n_outside") > _HOT_BUCKET_BLOCKS * block_rows
    ).select("bucket")
    if hot_buckets.count():
        hot_members, other_members = (
            member_roots.join(hot_buckets, "bucket", how) for how in ("semi", "anti")
        )
        pruned_members = filter_candidate_members(
            hot_members, candidates, similarity, scratch
        )
        member_roots = scratch.keep(other_members.unionByName(pruned_members))
        mixed_buckets = scratch.keep(_find_multi_component_buckets(member_roots))

    n_left = _n_blocks("n_outside", block_rows)
    n_right = _n_blocks("size", block_rows)

    def assign_cell(side: int, left: Column, right: Column) -> Column:
        return struct(
            xxhash64("bucket", left, right).alias("cell"), lit(side).alias("side")
        )

    left_blocks, right_blocks = (sequence(lit(0), n - 1) for n in (n_left, n_right))
    left_cells = transform(
        right_blocks, lambda block: assign_cell(0, _assign_block(n_left), block)
    )
    right_cells = transform(
        left_blocks, lambda block: assign_cell(1, block, _assign_block(n_right))
    )
    assignments = when(col("root") == col("largest"), right_cells)
    cell_rows = (
        member_roots.join(mixed_buckets, "bucket")
        .join(candidates.drop("text").hint("merge"), "doc_id")
        .select(
            inline(assignments.otherwise(concat(left_cells, right_cells))),
            *("doc_id", "root", "n_shingles", "sketch"),
        )
    )
    schema = "cell long, side int, doc_id long, root long"
    unverified = cells.compare_in_cells(
        cell_rows, "side", cells.undecided_rows, similarity, schema
    )
    rows = unverified.join(candidates.hint("merge"), "doc_id")
    schema = "node long, root long"
    return cells.compare_in_cells(
        rows, "side", cells.confirmed_links, similarity, schema
    )


def _find_multi_component_buckets(member_roots: DataFrame) -> DataFrame:
    """Return the buckets that span several components.

    Each row has the bucket's ``size``, the root of its ``largest`` component, and ``n_outside``,
    the number of members outside that component.
    """
    return (
        member_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            max_by("root", "count").alias("largest"),
            (F.sum("count") - F.max("count")).alias("n_outside"),
        )
        .filter("n_outside > 0")
    )
