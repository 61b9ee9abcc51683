"""Approximate nearest neighbor search over embeddings, avoiding an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, expr

from pairscope.functions.parsing import prevent_inlining
from pairscope.functions.vectors import (
    divide,
    is_normalizable,
    is_valid_vector,
    is_finite,
    norm,
)
from pairscope.operators.neighbors import find_top_matches, explode_ranked_matches
from pairscope.plans.inputs import SEED
from pairscope.sources.tables import STORED_DIM, read_table

NUM_SIMILAR_SITES = 10
NUM_TOP_SITES = 5


def spherical_assign_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each IP to one of 2,000 centers, almost always the nearest by cosine distance."""
    centers = read_table(spark, data_dir, "start_centers").filter("k = 2000")
    matches = find_top_matches(
        _normalize_vectors(
            read_table(spark, data_dir, "ip_vectors"), "input_id", "query"
        ),
        _normalize_vectors(centers, "cluster_no", "item", vector="center"),
        STORED_DIM,
        top=1,
        recall=0.985,
        seed=SEED,
    )
    nearest = explode_ranked_matches(matches).select("query", "item", 1 - col("score"))
    return nearest.toDF("input_id", "cluster", "distance")


def similar_sites_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's approximate top ten neighbors by cosine similarity, excluding itself."""
    sites = read_table(spark, data_dir, "site_vectors")
    queries, items = (
        _normalize_vectors(sites, "site", key_alias) for key_alias in ("query", "item")
    )
    matches = find_top_matches(
        queries, items, STORED_DIM, NUM_SIMILAR_SITES + 1, seed=SEED
    )
    non_self_matches = F.filter("matches", lambda match: match["item"] != col("query"))
    ranked = explode_ranked_matches(
        matches.withColumn("matches", F.slice(non_self_matches, 1, NUM_SIMILAR_SITES))
    )
    return ranked.toDF("site", "rank", "neighbor", "cosine")


def top_sites_per_ip_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top five sites for each IP, ranked by the stored model's score.

    Appending 1 to IP vectors and the bias to site vectors turns the score into a dot product.
    """
    has_valid_vector = is_valid_vector("vector", STORED_DIM)
    ips = read_table(spark, data_dir, "ip_vectors").filter(has_valid_vector)
    sites = read_table(spark, data_dir, "site_vectors").filter(
        has_valid_vector & is_finite("bias")
    )
    matches = find_top_matches(
        ips.select("ip", expr("array_append(vector, 1F)")).toDF("query", "vector"),
        sites.select("site", array_append("vector", col("bias"))).toDF(
            "item", "vector"
        ),
        STORED_DIM + 1,
        NUM_TOP_SITES,
        seed=SEED,
    )
    return explode_ranked_matches(matches).toDF("ip", "rank", "site", "score")


def _normalize_vectors(
    rows: DataFrame, key: str, key_alias: str, vector: str = "vector"
) -> DataFrame:
    valid_rows = rows.filter(is_normalizable(vector, STORED_DIM))
    with_norm = valid_rows.withColumn(
        "norm", prevent_inlining(norm(vector, STORED_DIM))
    )
    return with_norm.select(key, divide(vector, "norm")).toDF(key_alias, "vector")
