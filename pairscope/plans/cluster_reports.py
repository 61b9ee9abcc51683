"""Reports that profile site and IP clusters and compare clusterings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    count,
    desc,
    lit,
    log,
    nullif,
    struct,
    when,
)

from pairscope.functions.parsing import parse_integer
from pairscope.functions.vectors import normalized_distance, is_normalizable
from pairscope.jobs.loading import deliver
from pairscope.operators.clustering.assignment import (
    assign_clusters,
    assign_points,
    nearest_center,
)
from pairscope.operators.clustering.centers import (
    COSINE,
    EUCLIDEAN,
    Centers,
    collect_models,
)
from pairscope.operators.clustering.quality import metric_agreement, silhouettes
from pairscope.operators.ordering import top_n_per_group
from pairscope.operators.skew import look_up
from pairscope.plans.inputs import (
    PARSED_VECTOR_LINES_SQL,
    centers_sql,
    integer_sql,
    nearest_sql,
    load_initial_centers,
    load_initial_center_sets,
    prepare_text_files,
    read_valid_vector_lines,
)
from pairscope.runtime.workspace import checkpoint, new_temp_path
from pairscope.sources.delimited import MEMBERSHIP
from pairscope.sources.quarantine import quarantine_rows
from pairscope.sources.tables import STORED_DIM, read_table
from pairscope.sources.text import read_lines
from pairscope.sources.vector_files import parse_vector_lines

OUTLIERS_PER_CLUSTER = 20


def site_cluster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each valid embedding's site, count and cluster, then reload with strict validation."""
    output_path = new_temp_path(spark, "membership")
    lines_df = read_lines(spark, prepare_text_files(spark, data_dir, "vector_lines"))
    parsed_df = parse_vector_lines(lines_df, STORED_DIM)
    quarantine_rows(
        parsed_df.filter("NOT valid").select("file_name", "line"),
        f"{output_path}/set_aside",
    )
    members_df = _assign_site_clusters(
        parsed_df.filter("valid"), load_initial_centers(spark, data_dir, 50, EUCLIDEAN)
    )
    return deliver(checkpoint(members_df), MEMBERSHIP, output_path)


_MEMBERS_SQL = f"""(
    SELECT nullif(site, '') AS site, {integer_sql("meta")} AS num, cluster, distance
    FROM {nearest_sql(PARSED_VECTOR_LINES_SQL, "file_name, line_no", EUCLIDEAN, 50)}
)"""

SITE_MEMBERSHIP_SQL = f"SELECT site, num, cluster FROM {_MEMBERS_SQL}"


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, traffic, distances and top site per cluster, including empty clusters."""
    model = load_initial_centers(spark, data_dir, 50, EUCLIDEAN)
    # Bitwise NOT sorts the counts in descending order and, unlike negation, cannot overflow.
    traffic_sort_key = struct(bitwise_not("num"), "site")
    has_site_and_count = F.col("site").isNotNull() & F.col("num").isNotNull()
    profiles_df = (
        _assign_site_clusters(read_valid_vector_lines(spark, data_dir), model)
        .groupBy("cluster")
        .agg(
            count("*").alias("n_members"),
            F.sum("num").alias("total_num"),
            avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
            F.min(when(has_site_and_count, traffic_sort_key))["site"].alias("top_site"),
        )
    )
    clusters_df = model.to_frame(spark).select("cluster")
    return clusters_df.join(profiles_df, "cluster", "left").fillna(
        {"n_members": 0, "total_num": 0}
    )


CLUSTER_PROFILES_SQL = f"""
SELECT cluster_no AS cluster, count(distance) AS n_members,
       coalesce(sum(num), 0)::BIGINT AS total_num,
       avg(distance) AS mean_distance, max(distance) AS max_distance,
       first(site ORDER BY num DESC, site) FILTER (site IS NOT NULL AND num IS NOT NULL) AS top_site
FROM {centers_sql(EUCLIDEAN, 50)} LEFT JOIN {_MEMBERS_SQL} m ON m.cluster = cluster_no
GROUP BY cluster_no
"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 IPs farthest from each cluster center, with the cluster's mean distance."""
    ips_df = _read_clustered_vectors(spark, data_dir, "ip_vectors", 50)
    assigned_df = checkpoint(ips_df.select("cluster", "input_id", "ip", "distance"))
    means_df = assigned_df.groupBy("cluster").agg(
        avg("distance").alias("mean_distance")
    )
    order_by = [desc("distance"), "input_id"]
    return (
        top_n_per_group(assigned_df, ["cluster"], order_by, OUTLIERS_PER_CLUSTER)
        .join(means_df, "cluster")
        .select("cluster", "rank", "input_id", "ip", "distance", "mean_distance")
    )


CLUSTER_OUTLIERS_SQL = f"""
SELECT cluster,
       row_number() OVER (PARTITION BY cluster ORDER BY distance DESC, input_id)::INT AS rank,
       input_id, ip, distance, avg(distance) OVER (PARTITION BY cluster) AS mean_distance
FROM {nearest_sql("ip_vectors", "input_id", COSINE, 50)}
QUALIFY rank <= {OUTLIERS_PER_CLUSTER}
"""


def cluster_traffic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per (IP cluster, site cluster) pair and compute lift over independence."""

    def read_assignments(key: str) -> DataFrame:
        assigned_df = _read_clustered_vectors(spark, data_dir, f"{key}_vectors", 10)
        return assigned_df.select(key, F.col("cluster").alias(f"{key}_cluster"))

    impressions_df = read_table(spark, data_dir, "impressions").select("ip", "site")
    traffic_df = checkpoint(
        look_up(
            impressions_df,
            "left",
            ip=read_assignments("ip"),
            site=read_assignments("site"),
        )
        .groupBy("ip_cluster", "site_cluster")
        .agg(count("*").alias("n_rows"))
    )
    ip_total, site_total = (
        F.sum("n_rows").over(Window.partitionBy(col)) for col in traffic_df.columns[:2]
    )
    total = traffic_df.agg(F.sum("n_rows")).scalar()
    return traffic_df.withColumn(
        "lift", (F.col("n_rows") / ip_total) * (total / site_total)
    )


TRAFFIC_MATRIX_SQL = f"""
SELECT *, n_rows::DOUBLE * sum(n_rows) OVER () / sum(n_rows) OVER (PARTITION BY ip_cluster)
                                               / sum(n_rows) OVER (PARTITION BY site_cluster)
                                               AS lift
FROM (
    SELECT a.cluster AS ip_cluster, s.cluster AS site_cluster, count(*) AS n_rows
    FROM impressions
    LEFT JOIN {nearest_sql("ip_vectors", "ip", COSINE, 10)} a USING (ip)
    LEFT JOIN {nearest_sql("site_vectors", "site", COSINE, 10)} s USING (site)
    GROUP BY ALL
)
"""


def cluster_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of sites in each catalog category, per cluster."""
    sites_df = checkpoint(
        _read_clustered_vectors(spark, data_dir, "site_vectors", 50).select(
            "site", "cluster"
        )
    )
    records_df = read_table(spark, data_dir, "site_records")
    categories_df = records_df.select("site", "category").dropna().distinct()
    sizes_df = sites_df.groupBy("cluster").agg(count("*").alias("size"))
    return (
        sites_df.join(categories_df, "site", "left")
        .groupBy("cluster", "category")
        .agg(count("*").alias("n_sites"))
        .join(sizes_df, "cluster")
        .select(
            "cluster",
            "category",
            "n_sites",
            (F.col("n_sites") / F.col("size")).alias("share"),
        )
    )


CATEGORY_MIX_SQL = f"""
SELECT cluster, category, count(*) AS n_sites, n_sites / any_value(size) AS share
FROM (
    SELECT site, cluster, count(*) OVER (PARTITION BY cluster) AS size
    FROM {nearest_sql("site_vectors", "site", COSINE, 50)}
)
LEFT JOIN (SELECT DISTINCT site, category FROM site_records WHERE category IS NOT NULL) USING (site)
GROUP BY cluster, category
"""


def ip_cluster_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each IP's impression entropy across site clusters. Proxies and bots score high."""
    sites_df = _read_clustered_vectors(spark, data_dir, "site_vectors", 50).select(
        "site", "cluster"
    )
    impressions_df = (
        read_table(spark, data_dir, "impressions").select("ip", "site").dropna()
    )
    n, total = F.col("n"), F.sum("n")
    entropy = log(total) - F.sum(n * log(n)) / total
    return (
        look_up(impressions_df, site=sites_df)
        .groupBy("ip", "cluster")
        .agg(count("*").alias("n"))
        .groupBy("ip")
        .agg(
            total.alias("n_rows"),
            count("*").cast("int").alias("n_clusters"),
            F.min(struct(-n, "cluster"))["cluster"].alias("top_cluster"),
            when(count("*") > 1, entropy).otherwise(0.0).alias("entropy"),
        )
    )


ADDRESS_SPREAD_SQL = f"""
SELECT ip, sum(n)::BIGINT AS n_rows, count(*)::INT AS n_clusters,
       first(cluster ORDER BY n DESC, cluster) AS top_cluster, sum(share * ln(1 / share)) AS entropy
FROM (
    SELECT ip, cluster, count(*) AS n, n / sum(n) OVER (PARTITION BY ip) AS share
    FROM impressions JOIN {nearest_sql("site_vectors", "site", COSINE, 50)} USING (site)
    WHERE ip IS NOT NULL
    GROUP BY ip, cluster
)
GROUP BY ip
"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score over all IP vectors for each set of initial centers."""
    ips_df = read_table(spark, data_dir, "ip_vectors")
    return silhouettes(ips_df, load_initial_center_sets(spark, data_dir, EUCLIDEAN))


SILHOUETTES_SQL = f"""
WITH assigned AS MATERIALIZED {nearest_sql("ip_vectors", "input_id", EUCLIDEAN)},
to_cluster AS (
    SELECT k, p.input_id, p.cluster, p.cluster = q.cluster AS own,
           avg(list_distance(p.point, q.point) ** 2) FILTER (p.input_id <> q.input_id) AS gap
    FROM assigned p JOIN assigned q USING (k)
    GROUP BY k, p.input_id, p.cluster, q.cluster
),
per_point AS (
    SELECT k, cluster, min(gap) FILTER (own) AS a, min(gap) FILTER (NOT own) AS b
    FROM to_cluster
    GROUP BY k, input_id, cluster
)
SELECT k, count(DISTINCT cluster)::INT AS n_clusters,
       if(n_clusters > 1, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)), NULL) AS silhouette
FROM (SELECT DISTINCT k FROM {centers_sql(EUCLIDEAN)}) LEFT JOIN per_point USING (k)
GROUP BY k
"""


def clustering_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between Euclidean and cosine IP assignments for each set of centers."""
    centers_df = read_table(spark, data_dir, "start_centers").filter(
        is_normalizable("center", STORED_DIM)
    )
    models = collect_models(centers_df, STORED_DIM, EUCLIDEAN)
    return metric_agreement(
        read_table(spark, data_dir, "ip_vectors"), models, STORED_DIM
    )


METRIC_AGREEMENT_SQL = f"""
SELECT k, n_points, n_same,
       (in_both - expected) / nullif((in_first + in_second) / 2 - expected, 0) AS adjusted_rand
FROM (
    SELECT k, count(*) AS n_points, count(*) FILTER (same) AS n_same, sum(with_both) AS in_both,
           sum(with_first) AS in_first, sum(with_second) AS in_second,
           in_first * in_second / nullif(n_points * (n_points - 1), 0) AS expected
    FROM (
        SELECT k, a.cluster = b.cluster AS same,
               count(*) OVER (PARTITION BY k, a.cluster, b.cluster) - 1 AS with_both,
               count(*) OVER (PARTITION BY k, a.cluster) - 1 AS with_first,
               count(*) OVER (PARTITION BY k, b.cluster) - 1 AS with_second
        FROM {nearest_sql("ip_vectors", "input_id", EUCLIDEAN)} a
        JOIN {nearest_sql("ip_vectors", "input_id", COSINE)} b USING (k, input_id)
    )
    GROUP BY k
)
"""


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each normalized site embedding from the stored model to the export."""
    model = load_initial_centers(spark, data_dir, 50, COSINE)
    can_normalize = is_normalizable("vector", STORED_DIM)
    stored_df = read_table(spark, data_dir, "site_vectors").filter(can_normalize)
    stored_df = stored_df.select("site", F.col("vector").alias("old"))
    exported_df = read_valid_vector_lines(spark, data_dir).filter(can_normalize)
    exported_df = exported_df.select("file_name", "line_no", "site", "vector")
    return look_up(exported_df, site=stored_df).select(
        "file_name",
        "line_no",
        "site",
        normalized_distance("old", "vector", STORED_DIM).alias("drift"),
        nearest_center(spark, "old", model)["cluster"].alias("old_cluster"),
        nearest_center(spark, "vector", model)["cluster"].alias("new_cluster"),
    )


EMBEDDING_DRIFT_SQL = f"""
SELECT file_name, line_no, site, list_distance(stored.point, exported.point) AS drift,
       stored.cluster AS old_cluster, exported.cluster AS new_cluster
FROM {nearest_sql(PARSED_VECTOR_LINES_SQL, "file_name, line_no", COSINE, 50)} exported
JOIN {nearest_sql("site_vectors", "site", COSINE, 50)} stored USING (site)
"""


def _assign_site_clusters(valid_df: DataFrame, model: Centers) -> DataFrame:
    return assign_clusters(valid_df, model).select(
        nullif("site", lit("")).alias("site"),
        parse_integer(F.col("meta")).alias("num"),
        "cluster",
        "distance",
    )


def _read_clustered_vectors(
    spark: SparkSession, data_dir: str, table: str, k: int
) -> DataFrame:
    """Assign vectors to ``k`` initial centers by cosine distance, dropping unassignable rows."""
    return assign_points(
        read_table(spark, data_dir, table),
        load_initial_centers(spark, data_dir, k, COSINE),
    )
