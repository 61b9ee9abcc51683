"""Replay stored tables through the streaming jobs, restarting after each batch of input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairscope.operators.clustering.centers import COSINE, EUCLIDEAN
from pairscope.operators.clustering.store import save_centers
from pairscope.plans.inputs import (
    PARSED_VECTOR_LINES_SQL,
    nearest_sql,
    load_initial_centers,
    read_embedding_tables,
)
from pairscope.plans.loads import PARSED_SCORE_LINES_SQL
from pairscope.plans.scores import SCORED_VIEWS_SQL
from pairscope.runtime.workspace import new_temp_path
from pairscope.sources.delimited import SCORES
from pairscope.sources.tables import STORED_DIM, read_table
from pairscope.streaming.clustering import ClusterAssignmentJob, StreamingKMeansJob
from pairscope.streaming.loading import FileIngestionJob
from pairscope.streaming.replay import replay_files, replay_table
from pairscope.streaming.traffic import (
    ViewEnrichmentJob,
    HotSitesJob,
    HourlyHotSitesJob,
    PairScoringJob,
)
from pairscope.streaming.training import ContinuousTrainingJob, TrainingProgressJob


def stream_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with over 1,000 impressions in the whole stream, matching the batch query."""
    job = HotSitesJob(spark, new_temp_path(spark, "hot-sites"))
    return replay_table(job, _read_impressions(spark, data_dir, "site"), "logged_at")


def stream_hourly_hot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with over 5% of an hour's deduplicated impressions, including late arrivals."""
    job = HourlyHotSitesJob(spark, new_temp_path(spark, "hourly-hot-sites"))
    return replay_table(
        job, _read_impressions(spark, data_dir, "imp_id", "ts", "site"), "logged_at"
    )


HOURLY_HOT_SITES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, ts, 'UTC') AS hour_start, site, count(*) AS n_views,
       sum(n_views) OVER (PARTITION BY hour_start)::BIGINT AS hour_views
FROM (SELECT DISTINCT imp_id, ts, site FROM impressions WHERE logged_at <= ts + INTERVAL 24 HOUR)
GROUP BY hour_start, site
QUALIFY 20 * n_views > hour_views
"""


def stream_skew_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed impression to all records for its site."""
    impressions = _read_impressions(spark, data_dir, "imp_id", "ts", "ip", "site")
    site_records = read_table(spark, data_dir, "site_records").select(
        "site", col("slot").alias("record_slot"), "category"
    )
    job = ViewEnrichmentJob(
        spark,
        new_temp_path(spark, "enriched"),
        impressions.schema,
        site_records,
        ["site"],
    )
    return replay_table(job, impressions, "logged_at").drop("logged_at")


VIEWS_WITH_CATEGORIES_SQL = """
SELECT imp_id, ts, ip, i.site, r.slot AS record_slot, category
FROM impressions i JOIN site_records r ON i.site IS NOT DISTINCT FROM r.site
"""


def stream_score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression count, score and latest event time for each streamed pair."""
    embedding_tables = read_embedding_tables(spark, data_dir)
    job = PairScoringJob(
        spark, new_temp_path(spark, "scored-pairs"), *embedding_tables, STORED_DIM
    )
    return replay_table(
        job, _read_impressions(spark, data_dir, "ts", "ip", "site"), "logged_at"
    )


DATED_PAIR_SCORES_SQL = f"""
SELECT ip, site, count(*) AS num, max(dot) AS dot, max(ts) AS last_ts
FROM {SCORED_VIEWS_SQL}
WHERE ip IS NOT NULL AND site IS NOT NULL
GROUP BY ip, site
"""


def stream_assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign streamed embeddings to clusters using a saved spherical k-means model (k=200)."""
    output_dir = new_temp_path(spark, "labelled")
    saved_model = save_centers(
        spark,
        load_initial_centers(spark, data_dir, 200, COSINE),
        f"{output_dir}/models",
        200,
    )
    job = ClusterAssignmentJob(spark, output_dir, saved_model.path)
    return replay_files(job, read_table(spark, data_dir, "vector_lines"))


LABELLED_LINES_SQL = f"""
SELECT file_name, site, cluster, distance
FROM {nearest_sql(PARSED_VECTOR_LINES_SQL, "file_name, line_no", COSINE, 200)}
"""


def stream_kmeans_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the 50 initial centers with one streaming k-means pass over the embedding files."""
    initial_centers = load_initial_centers(spark, data_dir, 50, EUCLIDEAN)
    job = StreamingKMeansJob(
        spark, new_temp_path(spark, "running-centers"), initial_centers
    )
    return replay_files(job, read_table(spark, data_dir, "vector_lines"))


def stream_load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed score files, rejecting any file with a malformed line."""
    job = FileIngestionJob(spark, new_temp_path(spark, "arriving-scores"), SCORES)
    return replay_files(
        job, read_table(spark, data_dir, "score_lines"), ["delivery_id"], "part-*"
    )


LOADED_FILES_SQL = f"""
SELECT delivery_id, file_name, ip, site, num, dot
FROM {PARSED_SCORE_LINES_SQL}
QUALIFY NOT bool_or(bad) OVER (PARTITION BY delivery_id, file_name)
"""


def stream_training_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on complete blocks of the streamed step log, matching ``training_progress``."""
    job = TrainingProgressJob(spark, new_temp_path(spark, "live-progress"))
    return replay_table(job, read_table(spark, data_dir, "step_log"), "ts")


def stream_train_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the pair files in arrival order and return the model."""
    job = ContinuousTrainingJob(spark, new_temp_path(spark, "continuous-training"))
    return replay_files(job, read_table(spark, data_dir, "pair_lines"))


def _read_impressions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "impressions").select(*columns, "logged_at")
