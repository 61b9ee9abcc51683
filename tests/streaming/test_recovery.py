"""Test exactly-once output when a job fails after writing a batch but before Spark commits it."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from pairscope.operators.clustering.centers import EUCLIDEAN
from pairscope.plans import files, joins, streams, training_logs
from pairscope.plans.inputs import load_initial_centers
from pairscope.sources.tables import STORED_DIM, read_table
from pairscope.streaming.clustering import StreamingKMeansJob
from pairscope.streaming.replay import replay_files, replay_table
from pairscope.streaming.traffic import (
    ViewEnrichmentJob,
    HotSitesJob,
    HourlyHotSitesJob,
    PairScoringJob,
)
from pairscope.streaming.training import TrainingProgressJob
from tests.comparison import assert_matches_sql, run_sql


def inject_failure_and_restart(job):
    """Patch ``job`` to fail immediately after writing its second batch, then restart."""
    original_process = job.process
    original_start = job.start
    processed_batch_ids = []

    def process_with_failure(batch_df, batch_id):
        original_process(batch_df, batch_id)
        processed_batch_ids.append(batch_id)
        if len(processed_batch_ids) == 2:
            raise ConnectionError("lost power")

    def run_and_restart(stream_df):
        try:
            original_start(stream_df).awaitTermination()
        except StreamingQueryException as error:
            assert "lost power" in str(error)
            job.restarted = True
        return original_start(stream_df)

    job.process, job.start = process_with_failure, run_and_restart
    return job


@pytest.fixture
def table(spark, odd_dir):
    return lambda name: read_table(spark, odd_dir, name)


@pytest.mark.parametrize(
    ("job_type", "name", "arrival", "sql"),
    [
        (HotSitesJob, "impressions", "logged_at", joins.FREQUENT_SITES_SQL),
        (HourlyHotSitesJob, "impressions", "logged_at", streams.HOURLY_HOT_SITES_SQL),
        (TrainingProgressJob, "step_log", "ts", training_logs.BLOCK_PROGRESS_SQL),
    ],
    ids=["hot sites", "hourly hot sites", "progress"],
)
def test_stateful_job_recovery(
    spark, odd_dir, tmp_path, table, job_type, name, arrival, sql
):
    job = inject_failure_and_restart(job_type(spark, str(tmp_path)))
    assert_matches_sql(replay_table(job, table(name), arrival, waves=4), odd_dir, sql)
    assert job.restarted


def test_pair_scoring_recovery(spark, odd_dir, tmp_path, table):
    model_args = table("ip_vectors"), table("site_vectors"), STORED_DIM
    job = inject_failure_and_restart(PairScoringJob(spark, str(tmp_path), *model_args))
    result_df = replay_table(job, table("impressions"), "ts", waves=2)
    assert_matches_sql(result_df, odd_dir, streams.DATED_PAIR_SCORES_SQL)
    assert job.restarted


def test_view_enrichment_recovery(spark, odd_dir, tmp_path, table):
    views_df = table("impressions").select("imp_id", "ts", "ip", "site")
    lookup_df = table("site_records").selectExpr(
        "site", "slot AS record_slot", "category"
    )
    job = inject_failure_and_restart(
        ViewEnrichmentJob(spark, str(tmp_path), views_df.schema, lookup_df, ["site"])
    )
    result_df = replay_table(job, views_df, "ts", waves=2)
    assert_matches_sql(result_df, odd_dir, streams.VIEWS_WITH_CATEGORIES_SQL)
    assert job.restarted


def test_streaming_kmeans_recovery(spark, odd_dir, tmp_path, table):
    job = inject_failure_and_restart(
        StreamingKMeansJob(
            spark, str(tmp_path), load_initial_centers(spark, odd_dir, 50, EUCLIDEAN)
        )
    )
    centers = replay_files(job, table("vector_lines"), waves=2).collect()
    n_valid = len(run_sql(odd_dir, f"FROM ({files.PARSED_VECTORS_SQL}) WHERE valid"))
    assert job.restarted and sum(center.n_points for center in centers) == n_valid
