"""Test every query that can be expressed in SQL against its reference SQL."""

import pytest

from pairscope.plans import (
    cluster_reports,
    files,
    joins,
    loads,
    model_upkeep,
    streams,
    training_logs,
)
from tests.comparison import assert_matches_sql
from tests.helpers import session_settings

REFERENCE_SQL = {
    cluster_reports.site_cluster_membership: cluster_reports.SITE_MEMBERSHIP_SQL,
    cluster_reports.cluster_profile: cluster_reports.CLUSTER_PROFILES_SQL,
    cluster_reports.cluster_outliers: cluster_reports.CLUSTER_OUTLIERS_SQL,
    cluster_reports.cluster_traffic_matrix: cluster_reports.TRAFFIC_MATRIX_SQL,
    cluster_reports.cluster_category_mix: cluster_reports.CATEGORY_MIX_SQL,
    cluster_reports.ip_cluster_spread: cluster_reports.ADDRESS_SPREAD_SQL,
    cluster_reports.cluster_silhouette: cluster_reports.SILHOUETTES_SQL,
    cluster_reports.clustering_agreement: cluster_reports.METRIC_AGREEMENT_SQL,
    cluster_reports.embedding_drift: cluster_reports.EMBEDDING_DRIFT_SQL,
    files.scan_text_lines: files.DELIVERED_LINES_SQL,
    files.scan_vectors_tsv: files.PARSED_VECTORS_SQL,
    files.vector_profile: files.VECTOR_PROFILE_SQL,
    files.scan_pairs_strict: files.STRICT_PAIRS_SQL,
    files.scan_pairs_defaulted: files.DEFAULTED_PAIRS_SQL,
    files.shard_input_files: files.SHARDED_LINES_SQL,
    files.export_embeddings_tsv: files.EXPORTED_SITES_SQL,
    joins.skew_inner_join: joins.VIEWS_WITH_RECORDS_SQL,
    joins.frequent_keys: joins.FREQUENT_SITES_SQL,
    joins.frequent_keys_approx: joins.HEAVY_VALUES_SQL,
    joins.replicate_hot_keys: joins.REPLICATED_RECORDS_SQL,
    joins.join_size_by_key: joins.JOIN_SIZES_SQL,
    joins.skew_join_composite_key: joins.VIEWS_WITH_FLOORS_SQL,
    joins.skew_join_sites_and_ips: joins.ENRICHED_VIEWS_SQL,
    joins.skew_join_category_totals: joins.CATEGORY_TOTALS_SQL,
    joins.segment_event_totals: joins.SEGMENT_TOTALS_SQL,
    loads.load_named_tables: loads.NAMED_TABLE_REPORT_SQL,
    loads.load_table_strict: loads.LOADED_SCORES_SQL,
    loads.load_table_unquoted: loads.LOADED_MEMBERSHIP_SQL,
    loads.load_table_tolerant: loads.DELIVERY_REPORT_SQL,
    loads.upsert_scores: loads.CURRENT_SCORES_SQL,
    model_upkeep.build_id_dictionaries: model_upkeep.ID_DICTIONARIES_SQL,
    model_upkeep.encode_impression_pairs: model_upkeep.ENCODED_VIEWS_SQL,
    model_upkeep.decode_id_pairs: model_upkeep.DECODED_PAIRS_SQL,
    model_upkeep.embedding_lookup: model_upkeep.PAIRS_WITH_VECTORS_SQL,
    model_upkeep.embedding_norms: model_upkeep.VECTOR_NORMS_SQL,
    model_upkeep.embedding_norm_summary: model_upkeep.NORM_HISTOGRAM_SQL,
    model_upkeep.sampler_mismatch: model_upkeep.LABEL_BANDS_SQL,
    streams.stream_hourly_hot_sites: streams.HOURLY_HOT_SITES_SQL,
    streams.stream_skew_join: streams.VIEWS_WITH_CATEGORIES_SQL,
    streams.stream_score_pairs: streams.DATED_PAIR_SCORES_SQL,
    streams.stream_assign_clusters: streams.LABELLED_LINES_SQL,
    streams.stream_load_scores: streams.LOADED_FILES_SQL,
    streams.stream_frequent_keys: joins.FREQUENT_SITES_SQL,
    streams.stream_training_progress: training_logs.BLOCK_PROGRESS_SQL,
    training_logs.training_progress: training_logs.BLOCK_PROGRESS_SQL,
    training_logs.training_stragglers: training_logs.WORKER_SPEEDS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


@parametrize_queries
@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_edge_cases_without_broadcast_in_non_utc_time_zone(
    spark, odd_dir, query
):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_matches_sql(query(spark, odd_dir), odd_dir, REFERENCE_SQL[query])
