"""Test distributions and seeded reproducibility for queries with random or non-unique results."""

import math
from collections import Counter

import numpy as np
import pytest

from pairscope.plans import files, joins, model_upkeep
from pairscope.plans.inputs import STORED_MODEL_SQL
from tests.brute_force import to_matrix
from tests.comparison import assert_matches_sql, run_sql
from tests.helpers import row_multiset, session_settings


def assert_deterministic(spark, data_dir, query, expected_df):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert row_multiset(query(spark, data_dir)) == row_multiset(expected_df)


def test_salting_distributes_only_hot_keys(spark, folder):
    salted_df = joins.salt_hot_keys(spark, folder)
    expected_sql = "SELECT imp_id, site, count(*) OVER (PARTITION BY site) > 1000 AS hot FROM impressions"
    assert_matches_sql(salted_df.drop("salt"), folder, expected_sql)
    assert_deterministic(spark, folder, joins.salt_hot_keys, salted_df)

    views = salted_df.distinct().collect()
    assert all(0 <= view.salt < (1000 if view.hot else 1) for view in views)
    site_counts = Counter(view.site for view in views)
    salt_counts = Counter((view.site, view.salt) for view in views if view.hot)
    assert all(
        count <= 15 + site_counts[site] / 500
        for (site, _), count in salt_counts.items()
    )


def test_compaction_preserves_all_lines(spark, folder):
    compacted_df = files.compact_small_files(spark, folder)
    expected_sql = "SELECT line, count(*) AS copies FROM pair_lines GROUP BY line"
    assert_matches_sql(compacted_df.drop("n_files"), folder, expected_sql)
    n_input_files = len(run_sql(folder, "SELECT DISTINCT file_name FROM pair_lines"))
    assert 1 <= compacted_df.first().n_files <= math.ceil(n_input_files / 10)


def test_initial_embeddings_are_uniform_and_distinct(spark, folder):
    embeddings_df = model_upkeep.init_embeddings(spark, folder)
    expected_sql = f"SELECT side, id, if(side = 'label', 0, NULL)::DOUBLE AS bias FROM {STORED_MODEL_SQL}"
    assert_matches_sql(embeddings_df.drop("vector"), folder, expected_sql)

    vectors = to_matrix(embeddings_df.toArrow()["vector"])
    assert vectors.shape[1] == 400
    assert len(np.unique(vectors, axis=0)) == len(vectors)
    assert np.abs(vectors).max() <= np.float32(0.05)
    bin_fractions = (
        np.histogram(vectors, bins=10, range=(-0.05, 0.05))[0] / vectors.size
    )
    assert np.abs(bin_fractions - 0.1).max() <= 2 / math.sqrt(vectors.size)


def test_extending_embeddings_preserves_existing_rows_and_assigns_new_ids(
    spark, folder
):
    extended_df = model_upkeep.extend_embedding_tables(spark, folder)
    existing_rows_sql = (
        f"SELECT side, name, id, false AS is_new, vector, bias FROM {STORED_MODEL_SQL}"
    )
    assert_matches_sql(extended_df.filter("NOT is_new"), folder, existing_rows_sql)
    new_rows_sql = f"""
        SELECT side, name, row_number() OVER (PARTITION BY side ORDER BY count(*) DESC, name)
                           + (SELECT max(id) FROM {STORED_MODEL_SQL} m WHERE m.side = n.side) AS id,
               if(side = 'label', 0, NULL)::FLOAT AS bias
        FROM (
            SELECT unnest(['input', 'label']) AS side, unnest([ip, site]) AS name FROM impressions
        ) n
        ANTI JOIN {STORED_MODEL_SQL} USING (side, name)
        WHERE name IS NOT NULL
        GROUP BY side, name
    """
    assert_matches_sql(
        extended_df.filter("is_new").drop("is_new", "vector"), folder, new_rows_sql
    )
    vectors = to_matrix(extended_df.filter("is_new").toArrow()["vector"])
    assert vectors.shape[1] == 32
    assert 0.04 < np.abs(vectors).max() <= np.float32(0.05)
