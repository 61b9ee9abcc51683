import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from pairscope.llm.top_k import BlockIndex, quantize, search_top_k
from tests.llm import brute_force
from tests.llm.corpora import physical_plan


def table(spark, rows, element_type="long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


@pytest.mark.parametrize(("block_rows", "task_rows"), [(16, 1000), (1, 40), (200, 7)])
def test_results_are_exact_with_ties_and_duplicate_vectors(
    spark, block_rows, task_rows
):
    values = np.random.default_rng(0).integers(-2, 3, (300, 4))
    values[::3] = values[0]
    vectors = dict(enumerate(values.tolist(), -20))
    vectors_df = table(spark, vectors.items())
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = search_top_k(
        queries_df, vectors_df, 10, block_rows=block_rows, task_rows=task_rows
    )

    assert not any(
        node in physical_plan(result_df) for node in ("Broadcast", "Cartesian")
    )
    assert sorted(result_df.collect()) == brute_force.top_k(
        vectors, range(-20, 280, 20), 10
    )


def test_prunes_most_blocks_for_sparse_vectors():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 100, (20_000, 200)) * (rng.random((20_000, 200)) < 0.01)
    index = BlockIndex(np.arange(len(vectors)), vectors, block_rows=16)
    queries = np.flatnonzero(vectors[:40].any(axis=1))
    query_ids, ids, _ = index.search(queries, vectors[queries], 10, skip_own_id=False)

    for query in queries:
        expected = np.argsort(-(vectors @ vectors[query]), kind="stable")[:10]
        assert list(ids[query_ids == query]) == list(expected)
    assert index.n_blocks_scored < 0.1 * len(queries) * index.n_blocks


def test_skips_invalid_vectors_and_zero_pads_short_vectors(spark):
    invalid_vectors = [None, [None, 1.0], [math.nan, 1.0], [1.0, math.inf], [-math.inf]]
    finite_rows = [
        (0, [1.0, -0.0001]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [9.0]),
    ]
    df = table(spark, [*finite_rows, *enumerate(invalid_vectors, 4)], "float")
    df = quantize(
        df.withColumns(dict.fromkeys(["score", "rank", "id", "group"], lit("x")))
    )
    result_df = search_top_k(df.filter("vec_id NOT IN (1, 2, 3)"), df)
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 1024 * 512),
        (0, 2, 2, 0),
        (0, 3, 3, -1024),
    ]


def test_scores_are_exact_beyond_double_precision_and_saturate_on_long_overflow(spark):
    large = 2**31 + 1
    df = table(
        spark, enumerate([[large, 1], [large, 1], [large, 2], [2**62], [-(2**62)]])
    )
    actual = sorted(search_top_k(df.filter("vec_id = 0"), df).collect())
    expected = [
        (3, 2**63 - 1),
        (2, large * large + 2),
        (1, large * large + 1),
        (4, -(2**63)),
    ]
    assert [(row.vec_id, row.score) for row in actual] == expected


def test_handles_duplicate_rows_and_excludes_self_matches(spark):
    vectors_df = table(spark, [(0, [1]), (0, [1]), (5, [2]), (5, [2])])
    queries_df = vectors_df.filter("vec_id = 0")
    assert sorted(search_top_k(queries_df, vectors_df).collect()) == [
        (0, 1, 5, 2),
        (0, 2, 5, 2),
    ]
    assert search_top_k(queries_df, queries_df).collect() == []
