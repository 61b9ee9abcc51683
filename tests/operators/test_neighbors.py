import logging
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from pairscope.functions.matrices import to_vectors
from pairscope.operators import neighbors
from pairscope.operators.neighbors import (
    SHARD_BYTES,
    find_top_matches,
    explode_ranked_matches,
)
from tests.helpers import ARROW_BATCH_SIZE_SETTING, session_settings

DIM = 8


def table(spark, id_col, vectors):
    return spark.createDataFrame(
        pa.table({id_col: np.arange(len(vectors)), "vector": to_vectors(vectors)})
    )


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 400 * 8 * DIM], ids=["one shard", "many"]
)
def test_achieves_high_recall_with_few_probes(spark, caplog, shard_bytes):
    rng = np.random.default_rng(0)
    centers = rng.normal(size=(25, DIM))
    queries, items = np.split(
        centers[rng.integers(25, size=3900)] + rng.normal(0, 0.3, (3900, DIM)), [900]
    )
    items[::3] = items[0]

    with caplog.at_level(logging.INFO, "pairscope"):
        input_dfs = table(spark, "query", queries), table(spark, "item", items)
        matches_df = find_top_matches(*input_dfs, DIM, top=5, shard_bytes=shard_bytes)
    ranked_pdf = explode_ranked_matches(matches_df).orderBy("query", "rank").toPandas()
    exact_scores = queries @ items.T

    assert list(ranked_pdf["rank"]) == [1, 2, 3, 4, 5] * len(queries)
    assert not ranked_pdf.duplicated(["query", "item"]).any()
    assert ranked_pdf.score.to_numpy() == pytest.approx(
        exact_scores[ranked_pdf["query"], ranked_pdf["item"]]
    )
    top_scores = ranked_pdf.score.to_numpy().reshape(-1, 5)
    assert (np.diff(top_scores) <= 0).all()
    assert (top_scores >= np.sort(exact_scores)[:, [-5]] - 1e-9).mean() >= 0.95
    n_probes, n_cells = map(
        int, re.search(r"probing (\d+) of (\d+)", caplog.text).groups()
    )
    assert n_probes < n_cells / 4


@pytest.mark.parametrize(
    "shard_bytes", [SHARD_BYTES, 2 * 8 * DIM], ids=["one shard", "many"]
)
@pytest.mark.parametrize("n_items", [0, 1, 9])
def test_returns_all_items_when_fewer_than_k_even_for_zero_vector(
    spark, n_items, shard_bytes
):
    queries = np.array([np.zeros(DIM), np.ones(DIM)])
    items = np.random.default_rng(0).normal(size=(n_items, DIM))
    input_dfs = table(spark, "query", queries), table(spark, "item", items)
    matches_df = explode_ranked_matches(
        find_top_matches(*input_dfs, DIM, top=10, shard_bytes=shard_bytes)
    )
    expected = [(query, item) for query in range(2) for item in range(n_items)]
    assert sorted(matches_df.select("query", "item").collect()) == expected


def test_sharded_search_respects_arrow_batch_size(spark, monkeypatch):
    original_search = neighbors._search

    def search_with_batch_size_check(queries, *args):
        assert len(queries) <= 7
        return original_search(queries, *args)

    def collect_matches(shard_bytes):
        matches_df = explode_ranked_matches(
            find_top_matches(*input_dfs, DIM, top=3, shard_bytes=shard_bytes)
        )
        return sorted(matches_df.select("query", "rank", "item").collect())

    queries, items = np.split(np.random.default_rng(1).normal(size=(240, DIM)), 2)
    input_dfs = table(spark, "query", queries), table(spark, "item", items)
    expected = collect_matches(SHARD_BYTES)
    monkeypatch.setattr(neighbors, "_search", search_with_batch_size_check)
    with session_settings(spark, {ARROW_BATCH_SIZE_SETTING: "7"}):
        assert collect_matches(50 * 8 * DIM) == expected


def test_search_does_not_copy_shard():
    items = np.random.default_rng(2).normal(size=(20_000, 32))
    item_ids = np.arange(20_000)
    shard = pa.table(
        {"item": item_ids, "vector": to_vectors(items), "cell": item_ids % 50}
    )
    index = neighbors._IvfIndex(
        np.ones(32), items[:50], np.zeros(50), np.full(50, 400), top=1
    )
    tracemalloc.start()
    matches = neighbors._search(items[:3], np.full(3, -np.inf), shard, index)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert matches.flatten().field("item").to_pylist() == list(
        (items[:3] @ items.T).argmax(axis=1)
    )
    assert peak_bytes < items.nbytes / 2
