import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pairscope.llm import columns
from pairscope.llm.near_dedup import cells, grouping, shingles
from pairscope.llm.near_dedup.components import connected_components
from pairscope.llm.near_dedup.crowds import filter_candidate_members
from pairscope.llm.near_dedup.grouping import (
    drop_near_duplicates,
    group_near_duplicates,
)
from pairscope.llm.near_dedup.shingles import SimilarityConfig, parity_sketches
from pairscope.runtime.workspace import ScratchSpace
from pairscope.sources.tables import create_empty_df
from tests.helpers import (
    ARROW_BATCH_SIZE_SETTING,
    COALESCE_PARTITIONS_SETTING,
    row_multiset,
    session_settings,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, random_words


def replace_random_words(words: list[str], n_edits: int, seed: int) -> str:
    edit_positions = set(random.Random(seed).sample(range(len(words)), n_edits))
    return " ".join(
        f"{seed}x{i}" if i in edit_positions else word for i, word in enumerate(words)
    )


def build_edge_case_corpus() -> dict[int, str | None]:
    """Build exact duplicates, near-duplicates around the threshold, a chain and a shared passage."""
    base_words = random_words(0, 120)
    chain_words = random_words(1, 400)
    shared_passage = random_words(2, 80)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["One  TWO three four", "one two three", "one two three one"],
        *[" ".join(random_words(3, 30))] * 60,
        *(replace_random_words(base_words, 1 + seed % 4, seed) for seed in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        *(
            " ".join(shared_passage + random_words(seed, seed % 14 + 6))
            for seed in range(10, 70)
        ),
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, -30))


def assert_matches_brute_force(spark, texts, similarity=SimilarityConfig(), **options):
    rows = group_near_duplicates(
        create_documents_df(spark, texts.items()), similarity, **options
    ).collect()
    expected = brute_force.find_near_duplicate_groups(
        texts, similarity.shingle_words, similarity.percent
    )
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == expected
    assert len(rows) == len(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_groups_are_exact_when_buckets_span_blocks_and_batches(
    spark, no_broadcast, monkeypatch
):
    def with_cell_size_check(compare):
        def wrapper(table, similarity):
            assert np.unique(table["cell"], return_counts=True)[1].max() < 40
            return compare(table, similarity)

        return wrapper

    for name in ("closest_partners", "undecided_rows", "confirmed_links"):
        monkeypatch.setattr(cells, name, with_cell_size_check(getattr(cells, name)))
    monkeypatch.setattr(columns, "BROADCAST_IDS", 0)
    with session_settings(spark, {ARROW_BATCH_SIZE_SETTING: "37"}):
        assert_matches_brute_force(spark, build_edge_case_corpus(), block_rows=8)


def test_final_pass_finds_exact_groups_without_proposed_edges(spark, monkeypatch):
    monkeypatch.setattr(
        grouping, "_proposed_links", lambda *_: create_empty_df(spark, "a long, b long")
    )
    assert_matches_brute_force(
        spark,
        build_edge_case_corpus(),
        SimilarityConfig(shingle_words=4),
        block_rows=16,
    )


def make_templated_text(seed: int, n_unique: int) -> str:
    """Build a text with 80 five-word shingles from a shared template and ``n_unique`` unique ones."""
    return " ".join([*random_words(0, 84), *(f"{seed}x{i}" for i in range(n_unique))])


def test_large_bucket_of_templated_texts_skips_pairwise_comparison(spark, monkeypatch):
    compare = cells.undecided_rows

    def compare_with_size_check(table, similarity):
        assert np.unique(table["cell"], return_counts=True)[1].max() <= 16
        return compare(table, similarity)

    monkeypatch.setattr(cells, "undecided_rows", compare_with_size_check)
    texts = [make_templated_text(seed, 11 + seed % 5) for seed in range(400)]
    near_duplicates = [f"{text} more" for text in texts[::10]]
    similarity = SimilarityConfig(bands=16, band_values=1)
    assert_matches_brute_force(
        spark, dict(enumerate(texts + near_duplicates)), similarity, block_rows=16
    )


def test_candidate_filter_keeps_matches_at_threshold_and_via_duplicate_doc_id(
    spark, no_broadcast
):
    doc_specs = [(0, 8), (1, 12), (2, 13), (3, 40), (3, 12), (4, 20)]
    docs_df = create_documents_df(
        spark,
        [(i, make_templated_text(seed, n)) for seed, (i, n) in enumerate(doc_specs)],
    )
    member_rows = [*((0, n, n) for n in range(5)), *((1, n, n) for n in range(1, 5))]
    members_df = spark.createDataFrame(
        member_rows, "bucket long, doc_id long, root long"
    )
    with ScratchSpace(spark, "test") as scratch:
        candidates = filter_candidate_members(
            members_df, docs_df, SimilarityConfig(), scratch
        ).collect()
    assert sorted(candidates) == [(0, 0, 0), (0, 1, 1), (0, 3, 3)]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = random_words(0, 104)
    long_doc = random_words(1, 150_000)
    word_lists = [
        words,
        words[:84],
        words[21:],
        long_doc,
        long_doc[:-9],
        long_doc[:99_000] + long_doc[:-50_000:-1],
    ]
    assert_matches_brute_force(spark, dict(enumerate(map(" ".join, word_lists))))


def test_keeps_one_row_per_group_despite_column_name_collisions(spark):
    a, b, c = (" ".join(random_words(seed, 20)) for seed in range(3))
    rows = [
        (1, a),
        (1, a),
        (2, a),
        (2, b),
        (3, b),
        (4, c),
        (None, c),
        (5, None),
        (6, None),
    ]
    colliding_names = ["kept", "root", "row", "listed_id", "n_rows", "bucket"]
    docs_df = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(colliding_names, lit(0))
    )
    expected = [(1, a), (4, c), (None, c), (5, None), (6, None)]
    assert row_multiset(drop_near_duplicates(docs_df)) == {
        (*row, *[0] * len(colliding_names)): 1 for row in expected
    }


def test_min_max_hash_and_band_collision_rates_follow_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(600, 100), dtype=np.uint64
    )
    left = list(hashes[:, :90])
    right = list(hashes[:, 10:])
    similarity = SimilarityConfig()
    signature_matches = similarity.signatures(left) == similarity.signatures(right)
    min_matches, max_matches = np.hsplit(signature_matches, 2)
    assert (min_matches.mean(), max_matches.mean()) == pytest.approx(
        (0.8, 0.8), abs=0.01
    )

    shared_bands = (similarity.buckets(left) == similarity.buckets(right)).sum(axis=1)
    collision_prob = 0.8**similarity.band_values
    assert shared_bands.mean() == pytest.approx(32 * collision_prob, rel=0.03)
    assert shared_bands.var() == pytest.approx(
        32 * collision_prob * (1 - collision_prob), rel=0.2
    )


@pytest.mark.parametrize("size", [30, 3000])
def test_sketches_have_no_false_negatives_and_block_comparison_is_exact(
    size, monkeypatch
):
    similarity = SimilarityConfig()
    words = random_words(0, size)
    texts = [
        replace_random_words(words, seed % (2 + size // 30), seed) for seed in range(40)
    ]
    shingle_sets = similarity.shingle_sets(
        pa.array([*texts, " ".join(random_words(1, size))])
    )
    sizes = np.array(list(map(len, shingle_sets)))
    all_rows = slice(None)
    is_candidate = (
        similarity.closeness(sizes, parity_sketches(shingle_sets), all_rows, all_rows)
        > 0
    )
    is_match = np.array(
        [[similarity.links(a, b) for b in shingle_sets] for a in shingle_sets]
    )
    assert is_candidate[is_match].all() and not is_candidate[-1, :-1].any()

    monkeypatch.setattr(shingles, "_MATRIX_CELLS_PER_STEP", 500)
    assert np.array_equal(
        similarity.link_matrix(shingle_sets[:9], shingle_sets[9:]), is_match[:9, 9:]
    )


def test_connected_components_of_chain_and_star_graphs_across_partitions(spark):
    node_ids = random.Random(0).sample(range(-1000, 1000), 900)
    chain_ids = node_ids[:300]
    leaf_ids = node_ids[300:600]
    paired_ids = node_ids[600:]
    edges = [*zip(chain_ids, chain_ids[1:]), *((5000, leaf_id) for leaf_id in leaf_ids)]
    edges += [*zip(paired_ids[::2], paired_ids[1::2])] * 2 + [(7000, 7000)]
    expected_roots = brute_force.find_connected_components(
        [*node_ids, 5000, 7000], edges
    )
    with session_settings(spark, {COALESCE_PARTITIONS_SETTING: "false"}), ScratchSpace(
        spark, "test"
    ) as scratch:
        actual = connected_components(spark.createDataFrame(edges), scratch).collect()
    assert sorted(actual) == sorted(
        pair for pair in expected_roots.items() if pair[0] != pair[1]
    )


def test_rejects_invalid_similarity_config():
    with pytest.raises(ValueError, match="percent"):
        SimilarityConfig(percent=0)
