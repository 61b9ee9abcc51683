import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairscope.llm.decontamination.automaton import NO_SYMBOL, AhoCorasickAutomaton
from pairscope.llm.decontamination.passages import find_benchmark_passages
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    physical_plan,
    random_words,
)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=4), max_size=6),
    st.lists(st.integers(NO_SYMBOL, 2), max_size=40),
)
def test_automaton_finds_all_matches_across_lanes(patterns, symbols):
    patterns, stream = [[0, 1, 2], *patterns], symbols * 5
    automaton = AhoCorasickAutomaton(
        np.array([[*p, *[NO_SYMBOL] * (4 - len(p))] for p in patterns])
    )
    expected = {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, automaton.pattern_states)
        for start in range(len(stream))
        if stream[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.scan(np.array(stream, dtype=np.int32)))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "automaton_bytes", [1 << 20, 150], ids=["one automaton", "several"]
)
def test_matches_brute_force_on_random_corpus(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_text(word_limit: int) -> str:
        words = rng.choices(
            ["a", "A", "b", "é", "É", "7", "😀"], k=rng.randrange(2, word_limit)
        )
        return "".join(word + rng.choice([" ", "_", ",\n", "\x00"]) for word in words)

    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(30) for _ in range(200))])
    )
    items = list(
        enumerate([None, "", "...", "x", *(generate_text(9) for _ in range(20))])
    )
    items += [items[-1], (100, items[-1][1])]
    input_dfs = create_documents_df(spark, texts.items()), create_benchmark_df(
        spark, items
    )
    result_df = find_benchmark_passages(
        *input_dfs, window=4, automaton_bytes=automaton_bytes
    )

    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in result_df.collect()
    }
    assert actual == find_benchmark_hits(texts, items, 4)


def test_question_and_answer_spans_use_original_text_offsets(spark):
    benchmark_df = spark.createDataFrame(
        [("q1", "what is the café's name", "Zoë Bar"), (None, "unlisted words", None)],
        "item_id string, question string, answer string",
    )
    text = "😀 Q: WHAT  is -- the café's name?\nA: surely zoë, bar! So unlisted words"
    docs_df = create_documents_df(
        spark, [(0, "ü zoë"), (1, "bar"), (2, text)]
    ).coalesce(1)
    result_df = find_benchmark_passages(
        docs_df, benchmark_df, window=3, item_texts=["question", "answer"]
    )
    *clean_rows, row = result_df.collect()

    passages = [text[span.start : span.end] for span in row.spans]
    assert passages == ["WHAT  is -- the café's name", "zoë, bar", "unlisted words"]
    assert [(span.first_word, span.n_words) for span in row.spans] == [
        (2, 6),
        (10, 2),
        (13, 2),
    ]
    assert row.item_ids == ["q1"] and [row.spans for row in clean_rows] == [[], []]


def test_finds_passage_at_end_of_long_text_without_shuffle(spark):
    words = random_words(0, 400_000)
    docs_df = create_documents_df(spark, [(0, " ".join(words))])
    result_df = find_benchmark_passages(
        docs_df, create_benchmark_df(spark, [(7, " ".join(words[-12:]))])
    )
    assert "Exchange" not in physical_plan(result_df)
    assert result_df.select("n_words", "n_hit", "item_ids").collect() == [
        (400_000, 12, ["7"])
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_benchmark_passages(
        create_documents_df(spark, [(0, "a b")]), create_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(0, "a b", 2, 0, [], [])]
