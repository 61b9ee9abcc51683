import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairscope.llm.bpe.codec import Decoder, Encoder, build_lexicon, decode, encode
from pairscope.llm.bpe.counting import TokenCounter, count_tokens
from pairscope.llm.bpe.lexicon import Lexicon, compile_lexicon
from pairscope.llm.bpe.merging import TOMBSTONE, WordCache, MergeTable, merge_in_place
from pairscope.llm.bpe.vocabulary import read_vocabulary, tokenizer_path
from pairscope.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df

BYTES = tokenizer_path(ENCODING_TOKENIZER)
WORDS = tokenizer_path(COUNTING_TOKENIZER)
LONG_TEXTS = ["ab" * 60_000, " " * 5000 + "x", "7" * 3000]

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
_TEXT_FRAGMENTS = [
    "'",
    "s",
    "re",
    "l",
    "T",
    " ",
    "\n",
    " ",
    "\x1c",
    "1",
    "!",
    "é",
    "́",
    "Σ",
]
edge_case_texts_strategy = st.lists(
    st.lists(
        st.sampled_from([*_TEXT_FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
    ).map("".join),
    min_size=1,
    max_size=4,
)


def encode_with_reference(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def create_mapped_lexicon(directory: Path, entries) -> Lexicon:
    (directory / "lexicon.bin").write_bytes(compile_lexicon(entries))
    return Lexicon(str(directory / "lexicon.bin"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(BYTES)


def test_encode_matches_reference_for_arbitrary_text(library, tmp_path):
    known_words = ["s", " re", "'s", "!!"]
    lexicon = create_mapped_lexicon(
        tmp_path,
        dict(
            zip(
                map(str.encode, known_words),
                encode_with_reference(library, known_words),
            )
        ),
    )
    encoder = Encoder(BYTES)

    @hypothesis_settings
    @given(edge_case_texts_strategy)
    def check(texts):
        assert encoder.encode(
            pa.array(texts), lexicon
        ).to_pylist() == encode_with_reference(library, texts)

    check()


def test_decode_matches_reference_for_arbitrary_ids(library):
    decoder = Decoder(BYTES)

    @hypothesis_settings
    @given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
    def check(token_ids):
        [text] = decoder.decode(pa.array([token_ids], pa.list_(pa.int32()))).to_pylist()
        assert text == library.decode(token_ids, skip_special_tokens=False)

    check()


@pytest.mark.parametrize("path", [WORDS, BYTES], ids=["word ends", "bytes"])
def test_token_counts_match_reference_for_arbitrary_text(path):
    counter = TokenCounter(path)
    tokenizer = Tokenizer.from_file(path)

    @hypothesis_settings
    @given(edge_case_texts_strategy)
    def check(texts):
        expected = list(map(len, encode_with_reference(tokenizer, texts)))
        assert counter.count(pa.array(texts)).to_pylist() == expected

    check()


def test_token_counts_match_reference_for_latin_characters():
    texts = [f"A{c}'S{c}{c}7{c}!{c}" for c in map(chr, range(0x400))]
    expected = encode_with_reference(Tokenizer.from_file(WORDS), texts)
    assert TokenCounter(WORDS).count(pa.array(texts)).to_pylist() == list(
        map(len, expected)
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 1), min_size=1, max_size=12))
def test_vectorized_and_in_place_merges_match_on_overlapping_pairs(word):
    merges = {
        (0, 0): (0, 2),
        (2, 0): (1, 3),
        (1, 2): (2, 4),
        (0, 1): (3, 5),
        (2, 2): (4, 6),
    }
    vectorized_result = MergeTable(merges).merge(np.array([word]))[0].tolist()
    assert merge_in_place(word, merges) == vectorized_result.count(TOMBSTONE)
    assert word == vectorized_result


def test_lexicon_lookup_returns_exactly_the_stored_entries(tmp_path_factory):
    word_strategy = st.lists(st.sampled_from([0, 97, 255]), min_size=1, max_size=4).map(
        bytes
    )

    @settings(hypothesis_settings, max_examples=100)
    @given(
        st.dictionaries(word_strategy, st.lists(st.integers(0, 2))),
        st.lists(word_strategy, min_size=1),
    )
    def check(entries, extra_words):
        lookup_words = [*entries, *extra_words]
        token_ids, is_known = create_mapped_lexicon(
            tmp_path_factory.mktemp("lexicon"), entries
        ).look_up(pa.array(lookup_words))
        assert list(is_known) == [word in entries for word in lookup_words]
        assert token_ids.filter(is_known).to_pylist() == [
            entries[w] for w in lookup_words if w in entries
        ]

    check()


def test_lexicon_shares_states_for_common_suffixes(tmp_path):
    stems = {b"b": 1, b"c": 2, b"d": 3}
    lexicon = create_mapped_lexicon(
        tmp_path, {stem + b"ing": [token_id, 9] for stem, token_id in stems.items()}
    )
    assert lexicon.n_states == len("bing") + 2


def test_edge_case_and_long_texts_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS, *["the same words"] * 5]
    rows = sorted(
        decode(
            encode(create_documents_df(spark, enumerate(texts)), BYTES), BYTES
        ).collect()
    )
    assert [row.token_ids for row in rows] == encode_with_reference(library, texts)
    assert [row.decoded for row in rows] == [text or "" for text in texts]


def test_lexicon_stores_most_frequent_words_and_is_reusable(spark, library, tmp_path):
    corpus_df = create_documents_df(
        spark, enumerate([" often" * 5, " tied b tied b", " rare"])
    )
    path = build_lexicon(corpus_df, BYTES, str(tmp_path), max_words=2, min_count=2)
    _, is_known = Lexicon(path).look_up(
        pa.array([b" often", b" b", b" tied", b" rare"])
    )
    assert list(is_known) == [True, True, False, False]

    [row] = encode(
        create_documents_df(spark, [(0, "not often seen")]), BYTES, path
    ).collect()
    assert [row.token_ids] == encode_with_reference(library, [row.text])
    with pytest.raises(ValueError, match="not built for"):
        encode(corpus_df, WORDS, path)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([64, None, -1, 10**12, 65],)], "ids array<long>"
    )
    assert [row.decoded for row in decode(ids_df, BYTES, "ids").collect()] == [
        "",
        "",
        "ab",
    ]


def test_count_tokens_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, *LONG_TEXTS]
    rows = sorted(
        count_tokens(create_documents_df(spark, enumerate(texts)), WORDS).collect()
    )
    expected = encode_with_reference(Tokenizer.from_file(WORDS), texts)
    assert [row.n_tokens for row in rows] == list(map(len, expected))


def test_word_cache_respects_capacity_and_max_word_length():
    cache = WordCache(len, capacity=2, longest=3)
    assert [cache[word] for word in ("a", "bb", "ccc", "dddd")] == [1, 2, 3, 4]
    assert cache == {"ccc": 3}


def test_rejects_unsupported_tokenizers(tmp_path):
    with pytest.raises(ValueError, match="alters texts"):
        Encoder(WORDS)
    config = json.loads(Path(BYTES).read_text(encoding="utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        read_vocabulary(str(tmp_path / "dropout.json"))
