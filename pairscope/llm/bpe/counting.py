"""Token counting without materializing tokens: each word's symbol count minus its merge count."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from pairscope.llm.batches import (
    apply_kernel,
    clean_text,
    segment_sums,
    broadcast_model,
    split_words,
)
from pairscope.llm.bpe.merging import WordCache, merge_in_place
from pairscope.llm.bpe.vocabulary import byte_alphabet, read_vocabulary
from pairscope.llm.columns import WHITE_SPACE

# The two caches together use about 150 MB per worker.
_RUNS_REMEMBERED = 1 << 18
_WORDS_REMEMBERED = 1 << 20

_FIRST_COMBINING_MARK = "\N{COMBINING GRAVE ACCENT}"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """Add an ``n_tokens`` column with the number of byte-level BPE tokens in each text.

    No tokens are added, and there is no truncation or padding. A special token in the text counts
    as one token. Null or empty text has zero tokens. All rows, including duplicates, and all
    columns are preserved, except that an existing ``n_tokens`` column is overwritten.
    """
    counter = broadcast_model(docs.sparkSession, TokenCounter(tokenizer_file))
    counts = apply_kernel(
        lambda texts: counter.value.count(texts), "long", clean_text(text)
    )
    return docs.withColumn("n_tokens", counts)


class TokenCounter:
    """Counts tokens, caching the counts for a bounded number of words."""

    def __init__(self, tokenizer_file: str) -> None:
        vocabulary = read_vocabulary(tokenizer_file)
        self._merges = vocabulary.merges
        self._special = vocabulary.special_pattern
        self._inner_ids, self._last_ids = (
            [vocabulary.ids[character + suffix] for character in byte_alphabet()]
            for suffix in ("", vocabulary.word_end)
        )
        self._words = PreTokenizer(tokenizer_file, vocabulary.settings).words
        # Split on whitespace the tokenizer drops anyway, so each distinct run is counted only once.
        self._dropped = "".join(
            c for c in WHITE_SPACE if self._words(f"a{c}b") == [b"a", b"b"]
        )
        self._run_counts = WordCache(self._count_run, _RUNS_REMEMBERED)
        self._word_counts = WordCache(self._count_word, _WORDS_REMEMBERED)

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        runs = split_words(texts, self._dropped, fold_case=False)
        dict_encoded = runs.values.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            map(self._run_counts.__getitem__, distinct), np.int64, len(distinct)
        )
        return pa.array(
            segment_sums(counts[dict_encoded.indices.to_numpy()], runs.offsets)
        )

    def _count_run(self, run: bytes) -> int:
        parts = self._special.split(run.decode())
        n_tokens = len(parts) - 1
        for part in parts:
            for word in self._words(part):
                n_tokens += self._word_counts[word]
        return n_tokens

    def _count_word(self, word: bytes) -> int:
        symbols = [
            *map(self._inner_ids.__getitem__, word[:-1]),
            self._last_ids[word[-1]],
        ]
        return len(symbols) - merge_in_place(symbols, self._merges)


class PreTokenizer:
    """Splits text into words, as bytes, using the tokenizer file's normalizer and pre-tokenizer.

    Calling the ``tokenizers`` library costs as much as all the BPE merging. If the tokenizer only
    lowercases text and extracts words with a regex, Latin text therefore takes a fast path. This is
    safe because such text is already in NFC, and its letters and case mappings are the same in
    every Unicode version.
    """

    def __init__(self, tokenizer_file: str, settings: dict) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._to_latin_1 = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        self._pattern = None
        match settings:
            case {
                "normalizer": {"normalizers": normalizers},
                "pre_tokenizer": {
                    "pretokenizers": [
                        {
                            "pattern": {"Regex": pattern},
                            "behavior": "Removed",
                            "invert": True,
                        },
                        {
                            "type": "ByteLevel",
                            "add_prefix_space": False,
                            "use_regex": False,
                        },
                    ]
                },
            } if (
                normalizers == _LOWERCASE_NORMALIZERS
            ):
                compiled = regex.compile(pattern)
                if not compiled.groups and not compiled.search(WHITE_SPACE):
                    self._pattern = compiled

    def words(self, text: str) -> list[bytes]:
        if self._pattern and (text.isascii() or max(text) < _FIRST_COMBINING_MARK):
            return [*map(str.encode, self._pattern.findall(text.lower()))]
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        pieces = self._splitter.pre_tokenize_str(text)
        return [
            piece.translate(self._to_latin_1).encode("latin-1") for piece, _ in pieces
        ]
