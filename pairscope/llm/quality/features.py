"""Language-agnostic, document-level features that distinguish prose from low-quality text."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairscope.functions.sampling import splitmix64
from pairscope.llm.batches import (
    CharacterTable,
    to_code_points,
    offsets_to_segment_ids,
    segment_sums,
    find_run_offsets,
    split_words,
)
from pairscope.llm.columns import WHITE_SPACE

_CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "blank",
    "stop",
    "shout",
    "punctuation",
    "symbol",
)

FEATURES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "log_chars",
    "word_length",
    "short_word_share",
    "long_word_share",
    "doubled_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "top_line_share",
)

_SHORT_WORD, _LONG_WORD = 3, 20
_ITEM_BITS = np.uint64(48)


def _classify(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        char_class = "upper" if category == "Lu" else "lower"
    elif character.isspace():
        char_class = "blank"
    elif character in ".,。，、":
        char_class = "stop"
    elif character in "!?！？":
        char_class = "shout"
    elif category[0] == "P" and character not in "#%&*@\\_":
        char_class = "punctuation"
    else:
        char_class = "digit" if category[0] == "N" else "symbol"
    return 1 + _CHARACTER_CLASSES.index(char_class)


_CHARACTER_CLASS_TABLE = CharacterTable(_classify)


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text in a batch slice. All are 0 for an empty text."""
    code_points, offsets = to_code_points(texts)
    width = 1 + len(_CHARACTER_CLASSES)
    class_counts = np.bincount(
        offsets_to_segment_ids(offsets) * width + _CHARACTER_CLASS_TABLE(code_points),
        minlength=len(texts) * width,
    )

    words = split_words(texts, WHITE_SPACE)
    lines = split_words(texts, "\n")
    n_words = np.diff(words.offsets)
    row_ids = offsets_to_segment_ids(words.offsets)
    lengths = pc.utf8_length(words.values.view(pa.large_string())).to_numpy()
    word_ids = _dictionary_encode(words.values)
    repeats_previous = np.zeros(len(word_ids), dtype=bool)
    repeats_previous[1:] = (word_ids[1:] == word_ids[:-1]) & (
        row_ids[1:] == row_ids[:-1]
    )
    word_stats = lengths, lengths <= _SHORT_WORD, lengths > _LONG_WORD, repeats_previous
    in_same_text = row_ids[2:] == row_ids[:-2]
    trigrams = splitmix64(
        splitmix64(word_ids[:-2] << 32 | word_ids[1:-1]) + word_ids[2:]
    ) >> (64 - _ITEM_BITS)

    return np.column_stack(
        [
            *(
                _safe_ratio(count, np.diff(offsets))
                for count in class_counts.reshape(-1, width).T[1:]
            ),
            np.log1p(np.diff(offsets)),
            *(
                _safe_ratio(segment_sums(values, words.offsets), n_words)
                for values in word_stats
            ),
            *_diversity_ratios(row_ids, word_ids, len(texts)),
            *_diversity_ratios(
                row_ids[2:][in_same_text], trigrams[in_same_text], len(texts)
            ),
            _safe_ratio(n_words, np.diff(lines.offsets)),
            *_diversity_ratios(
                offsets_to_segment_ids(lines.offsets),
                _dictionary_encode(lines.values),
                len(texts),
            ),
        ]
    )


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.uint64)


def _safe_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _diversity_ratios(
    row_ids: np.ndarray, items: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct item ratio and the relative frequency of its most common item."""
    keys = np.sort(row_ids.astype(np.uint64) << _ITEM_BITS | items)
    runs = find_run_offsets(keys)
    run_row_ids = row_ids[runs[:-1]]
    totals = np.bincount(row_ids, minlength=n_rows)
    max_counts = np.zeros(n_rows, dtype=np.int64)
    np.maximum.at(max_counts, run_row_ids, np.diff(runs))
    return _safe_ratio(np.bincount(run_row_ids, minlength=n_rows), totals), _safe_ratio(
        max_counts, totals
    )
