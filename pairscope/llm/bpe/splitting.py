"""Vectorized pre-tokenization: splits texts into the words that byte-level BPE is applied to.

A word is a contraction, a run of letters, digits or other symbols with an optional leading space,
or a run of whitespace. These rules depend only on adjacent characters, so they are implemented as
array operations.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from pairscope.llm.batches import (
    CharacterTable,
    to_binary_array,
    to_code_points,
    to_utf8_buffer,
)

_LETTER, _DIGIT, _SIGN, _BLANK = 1, 2, 3, 4
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


def _classify(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((_LETTER, "a"), (_DIGIT, "1"), (_SIGN, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return char_class
    return _BLANK


class WordSplitter:
    """Splits texts into words. Each special token is one word and acts as a text boundary."""

    def __init__(self, special_pattern: re.Pattern[str]) -> None:
        self._special = special_pattern
        self._classes = CharacterTable(_classify)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat binary array of all words, and each text's offsets into that array."""
        data, _ = to_utf8_buffer(texts)
        joined_text, (code_points, text_offsets) = data.decode(), to_code_points(texts)
        special_spans = [
            match.span()
            for start, end in pairwise(text_offsets.tolist())
            for match in self._special.finditer(joined_text, start, end)
        ]
        is_boundary = np.zeros(len(code_points) + 1, dtype=bool)
        is_boundary[text_offsets] = is_boundary[
            np.array(special_spans, dtype=np.int64)
        ] = True

        split_mask = self._cuts_between_runs(code_points, is_boundary)
        for start, end in map(re.Match.span, _CONTRACTION.finditer(joined_text)):
            if split_mask[start] and not (
                is_boundary[start + 1] or is_boundary[end - 1]
            ):
                split_mask[start + 1], split_mask[end] = False, True
        for start, end in special_spans:
            split_mask[start + 1 : end] = False

        starts = np.flatnonzero(split_mask)
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        return to_binary_array(byte_offsets[starts], data), np.searchsorted(
            starts, text_offsets
        )

    def _cuts_between_runs(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        classes = self._classes(code_points)
        split_mask = is_boundary.copy()
        is_whitespace = classes == _BLANK
        split_mask[1:-1] |= (classes[1:] != classes[:-1]) & (
            code_points[:-1] != ord(" ")
        )
        # Split off the last character of a whitespace run when non-whitespace follows it.
        split_mask[:-2] |= is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
        return split_mask
