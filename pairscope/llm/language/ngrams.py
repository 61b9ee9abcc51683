"""Sparse TF-IDF vectorisation of text using hashed character n-grams."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pairscope.llm.batches import (
    to_code_points,
    offsets_to_segment_ids,
    find_run_offsets,
)

MAX_ORDER = 3
# A text's index in its slice and a bucket are packed into one 32-bit key for fast sorting.
_BUCKET_BITS = 18
N_BUCKETS = 1 << _BUCKET_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row i spans ``offsets[i]:offsets[i + 1]`` of ``buckets`` and ``values``."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by the transpose of ``weights``, returning one column per class."""
        products = (row.take(self.buckets) * self.values for row in weights)
        return np.column_stack(
            [np.add.reduceat(terms, self.offsets[:-1]) for terms in products]
        )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count n-grams in a slice of texts, lowercased and space-padded so that no row is empty."""
    padded = pc.binary_join_element_wise(
        " ", pc.utf8_lower(texts.cast(pa.string())), " ", ""
    )
    code_points, text_offsets = to_code_points(padded)
    row_keys = offsets_to_segment_ids(text_offsets, np.uint32) << _BUCKET_BITS
    hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
    keys = []
    for shift in range(MAX_ORDER):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[shift:]
        ) * _HASH_MULTIPLIER
        within_text = row_keys[shift:] == row_keys[: len(hashes)]
        keys.append((row_keys[shift:] | hashes >> (32 - _BUCKET_BITS))[within_text])
    sorted_keys = np.concatenate(keys)
    sorted_keys.sort()
    run_offsets = find_run_offsets(sorted_keys)
    unique_keys = sorted_keys[run_offsets[:-1]]
    offsets = np.append(
        np.searchsorted(unique_keys, row_keys[text_offsets[:-1]]), len(unique_keys)
    )
    return SparseRows(
        offsets, (unique_keys & (N_BUCKETS - 1)).astype(np.intp), np.diff(run_offsets)
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Compute L2-normalised TF-IDF vectors with logarithmic term frequencies."""
    counts = count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf.take(counts.buckets)
    norms = np.sqrt(np.add.reduceat(values * values, counts.offsets[:-1]))
    return replace(counts, values=values / np.repeat(norms, np.diff(counts.offsets)))
