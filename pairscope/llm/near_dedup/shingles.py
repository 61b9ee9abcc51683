"""Word shingle sets and their min-max signatures, fingerprints and parity sketches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from pairscope.functions.sampling import splitmix64
from pairscope.llm.batches import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    find_run_offsets,
    split_words,
)
from pairscope.llm.columns import WHITE_SPACE

SKETCH_WORDS = 32

_SKETCH_PAIRS_PER_STEP = 1 << 12
_MATRIX_CELLS_PER_STEP = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent``. A pair becomes a candidate if its signatures agree on all ``band_values``
    values in any of the ``bands`` bands. With the defaults, the false negative rate is 3e-6 at the
    threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_values: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_values) < 1
        ):
            raise ValueError(
                f"percent must be from 1 to 100, and all sizes positive: {self}"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text with fewer than ``shingle_words`` words yields a single shingle.
        """
        words = split_words(texts, WHITE_SPACE)
        encoded = words.values.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        # Zero-pad each text so that shingles never span two texts and short texts fill a shingle.
        n_words = np.diff(words.offsets)
        padding = self.shingle_words - 1
        starts = sizes_to_offsets(n_words + padding)
        padded_hashes = np.zeros(starts[-1] + padding, dtype=np.uint64)
        positions = np.arange(len(encoded)) + padding * offsets_to_segment_ids(
            words.offsets
        )
        padded_hashes[positions] = hashes[encoded.indices.to_numpy()]
        shingles = np.zeros(starts[-1], dtype=np.uint64)
        for offset in range(self.shingle_words):
            shingles = splitmix64(
                shingles + padded_hashes[offset : offset + len(shingles)]
            )
        ends = starts[:-1] + np.maximum(n_words - padding, n_words > 0)
        sorted_shingles = (
            np.sort(shingles[a:b]) for a, b in zip(starts.tolist(), ends.tolist())
        )
        return [values[find_run_offsets(values)[:-1]] for values in sorted_shingles]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return each non-empty set's minima under several permutations, followed by its maxima.

        Two sets share a minimum or a maximum with probability equal to their Jaccard similarity.
        Using both halves the number of hash evaluations and, because they are negatively
        correlated, lowers the variance (Ji et al., 2013, "Min-Max Hash for Jaccard Similarity").
        """
        n_values = self.bands * self.band_values
        n_permutations = -(-n_values // 2)
        streams = splitmix64(np.arange(2 * n_permutations, dtype=np.uint64))
        hash_params = (
            splitmix64(streams + self.seed % (1 << 64)).astype(np.uint32).reshape(2, -1)
        )
        values = np.concatenate(sets).astype(np.uint32)
        starts = sizes_to_offsets([len(shingles) for shingles in sets])[:-1]
        extrema = np.empty((2, n_permutations, len(sets)), dtype=np.uint32)
        permuted = np.empty_like(values)
        for i, (mask, multiplier) in enumerate(zip(hash_params[0], hash_params[1] | 1)):
            np.multiply(
                np.bitwise_xor(values, mask, out=permuted), multiplier, out=permuted
            )
            np.minimum.reduceat(permuted, starts, out=extrema[0, i])
            np.maximum.reduceat(permuted, starts, out=extrema[1, i])
        return extrema.reshape(-1, len(sets))[:n_values].T

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one 64-bit LSH bucket key per signature band for each non-empty set."""
        if not sets:
            return np.empty((0, self.bands), dtype=np.int64)
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.band_values)
        keys = splitmix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for values in np.moveaxis(banded, 2, 0):
            keys = splitmix64(keys + values)
        return keys.astype(np.int64)

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two sets meets the threshold."""
        n_union = (
            len(find_run_offsets(np.sort(np.concatenate([left, right]), kind="stable")))
            - 1
        )
        return (
            n_union > 0
            and 100 * (len(left) + len(right) - n_union) >= self.percent * n_union
        )

    def link_matrix(
        self, left: list[np.ndarray], right: list[np.ndarray]
    ) -> np.ndarray:
        """Compute ``links`` for every pair of non-empty sets from ``left`` and ``right``."""
        intersections = _intersection_sizes(left, right)
        totals = np.add.outer([*map(len, left)], [*map(len, right)])
        return 100 * intersections >= self.percent * (totals - intersections)

    def closeness(
        self, sizes: np.ndarray, sketches: np.ndarray, rows: slice, columns: slice
    ) -> np.ndarray:
        """Return Jaccard upper bounds between two slices of sets, or 0 if below the threshold."""
        distances = np.empty((len(sizes[rows]), len(sizes[columns])), dtype=np.int64)
        step = max(1, _SKETCH_PAIRS_PER_STEP // max(1, distances.shape[1]))
        for start in range(0, len(distances), step):
            bits = sketches[rows][start : start + step, None] ^ sketches[columns]
            np.bitwise_count(bits).sum(axis=2, out=distances[start : start + step])
        total = sizes[rows, None] + sizes[columns]
        distances = np.maximum(distances, np.abs(sizes[rows, None] - sizes[columns]))
        is_candidate = 100 * (total - distances) >= self.percent * (total + distances)
        return np.where(is_candidate, (total - distances) / (total + distances), 0.0)


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest that is identical for equal shingle sets."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """Return a bitmap of ``SKETCH_WORDS`` 64-bit words per set, where each shingle flips one bit.

    The Hamming distance between two sketches is at most the size of their sets' symmetric
    difference, so sketches can prune pairs without false negatives (Sandes et al., 2020, "Bitmap
    Filter"). The longer two texts are, the more they must differ to be pruned.
    """
    n_bits = 64 * SKETCH_WORDS
    counts = [
        np.bincount((shingles % n_bits).astype(np.intp), minlength=n_bits)
        for shingles in sets
    ]
    return np.array([np.packbits(count % 2 == 1) for count in counts]).view(np.uint64)


def _intersection_sizes(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes as the product of two binary indicator matrices.

    The matrices have one column for each shingle that occurs on both sides.
    """
    sizes = np.zeros((len(left), len(right)), dtype=np.int64)
    values = np.concatenate(left + right)
    offsets = sizes_to_offsets([*map(len, left + right)])
    order = np.argsort(values, kind="stable")
    rows = offsets_to_segment_ids(offsets, np.int32)[order]
    runs = find_run_offsets(values[order])
    on_both_sides = (rows[runs[:-1]] < len(left)) & (rows[runs[1:] - 1] >= len(left))
    rows = rows[on_both_sides.repeat(np.diff(runs))]
    runs = sizes_to_offsets(np.diff(runs)[on_both_sides])

    step = max(1, _MATRIX_CELLS_PER_STEP // len(offsets))
    for start in range(0, len(runs) - 1, step):
        chunk = runs[start : start + step + 1]
        matrix = np.zeros((len(offsets) - 1, len(chunk) - 1), dtype=np.float32)
        matrix[rows[chunk[0] : chunk[-1]], offsets_to_segment_ids(chunk)] = 1
        sizes += (matrix[: len(left)] @ matrix[len(left) :].T).astype(np.int64)
    return sizes
