"""Deterministic random values and log-uniform negative sampling.

Random values are hashes of a seed and a row's key. They don't depend on row order or
partitioning, so a retried task draws the same values.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    expm1,
    floor,
    get,
    least,
    lit,
    log1p,
    raise_error,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
SPLITMIX_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MIXERS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


def splitmix64(state: np.ndarray) -> np.ndarray:
    """Return the next SplitMix64 output for each unsigned 64-bit state."""
    bits = state + SPLITMIX_STEP
    for shift, multiplier in _SPLITMIX_MIXERS:
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))


def row_uniforms(matrix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Hash each row to a uniform value in (0, 1), determined by its contents and ``rng``."""
    salts = rng.integers(1 << 64, size=matrix.shape[1], dtype=np.uint64)
    hashes = splitmix64(matrix.astype(np.float64).view(np.uint64) ^ salts).sum(axis=1)
    return ((hashes >> np.uint64(12)) + 0.5) / (1 << 52)


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a 64-bit hash of the seed and the given columns."""
    return xxhash64(lit(seed).cast("bigint"), *key_cols)


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a uniform value in (0, 1), determined by the seed and the given columns."""
    return (shiftrightunsigned(seeded_hash(seed, *key_cols), 12) + lit(0.5)) / float(
        1 << 52
    )


def log_uniform_probability(label: Column, n_labels: int) -> Column:
    """Return the per-draw probability of ``label``: ln((label + 2) / (label + 1)) / ln(n + 1)."""
    return log1p(1.0 / (label + 1.0)) / math.log1p(n_labels)


def inclusion_probability(label: Column, n_labels: int, n_draws: Column) -> Column:
    """Return the probability that ``label`` is sampled at least once in ``n_draws`` draws."""
    return 1.0 - F.pow(1.0 - log_uniform_probability(label, n_labels), n_draws)


def draw_negatives(
    n_labels: int, n_negatives: int, seed: int, *key_cols: Column | str
) -> Column:
    """Sample labels from a log-uniform distribution until ``n_negatives`` are distinct.

    Returns a struct of ``labels``, in order of first occurrence, and ``draws``, the number of
    draws required.
    """
    if not 1 <= n_negatives <= n_labels:
        raise ValueError(
            f"cannot draw {n_negatives} distinct negatives from {n_labels} labels"
        )

    def draw_label(attempt: Column) -> Column:
        label = floor(expm1(uniform(seed, attempt, *key_cols) * math.log1p(n_labels)))
        return least(label, lit(n_labels - 1))

    def take_distinct(samples: Column) -> Column:
        labels = F.slice(array_distinct(samples), 1, n_negatives)
        n_draws = array_position(samples, get(labels, n_negatives - 1)).cast("int")
        return when(
            n_draws.isNotNull(), struct(labels.alias("labels"), n_draws.alias("draws"))
        )

    def try_sample(max_draws: int) -> Column:
        samples = transform(sequence(lit(1), lit(max_draws)), draw_label)
        return transform(array(samples), take_distinct)[0]

    # Try a short sequence first to keep the common case cheap; the fallback extends that sequence.
    # Each draw is a new label with at least this probability, so the fallback almost never fails.
    min_new_label_prob = 1.0 - math.log(n_negatives) / math.log1p(n_labels)
    fallback_draws = math.ceil((2 * n_negatives + 150) / min_new_label_prob)
    return coalesce(
        try_sample(4 * n_negatives),
        try_sample(fallback_draws),
        raise_error("the sampler ran out of draws"),
    )
