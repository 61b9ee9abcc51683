"""BPE merging over a linked list of symbols: lowest rank first, with ties broken left to right."""

from __future__ import annotations

from collections.abc import Callable, Sized
from heapq import heapify, heappop, heappush

import numpy as np

# Maps each mergeable pair of symbols to its (rank, merged symbol).
Merges = dict[tuple[int, int], tuple[int, int]]

TOMBSTONE = -1


def merge_in_place(symbols: list[int], merges: Merges) -> int:
    """Apply BPE merges to one word in place using a heap, and return the number of merges.

    The left symbol of a pair is replaced by the merged symbol and the right by ``TOMBSTONE``. This
    takes O(n log n) for n symbols, so even a text with no spaces can be merged in full.
    """
    size, get_rule = len(symbols), merges.get
    prev_idx = list(range(-1, size))
    next_idx = list(range(1, size + 1))
    heap = [
        (rule, i)
        for i, rule in enumerate(map(get_rule, zip(symbols, symbols[1:])))
        if rule
    ]
    heapify(heap)
    n_merges = 0
    while heap:
        rule, left = heappop(heap)
        right = next_idx[left]
        if right == size or get_rule((symbols[left], symbols[right])) is not rule:
            continue
        n_merges += 1
        symbols[left], symbols[right] = rule[1], TOMBSTONE
        predecessor = prev_idx[left]
        successor = next_idx[right]
        next_idx[left], prev_idx[successor] = successor, left
        if predecessor >= 0 and (new_rule := get_rule((symbols[predecessor], rule[1]))):
            heappush(heap, (new_rule, predecessor))
        if successor < size and (new_rule := get_rule((rule[1], symbols[successor]))):
            heappush(heap, (new_rule, left))
    return n_merges


class MergeTable:
    """Vectorized BPE merging for a batch of short words, with one word per matrix row."""

    def __init__(self, merges: Merges) -> None:
        rules = np.array(
            [(*pair, *rule) for pair, rule in sorted(merges.items())], dtype=np.int64
        )
        left, right, ranks, merged_ids = rules.reshape(-1, 4).T
        self._never = int(ranks.max(initial=0)) + 1
        self._pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = np.append(ranks, self._never).astype(np.int32)
        self._results = np.zeros(self._never, dtype=np.int32)
        self._results[ranks] = merged_ids

    def merge(self, words: np.ndarray) -> np.ndarray:
        """Return the merged rows. ``TOMBSTONE`` pads the input and marks gaps in the output."""
        padded = np.pad(words, ((0, 0), (1, 1)), constant_values=TOMBSTONE)
        symbols = padded.reshape(-1)
        width = padded.shape[1]
        prev_idx = np.arange(-1, symbols.size - 1)
        next_idx = np.arange(1, symbols.size + 1)
        ranks = np.full(symbols.size, self._never, dtype=np.int32)
        rows = np.arange(len(words))
        changed = np.flatnonzero(symbols != TOMBSTONE)
        while len(rows):
            ranks[changed] = self._rank(symbols[changed], symbols[next_idx[changed]])
            left = rows * width + ranks.reshape(-1, width)[rows].argmin(axis=1)
            can_merge = ranks[left] != self._never
            rows, left = rows[can_merge], left[can_merge]
            right = next_idx[left]
            symbols[left] = self._results[ranks[left]]
            symbols[right], ranks[right] = TOMBSTONE, self._never
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            changed = np.concatenate([prev_idx[left], left])
        return padded[:, 1:-1]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], self._never
        )


class WordCache(dict):
    """Memoizes ``compute`` for short words, evicting all entries when the cache is full."""

    def __init__(self, compute: Callable, capacity: int, longest: int = 64) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest = longest

    def __missing__(self, word: Sized):
        value = self._compute(word)
        if len(word) <= self._longest:
            if len(self) >= self._capacity:
                self.clear()
            self[word] = value
        return value
