"""A minimal acyclic finite-state transducer (FST) that maps the bytes of words to token ids.

Words share arcs for common prefixes and suffixes, and each id is emitted on the first arc that
determines it (Mihov and Maurel, 2000, "Direct Construction of Minimal Acyclic Subsequential
Transducers"). The FST is stored as one flat array, which all workers on a host memory-map from the
same file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from pairscope.llm.batches import (
    to_list_array,
    concat_lists,
    sizes_to_offsets,
    to_utf8_buffer,
)

_END_OF_WORD, _N_LABELS = 256, 257
_STORAGE_DTYPE = np.dtype("<i4")


def compile_lexicon(entries: Mapping[bytes, Sequence[int]]) -> bytes:
    """Build and serialize the minimal FST that maps each word to its token ids."""
    # A state is a list of (label, output, target) arcs. Only states on the current path can change.
    frozen_states: dict[tuple, int] = {}
    path: list[list[list]] = [[]]

    def freeze_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state = tuple(map(tuple, path.pop()))
            path[-1][-1][2] = frozen_states.setdefault(state, len(frozen_states))

    prev_labels: tuple[int, ...] = ()
    for word in sorted(entries):
        labels = (*word, _END_OF_WORD)
        ids = tuple(entries[word])
        prefix_len = _common_prefix_length(prev_labels, labels)
        freeze_suffix(prefix_len)
        for depth in range(prefix_len):
            arc = path[depth][-1]
            if arc[1]:
                output_prefix_len = _common_prefix_length(arc[1], ids)
                if output_suffix := arc[1][output_prefix_len:]:
                    for child_arc in path[depth + 1]:
                        child_arc[1] = output_suffix + child_arc[1]
                arc[1], ids = arc[1][:output_prefix_len], ids[output_prefix_len:]
        for label in labels[prefix_len:]:
            path[-1].append([label, ids, None])
            path.append([])
            ids = ()
        prev_labels = labels
    freeze_suffix(0)
    return _serialize_states([*frozen_states, path[0]])


def _common_prefix_length(left: Sequence[int], right: Sequence[int]) -> int:
    length = 0
    for a, b in zip(left, right):
        if a != b:
            break
        length += 1
    return length


def _serialize_states(states: list) -> bytes:
    """Serialize states as a header (start state, arc count), then arc keys, targets and outputs.

    A final sentinel arc, with no output and the largest key, terminates failed lookups.
    """
    arcs = [
        (state_id * _N_LABELS + label, target, output)
        for state_id, state in enumerate(states)
        for label, output, target in sorted(state)
    ]
    keys, targets, outputs = zip(*arcs, (len(states) * _N_LABELS, 0, ()))
    offsets = sizes_to_offsets([len(output) for output in outputs]).tolist()
    header = (len(states) - 1, len(keys))
    return np.fromiter(
        chain(header, keys, targets, offsets, *outputs), _STORAGE_DTYPE
    ).tobytes()


class Lexicon:
    """A compiled FST, memory-mapped from a local file."""

    def __init__(self, path: str) -> None:
        data = np.asarray(np.memmap(path, _STORAGE_DTYPE, mode="r"))
        self._start, n_arcs = data[:2].tolist()
        self._keys, self._targets, offsets, ids = np.split(
            data[2:], [n_arcs, 2 * n_arcs, 3 * n_arcs + 1]
        )
        self._outputs = to_list_array(offsets, ids)

    @property
    def n_states(self) -> int:
        return self._start + 1

    def look_up(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's token ids and a mask of the words found in the lexicon.

        The ids of missing words are undefined. The lookup is vectorized: all words advance one byte
        per step until they end or have no matching arc.
        """
        data, offsets = to_utf8_buffer(words)
        labels = np.insert(
            np.frombuffer(data, np.uint8).astype(_STORAGE_DTYPE),
            offsets[1:],
            _END_OF_WORD,
        )
        offsets = offsets + np.arange(len(offsets))
        sentinel = len(self._keys) - 1
        path_arcs = np.full(len(labels), sentinel)
        positions = offsets[:-1]
        states = np.full(len(words), self._start, _STORAGE_DTYPE)
        while len(positions):
            lookup_keys = states * _N_LABELS + labels[positions]
            arcs = np.searchsorted(self._keys, lookup_keys)
            found = self._keys[arcs] == lookup_keys
            path_arcs[positions[found]] = arcs[found]
            is_active = found & (labels[positions] != _END_OF_WORD)
            positions = positions[is_active] + 1
            states = self._targets[arcs[is_active]]
        return (
            concat_lists(self._outputs.take(path_arcs), offsets),
            path_arcs[offsets[1:] - 1] != sentinel,
        )
