"""Helpers for running NumPy kernels over text columns in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Kernels need tens of bytes of working memory per byte of text in a slice.
SLICE_SIZE = 1 << 20
SLICE_ROWS = 1 << 12


class _PickleByValue:
    """Unpickles as the wrapped object, even on an executor without this package installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model. Each worker unpickles it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def clean_text(column: str) -> Column:
    """Prepare text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def apply_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, values: Column
) -> Column:
    """Apply ``kernel`` to slices of ``values`` in an Arrow UDF, producing one value per row."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch))

    return arrow_udf(process_batches, return_type)(values)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split a string or list array into slices of about ``SLICE_SIZE`` bytes or elements.

    An oversized value is never split. Structs are sized by their first field.
    """
    payload = values.field(0) if pa.types.is_struct(values.type) else values
    length_fn = (
        pc.list_value_length if pa.types.is_list(payload.type) else pc.binary_length
    )
    sizes = np.maximum(
        length_fn(payload).fill_null(0).to_numpy(), SLICE_SIZE // SLICE_ROWS
    )
    for start, end in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // SLICE_SIZE)
    ):
        yield values[start:end]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.ones(len(keys) + 1, dtype=bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each segment. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype=np.int64)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=np.int64)
    return sums


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each segment of consecutive ``lists`` into a single list."""
    return to_list_array(
        sizes_to_offsets(pc.list_value_length(lists).to_numpy())[offsets],
        lists.flatten(),
    )


def to_binary_array(offsets: np.ndarray, data: bytes) -> pa.Array:
    """Build an Arrow array with one binary value per segment of ``data``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit them."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets that delimit them."""
    code_points = np.frombuffer(
        to_utf8_buffer(texts)[0].decode().encode("utf-32-le"), np.uint32
    )
    return code_points, sizes_to_offsets(pc.utf8_length(texts).to_numpy())


class CharacterTable:
    """Lookup table from code point to class (1 to 255) that memoizes ``classify`` per character."""

    def __init__(self, classify: Callable[[str], int]) -> None:
        self._classify = classify
        self._known = np.zeros(0, dtype=np.uint8)

    def __call__(self, code_points: np.ndarray) -> np.ndarray:
        pad_width = int(code_points.max(initial=0)) + 1 - len(self._known)
        if pad_width > 0:
            self._known = np.pad(self._known, (0, pad_width))
        classes = self._known.take(code_points)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == 0]).tolist():
            self._known[code_point] = self._classify(chr(code_point))
        return self._known.take(code_points)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened into one array.

    The words of text i are ``values[offsets[i] : offsets[i + 1]]``. ``starts`` and ``ends`` are
    their byte offsets in the buffer returned by ``to_utf8_buffer``.
    """

    values: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: str, fold_case: bool = True) -> Words:
    """Split texts into words on ASCII ``separators``. ``fold_case`` lowercases A to Z only."""
    data, text_offsets = to_utf8_buffer(texts)
    sep_bytes = separators.encode("ascii")
    in_word = np.frombuffer(
        data.translate(bytes(byte not in sep_bytes for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = (data.lower() if fold_case else data).translate(None, sep_bytes)
    values = to_binary_array(sizes_to_offsets(ends - starts), word_bytes)
    return Words(values, np.searchsorted(starts, text_offsets), starts, ends)
