"""Scan documents for word n-grams from benchmark items and locate the matches in the original text.

The n-grams of all items are compiled into an automaton, which is broadcast so that documents can be
scanned without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode,
    flatten,
    inline,
    lit,
    md5,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from pairscope.llm.batches import (
    apply_kernel,
    to_list_array,
    clean_text,
    offsets_to_segment_ids,
    find_run_offsets,
    broadcast_model,
    split_words,
    to_utf8_buffer,
)
from pairscope.llm.columns import unique_column_name, expand_struct
from pairscope.llm.decontamination.automaton import NO_SYMBOL, AhoCorasickAutomaton
from pairscope.runtime.workspace import checkpoint

_SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())

_SPAN_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("first_word", "n_words", "start", "end")]
)
_FINDINGS_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>,"
    " spans array<struct<first_word: long, n_words: long, start: long, end: long>>"
)


def find_benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text: str = "text",
    item_texts: Sequence[str] = ("text",),
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``spans`` columns describing benchmark matches.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every
    n-gram of ``window`` words in an item's ``item_texts`` columns, such as its question and answer,
    is searched for; a shorter text must match in full. ``n_hit`` is the number of document words
    covered by any match. ``spans`` lists the contiguous runs of those words as first_word, n_words,
    and start and end code point offsets in the original text. ``item_ids`` holds the distinct
    matched ``item_id`` values, as sorted strings.

    Null and empty texts have no words, in both documents and items. An item with a null id still
    matches but is omitted from ``item_ids``. Items are deduplicated, and items that share an n-gram
    are all listed. Every row, including duplicates, is scanned in full. Input columns are
    preserved, except that the four output columns are overwritten if they exist.

    An automaton takes about 30 bytes per byte of item text. If the text exceeds
    ``automaton_bytes``, the items are sharded across several automata, which run sequentially and
    produce the same result.
    """
    texts_df = items.select(
        col("item_id").cast("string").alias("item_id"),
        explode(array(*map(clean_text, item_texts))).alias("text"),
    ).distinct()
    n_bytes = texts_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = max(1, -(-(n_bytes or 0) // automaton_bytes))

    shard_id = pmod(xxhash64("item_id", "text"), n_shards)
    final_shard, *other_shards = (
        texts_df.filter(shard_id == i) for i in range(n_shards)
    )
    doc_text = clean_text(text)
    if not other_shards:
        return expand_struct(docs, _scan(final_shard, window, doc_text))

    digest_col = unique_column_name(docs, "digest")
    prior_col = unique_column_name(docs, "earlier")
    prior_df = _scan_by_digest(docs, other_shards, window, doc_text).toDF(
        digest_col, prior_col
    )
    joined_df = docs.join(
        prior_df.hint("merge"), md5(doc_text) == col(digest_col), "left"
    )
    return expand_struct(
        joined_df, _scan(final_shard, window, doc_text, col(prior_col))
    ).drop(digest_col, prior_col)


def _scan_by_digest(
    docs: DataFrame, shards: Sequence[DataFrame], window: int, text: Column
) -> DataFrame:
    """Scan once per shard and checkpoint the item ids and spans of matching texts by MD5 digest."""

    def scan_shard(items: DataFrame) -> DataFrame:
        # The generator blocks predicate pushdown, which would make Spark evaluate the scan twice.
        fields = inline(array(_scan(items, window, text)))
        scanned_df = docs.select(md5(text).alias("digest"), fields)
        return checkpoint(scanned_df.filter("n_hit > 0").distinct())

    item_ids, spans = (flatten(collect_list(name)) for name in ("item_ids", "spans"))
    item_ids = sort_array(array_distinct(item_ids))
    matches = struct(item_ids.alias("item_ids"), spans.alias("spans"))
    return checkpoint(
        reduce(DataFrame.union, map(scan_shard, shards)).groupBy("digest").agg(matches)
    )


def _scan(
    items: DataFrame, window: int, text: Column, prior: Column | None = None
) -> Column:
    prior = lit(None).cast(f"struct<{_FINDINGS_SCHEMA}>") if prior is None else prior
    scanner = broadcast_model(
        items.sparkSession, PassageScanner(items.toArrow(), window)
    )
    prior_fields = (prior[name].alias(name) for name in ("item_ids", "spans"))
    inputs = struct(text.alias("text"), *prior_fields)
    return apply_kernel(
        lambda rows: scanner.value.scan(*rows.flatten()), _FINDINGS_SCHEMA, inputs
    )


class PassageScanner:
    """Matches item n-grams using an automaton, its vocabulary and an n-gram-to-item index."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        dict_encoded = words.values.dictionary_encode()
        symbols = dict_encoded.indices.to_numpy()
        item_idx = offsets_to_segment_ids(words.offsets)
        positions = np.arange(len(symbols))
        n_remaining = words.offsets[item_idx + 1] - positions
        starts = positions[
            (n_remaining >= window) | (positions == words.offsets[item_idx])
        ]
        window_offsets = np.arange(window)
        patterns = np.pad(symbols, (0, window))[starts[:, None] + window_offsets]
        patterns[window_offsets >= n_remaining[starts, None]] = NO_SYMBOL

        self._vocabulary = dict_encoded.dictionary
        self._automaton = AhoCorasickAutomaton(patterns)
        order = np.argsort(self._automaton.pattern_states)
        run_offsets = find_run_offsets(self._automaton.pattern_states[order])
        self._window_states = self._automaton.pattern_states[order[run_offsets[:-1]]]
        self._window_items = to_list_array(run_offsets, item_idx[starts[order]])
        self._item_ids = items["item_id"].combine_chunks()

    def scan(
        self, texts: pa.Array, prior_ids: pa.Array, prior_spans: pa.Array
    ) -> pa.StructArray:
        """Scan a slice of texts and merge the matches with those from previous shards."""
        words = split_words(texts, _SEPARATORS)
        item_ids = [ids or [] for ids in prior_ids.to_pylist()]
        ends, states = self._occurrences(words.values, words.offsets)
        rows = np.searchsorted(words.offsets, ends) - 1
        for start, end in pairwise(find_run_offsets(rows)):
            item_ids[rows[start]] = sorted(
                {*item_ids[rows[start]], *self._ids(states[start:end])}
            )

        starts, lengths, _, _ = (
            field.to_numpy() for field in prior_spans.flatten().flatten()
        )
        starts = starts + words.offsets[pc.list_parent_indices(prior_spans).to_numpy()]
        starts, ends = _joined(
            np.concatenate([starts, ends - self._automaton.depths[states]]),
            np.concatenate([starts + lengths, ends]),
            words.offsets,
        )

        span_offsets = np.searchsorted(starts, words.offsets)
        rows = offsets_to_segment_ids(span_offsets)
        char_offsets = _byte_to_char_offsets(
            texts, rows, words.starts[starts], words.ends[ends - 1]
        )
        spans = [starts - words.offsets[rows], ends - starts, *char_offsets]
        return pa.StructArray.from_arrays(
            [
                np.diff(words.offsets),
                np.bincount(rows, ends - starts, len(texts)).astype(np.int64),
                pa.array(item_ids, pa.list_(pa.string())),
                to_list_array(
                    span_offsets, pa.StructArray.from_arrays(spans, type=_SPAN_TYPE)
                ),
            ],
            ["n_words", "n_hit", "item_ids", "spans"],
        )

    def _occurrences(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's exclusive end word index and accepting state, sorted by end index."""
        symbols = pc.index_in(words, self._vocabulary).fill_null(NO_SYMBOL).to_numpy()
        last_idx, states = self._automaton.scan(symbols)
        text_starts = offsets[np.searchsorted(offsets, last_idx, side="right") - 1]
        valid_idx = np.flatnonzero(
            last_idx + 1 - self._automaton.depths[states] >= text_starts
        )
        valid_idx = valid_idx[np.argsort(last_idx[valid_idx])]
        return last_idx[valid_idx] + 1, states[valid_idx]

    def _ids(self, states: np.ndarray) -> list[str]:
        window_idx = np.searchsorted(self._window_states, np.unique(states))
        item_idx = self._window_items.take(window_idx).flatten().unique()
        return self._item_ids.take(item_idx).drop_null().to_pylist()


def _joined(
    starts: np.ndarray, ends: np.ndarray, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word intervals within each text."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, dtype=bool)
    is_boundary[1:-1] = starts[1:] + np.isin(starts[1:], text_starts) > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def _byte_to_char_offsets(
    texts: pa.Array, rows: np.ndarray, *byte_offsets: np.ndarray
) -> list[np.ndarray]:
    """Convert byte offsets within a slice to code point offsets within each text."""
    data, text_offsets = to_utf8_buffer(texts)
    continuation_idx = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    text_starts = text_offsets[rows] - np.searchsorted(
        continuation_idx, text_offsets[rows]
    )
    return [
        pos - np.searchsorted(continuation_idx, pos) - text_starts
        for pos in byte_offsets
    ]
