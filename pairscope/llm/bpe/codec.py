"""Byte-level BPE encoding and decoding, with a precomputed lexicon of frequent words.

``build_lexicon`` counts the words in a corpus and compiles the frequent ones into a file.
``encode`` looks words up in that file and falls back to BPE merging on a miss, so the token ids
never depend on the contents of the lexicon.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, floor, log2

from pairscope.llm.batches import (
    apply_kernel,
    to_binary_array,
    to_list_array,
    clean_text,
    concat_lists,
    sizes_to_offsets,
    broadcast_model,
    iter_slices,
    to_utf8_buffer,
)
from pairscope.llm.bpe.lexicon import Lexicon, compile_lexicon
from pairscope.llm.bpe.merging import TOMBSTONE, MergeTable, merge_in_place
from pairscope.llm.bpe.splitting import WordSplitter
from pairscope.llm.bpe.vocabulary import Vocabulary, byte_alphabet, read_vocabulary
from pairscope.llm.columns import expand_struct
from pairscope.runtime.folders import write_text_atomically
from pairscope.runtime.workspace import ScratchSpace, new_temp_path

_SHORT_WORD_BYTES = 30
_MAX_BUFFERED_COUNTS = 1 << 19


def build_lexicon(
    docs: DataFrame,
    tokenizer_file: str,
    output_dir: str | None = None,
    text: str = "text",
    max_words: int = 1 << 17,
    min_count: int = 4,
) -> str:
    """Compile the most frequent words in the corpus into a new lexicon file and return its path.

    The lexicon holds at most ``max_words`` short words that occur at least ``min_count`` times,
    with ties broken by ascending byte order. It may be empty. It can be reused for any corpus, but
    only with this tokenizer. ``output_dir`` defaults to a new directory under the shared directory.
    """
    spark = docs.sparkSession
    vocabulary = _read_plain_vocabulary(tokenizer_file)
    splitter = WordSplitter(vocabulary.special_pattern)
    counts_df = (
        docs.select(clean_text(text))
        .mapInArrow(
            lambda batches: _count_words(batches, splitter), "word binary, n long"
        )
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= min_count)
    )
    with ScratchSpace(spark, "words") as scratch:
        words = _get_most_frequent_words(scratch.keep(counts_df), max_words)
    entries = dict(
        zip(words.to_pylist(), WordMerger(vocabulary).ids_of(words).to_pylist())
    )
    file_name = f"{_lexicon_prefix(tokenizer_file)}-{uuid.uuid4().hex}.bin"
    path = f"{output_dir or new_temp_path(spark, 'lexicon')}/{file_name}"
    write_text_atomically(spark, path, compile_lexicon(entries))
    return path


def encode(
    docs: DataFrame,
    tokenizer_file: str,
    lexicon_file: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, without added tokens, truncation or padding.

    A special token in the text maps to its own id. Null or empty text yields an empty array. All
    rows, including duplicates, and all columns are preserved, except that an existing
    ``token_ids`` column is overwritten.

    If no ``lexicon_file`` from ``build_lexicon`` is given, one is built from ``docs``. Spark
    distributes the file to every executor, including those added later.
    """
    encode_texts = _build_encoding_kernel(docs, tokenizer_file, lexicon_file, text)
    return docs.withColumn(
        "token_ids", apply_kernel(encode_texts, "array<int>", clean_text(text))
    )


def decode(df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids") -> DataFrame:
    """Decode each array of token ids into a ``decoded`` column, keeping special tokens.

    Null and unknown ids are skipped, invalid UTF-8 is replaced with U+FFFD, and a null array
    decodes to "". Other columns and duplicate rows are handled as in ``encode``.
    """
    decoder = broadcast_model(df.sparkSession, Decoder(tokenizer_file))
    decoded = apply_kernel(
        lambda id_lists: decoder.value.decode(id_lists), "string", col(ids_col)
    )
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame,
    tokenizer_file: str,
    lexicon_file: str | None = None,
    text: str = "text",
) -> DataFrame:
    """Encode and then decode each text, using one Python worker per task instead of two."""
    encode_texts = _build_encoding_kernel(docs, tokenizer_file, lexicon_file, text)
    decoder = broadcast_model(docs.sparkSession, Decoder(tokenizer_file))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encode_texts(texts)
        decoded = decoder.value.decode(token_ids)
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded"]
        )

    schema = "token_ids array<int>, decoded string"
    return expand_struct(
        docs, apply_kernel(encode_and_decode, schema, clean_text(text))
    )


def _build_encoding_kernel(
    docs: DataFrame, tokenizer_file: str, lexicon_file: str | None, text: str
) -> Callable[[pa.Array], pa.Array]:
    lexicon_file = lexicon_file or build_lexicon(docs, tokenizer_file, text=text)
    file_name = posixpath.basename(lexicon_file)
    if not file_name.startswith(_lexicon_prefix(tokenizer_file)):
        raise ValueError(f"{lexicon_file} was not built for {tokenizer_file}")
    docs.sparkSession.sparkContext.addFile(lexicon_file)
    encoder = broadcast_model(docs.sparkSession, Encoder(tokenizer_file))
    return lambda texts: encoder.value.encode(texts, Lexicon(SparkFiles.get(file_name)))


class Encoder:
    """Encodes texts as token ids, processing each distinct word in a slice only once."""

    def __init__(self, tokenizer_file: str) -> None:
        vocabulary = _read_plain_vocabulary(tokenizer_file)
        self._splitter = WordSplitter(vocabulary.special_pattern)
        self._merger = WordMerger(vocabulary)

    def encode(self, texts: pa.Array, lexicon: Lexicon) -> pa.Array:
        words, offsets = self._splitter.split(texts)
        dict_encoded = words.dictionary_encode()
        lexicon_ids, in_lexicon = lexicon.look_up(dict_encoded.dictionary)
        merged_ids = self._merger.ids_of(dict_encoded.dictionary.filter(~in_lexicon))
        ids_by_word = _interleave_by_mask(
            in_lexicon, lexicon_ids.filter(in_lexicon), merged_ids
        )
        return concat_lists(ids_by_word.take(dict_encoded.indices), offsets)


class Decoder:
    """Decodes token ids to text using an id-to-bytes lookup table."""

    def __init__(self, tokenizer_file: str) -> None:
        vocabulary = _read_plain_vocabulary(tokenizer_file)
        char_to_byte = {
            character: byte for byte, character in enumerate(byte_alphabet())
        }
        id_to_bytes = {
            i: content.encode() for content, i in vocabulary.special_ids.items()
        }
        for token, i in vocabulary.ids.items():
            if i not in id_to_bytes:
                id_to_bytes[i] = bytes(map(char_to_byte.get, token))
        self._unknown = max(id_to_bytes) + 1
        lookup_table = [id_to_bytes.get(i, b"") for i in range(self._unknown + 1)]
        self._bytes = pa.array(lookup_table, pa.large_binary())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        data, offsets = to_utf8_buffer(self._bytes.take(ids))
        text_offsets = offsets[
            sizes_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = to_binary_array(text_offsets, data).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class WordMerger:
    """Applies BPE merges to the bytes of words: vectorized for short words, one by one for long."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merges = vocabulary.merges
        self._table = MergeTable(vocabulary.merges)
        self._byte_ids = np.array(
            [vocabulary.ids[c] for c in byte_alphabet()], dtype=np.int32
        )
        self._special_ids = {
            text.encode(): i for text, i in vocabulary.special_ids.items()
        }

    def ids_of(self, words: pa.Array) -> pa.ListArray:
        is_special = pc.is_in(words, pa.array(self._special_ids, words.type))
        is_short = pc.binary_length(words).to_numpy() <= _SHORT_WORD_BYTES
        is_batchable = is_short & ~is_special.to_numpy(zero_copy_only=False)

        data, offsets = to_utf8_buffer(words.filter(is_batchable))
        byte_mask = np.arange(_SHORT_WORD_BYTES) < np.diff(offsets)[:, None]
        symbols = np.full(byte_mask.shape, TOMBSTONE, dtype=np.int32)
        symbols[byte_mask] = self._byte_ids[np.frombuffer(data, np.uint8)]
        merged = self._table.merge(symbols)
        token_mask = merged != TOMBSTONE
        batch_ids = to_list_array(
            sizes_to_offsets(token_mask.sum(axis=1)), merged[token_mask]
        )
        fallback_ids = [
            self._merge_alone(word) for word in words.filter(~is_batchable).to_pylist()
        ]
        return _interleave_by_mask(
            is_batchable, batch_ids, pa.array(fallback_ids, batch_ids.type)
        )

    def _merge_alone(self, word: bytes) -> list[int]:
        if word in self._special_ids:
            return [self._special_ids[word]]
        symbols = self._byte_ids[np.frombuffer(word, np.uint8)].tolist()
        merge_in_place(symbols, self._merges)
        return [symbol for symbol in symbols if symbol != TOMBSTONE]


def _interleave_by_mask(
    mask: np.ndarray, if_true: pa.Array, if_false: pa.Array
) -> pa.Array:
    """Interleave two arrays, taking from ``if_true`` where ``mask`` is set, else ``if_false``."""
    indices = np.where(mask, np.cumsum(mask), len(if_true) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([if_true, if_false]).take(indices)


def _lexicon_prefix(tokenizer_file: str) -> str:
    return (
        f"lexicon-{hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()[:16]}"
    )


def _read_plain_vocabulary(path: str) -> Vocabulary:
    """Read a vocabulary, requiring a lossless tokenizer that splits like ``WordSplitter``."""
    vocabulary = read_vocabulary(path)
    config = vocabulary.settings.get("pre_tokenizer") or {}
    options = (
        config.get("type"),
        config.get("add_prefix_space"),
        config.get("use_regex", True),
    )
    normalizer = vocabulary.settings.get("normalizer")
    if options != ("ByteLevel", False, True) or vocabulary.word_end or normalizer:
        raise ValueError(f"{path} alters texts before it encodes them")
    return vocabulary


def _get_most_frequent_words(counts_df: DataFrame, max_words: int) -> pa.Array:
    """Return the ``max_words`` most frequent words.

    A histogram of the counts is used to filter out most words first, so that few rows end up in a
    single task.
    """
    histogram_df = counts_df.groupBy(floor(8 * log2("n"))).agg(F.min("n"), count("*"))
    threshold, n_candidates = 0, 0
    for _, bucket_min, n_words in sorted(histogram_df.collect(), reverse=True):
        if n_candidates < max_words:
            threshold = bucket_min
            n_candidates = n_candidates + n_words
    top_df = (
        counts_df.filter(col("n") >= threshold)
        .orderBy(desc("n"), "word")
        .limit(max_words)
    )
    return top_df.toArrow()["word"].combine_chunks()


def _count_words(
    batches: Iterator[pa.RecordBatch], splitter: WordSplitter
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of a partition's short words, pre-aggregated in a bounded buffer."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        totals = by_word.aggregate([("n", "sum")])
        return pa.table(
            {"word": totals["word"].cast(pa.binary()), "n": totals["n_sum"]}
        )

    buffer: list[pa.Table] = []
    for batch in batches:
        for texts in iter_slices(batch[0]):
            words, counts = splitter.split(texts)[0].value_counts().flatten()
            is_short = pc.less_equal(pc.binary_length(words), _SHORT_WORD_BYTES)
            buffer.append(pa.table({"word": words, "n": counts}).filter(is_short))
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                yield from sum_counts(buffer).to_batches()
                buffer = []
    if buffer:
        yield from sum_counts(buffer).to_batches()
