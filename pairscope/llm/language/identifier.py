"""Training and inference for the language identifier.

Document frequencies are computed over all labelled texts. Weights are trained on a bounded sample:
in each epoch, all shards start from the same state, and their updates are shuffled by bucket and
averaged (McDonald et al., 2010, iterative parameter mixing).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from pairscope.functions.matrices import softmax_rows, to_matrix, to_vectors
from pairscope.llm.batches import apply_kernel, clean_text, broadcast_model, iter_slices
from pairscope.llm.columns import expand_struct
from pairscope.llm.language.ftrl import FtrlOptimizer, fit_temperature
from pairscope.llm.language.ngrams import N_BUCKETS, count_ngrams, tf_idf
from pairscope.runtime.sizing import choose_partition_count
from pairscope.runtime.workspace import ScratchSpace

UNDETERMINED = "und"
# Training broadcasts 2 MB of state for each language.
MAX_LANGUAGES = 128

_BATCH_EXAMPLES = 16
_SHARD_EXAMPLES = 1000
# Hold out one example in ten for calibration, unless the language has too few examples.
_CALIBRATION_SHARE, _FEWEST_TO_SPARE = 10, 20


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model, with one row of ``weights`` for each of its ``languages``."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        return tf_idf(texts, self.idf).times(self.weights).astype(np.float64)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text in a slice."""
        predictions = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probs, _ = softmax_rows(self.logits(texts)[has_letter] / self.temperature)
            predictions[has_letter], scores[has_letter] = probs.argmax(
                axis=1
            ), probs.max(axis=1)
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([names, scores], ["lang_pred", "score"])


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only each row's full text.

    Ties go to the language that sorts first. Null texts and texts without letters get "und" and
    score 0, as do all texts if the model had no training data. All rows are preserved, including
    duplicates, as are all columns except an existing ``lang_pred`` or ``score``.
    """
    model_bc = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double"
    return expand_struct(
        docs,
        apply_kernel(
            lambda texts: model_bc.value.predict(texts), schema, clean_text(text)
        ),
    )


def train_language_identifier(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    max_examples: int = 12_000,
    epochs: int = 2,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageIdentifier:
    """Train a model on the rows that have a language label and text containing a letter.

    The weights and temperature are fitted on at most ``max_examples`` distinct texts. These are
    sampled by hash, roughly evenly across languages, so neither duplicate rows nor a majority
    language dominate the sample. The model does not depend on how ``docs`` is partitioned.
    """
    labelled = docs.select(
        clean_text(text).alias("text"), col(lang).cast("string").alias("lang")
    ).filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = labelled.groupBy("lang").agg(
        count("*"), count_distinct(xxhash64("text"))
    )
    lang_counts = sorted(lang_counts.take(MAX_LANGUAGES + 1))
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")

    languages = tuple(language for language, _, _ in lang_counts)
    n_texts = sum(n_rows for _, n_rows, _ in lang_counts)
    idf = 1 + np.log(
        (1 + n_texts) / (1 + _document_frequencies(labelled)), dtype=np.float32
    )
    state = np.zeros((2, len(languages), N_BUCKETS), dtype=np.float32)
    if not languages:
        return LanguageIdentifier(languages, idf, optimizer.weights(state))

    n_distinct = {language: n for language, _, n in lang_counts}
    n_shards = -(-min(sum(n_distinct.values()), max_examples) // _SHARD_EXAMPLES)
    with ScratchSpace(docs.sparkSession, "languages") as scratch:
        sample = _draw_stratified_sample(labelled, n_distinct, max_examples, scratch)
        for epoch in range(epochs):
            _run_epoch(
                state,
                sample.filter(~col("calibrates")),
                epoch,
                n_shards,
                idf,
                optimizer,
            )
        model = LanguageIdentifier(languages, idf, optimizer.weights(state))
        return _calibrate_model(model, sample.filter("calibrates"))


def _document_frequencies(labelled: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_BUCKETS, dtype=np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                totals += np.bincount(count_ngrams(texts).buckets, minlength=N_BUCKETS)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), minlength=N_BUCKETS)


def _draw_stratified_sample(
    labelled: DataFrame,
    n_distinct: dict[str, int],
    max_examples: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample the texts with the lowest hashes in each language, and add their class indices."""
    languages = lit(list(n_distinct))
    counts = lit(list(n_distinct.values()))
    class_index = array_position(languages, col("lang")).cast("int") - 1
    row_hash = xxhash64("text", "lang")
    is_held_out = (row_hash % _CALIBRATION_SHARE == 0) & (
        counts[class_index] >= _FEWEST_TO_SPARE
    )
    ranked = labelled.select(
        "text",
        class_index.alias("number"),
        ((row_hash / 2.0**64 + 0.5) * counts[class_index]).alias("turn"),
        is_held_out.alias("calibrates"),
    )
    sample = scratch.keep(
        ranked.filter(col("turn") <= max_examples / len(n_distinct)).distinct()
    )
    ranks = sample.select("turn").orderBy("turn").limit(max_examples)
    return sample.filter(col("turn") <= lit(ranks.agg(F.max("turn")).first()[0]))


def _run_epoch(
    state: np.ndarray,
    sample: DataFrame,
    epoch: int,
    n_shards: int,
    idf: np.ndarray,
    optimizer: FtrlOptimizer,
) -> None:
    spark = sample.sparkSession
    state_bc = broadcast_model(spark, (state, idf))

    def train_shard(shard: pa.Table) -> pa.Table:
        initial_state, shared_idf = state_bc.value
        local_state = initial_state.copy()
        for batch in (
            shard.sort_by("order").combine_chunks().to_batches(_BATCH_EXAMPLES)
        ):
            optimizer.learn(
                local_state,
                tf_idf(batch["text"], shared_idf),
                batch["number"].to_numpy(),
            )
        delta = (local_state - initial_state).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    indices, deltas = (
        sample.select(
            "text", "number", xxhash64("turn", "number", lit(epoch)).alias("order")
        )
        .withColumn("shard", pmod("order", n_shards).cast("int"))
        .repartitionById(choose_partition_count(spark, n_shards), "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell long, change float")
        .groupBy("cell")
        .sum("change")
        .toArrow()
        .columns
    )
    state_bc.destroy()
    state.reshape(-1)[indices.to_numpy()] += deltas.to_numpy() / n_shards


def _calibrate_model(
    model: LanguageIdentifier, held_out: DataFrame
) -> LanguageIdentifier:
    model_bc = broadcast_model(held_out.sparkSession, model)
    logits_col = apply_kernel(
        lambda texts: to_vectors(model_bc.value.logits(texts)),
        "array<double>",
        col("text"),
    )
    logits, labels = held_out.select(logits_col, "number").toArrow().columns
    temperature = fit_temperature(
        to_matrix(logits, len(model.languages)), labels.to_numpy()
    )
    return replace(model, temperature=temperature)
