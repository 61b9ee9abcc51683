"""Pipeline that cleans raw documents and tokenizes them for training.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame. All but the last preserve the
columns of ``docs``. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from pairscope.llm.columns import unique_column_name
from pairscope.llm.decontamination.passages import find_benchmark_passages
from pairscope.llm.line_dedup import drop_common_lines
from pairscope.llm.near_dedup.grouping import drop_near_duplicates
from pairscope.llm.near_dedup.shingles import SimilarityConfig
from pairscope.llm.quality.classifier import (
    ACCEPTANCE_THRESHOLD,
    score_quality,
    train_quality_classifier,
)
from pairscope.llm.queries import encode_and_check
from pairscope.llm.tables import read_repartitioned, read_table
from pairscope.runtime.workspace import ScratchSpace, new_temp_path
from pairscope.sources.tables import write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``.

    Without labels, no rows are dropped. Null and empty texts are scored like any other.
    """
    model = train_quality_classifier(docs, read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "score")
    return (
        score_quality(docs, model, score=score_col)
        .filter(col(score_col) >= ACCEPTANCE_THRESHOLD)
        .drop(score_col)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by at least five documents, keeping them only in the last one.

    No rows are dropped, even if the text becomes empty. ``n_chars`` is updated for changed texts.
    """
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        drop_common_lines(_wrap_rows(docs))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle similarity), keeping each group's smallest id.

    Identical rows are kept once. Rows with no id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a ``benchmark`` item, or a whole shorter item.

    Null and empty texts are kept.
    """
    annotated_df = find_benchmark_passages(
        _wrap_rows(docs), read_table(spark, sf_dir, "benchmark")
    )
    return annotated_df.filter(col("n_hit") == 0).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the ids and decoded text.

    A null or empty text produces no tokens.
    """
    return encode_and_check(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the written result.

    Each stage's output is materialized as Parquet in the shared directory and read by the next, so
    losing an executor never recomputes an earlier stage. Only the final table is retained.
    """
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_repartitioned(spark, sf_dir, "documents")
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in cleaning_stages:
            previous_docs, docs = docs, scratch.keep(stage(spark, docs, sf_dir))
            scratch.discard(previous_docs)
        return write_table(
            last_stage(spark, docs, sf_dir), new_temp_path(spark, last_name)
        )


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select the id, text and full row as a struct, so operators can't overwrite input columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
