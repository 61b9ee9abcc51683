"""Test the behavior shared by all operators that add columns to each row."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, make_valid_utf8

from pairscope.llm import batches
from pairscope.llm.bpe.codec import decode, encode
from pairscope.llm.bpe.counting import count_tokens
from pairscope.llm.decontamination.passages import find_benchmark_passages
from pairscope.llm.html.extraction import extract_main_text
from pairscope.llm.language.identifier import (
    identify_languages,
    train_language_identifier,
)
from pairscope.llm.line_dedup import drop_common_lines
from pairscope.llm.personal_data import find_personal_data
from pairscope.llm.quality.classifier import score_quality, train_quality_classifier
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df
from tests.llm.test_bpe import BYTES, WORDS

OPERATORS = {
    "spans": find_personal_data,
    "text": lambda df: extract_main_text(df, html="text"),
    "text n_lines n_dropped": drop_common_lines,
    "token_ids decoded": lambda df: decode(encode(df, BYTES), BYTES),
    "n_tokens": lambda df: count_tokens(df, WORDS),
    "lang_pred score": lambda df: identify_languages(
        df, train_language_identifier(df.withColumn("lang", col("doc_id") % 2))
    ),
    "n_words n_hit item_ids spans": lambda df: find_benchmark_passages(
        df, df.selectExpr("doc_id AS item_id", "text")
    ),
    "score": lambda df: score_quality(
        df, train_quality_classifier(df, df.withColumn("quality", col("doc_id") % 2))
    ),
}
INTERNAL_COLUMN_NAMES = [
    "record",
    "RECORD_",
    "found",
    "owner",
    "lost",
    "line",
    "label",
    "lang",
    "a.b",
]


@pytest.mark.parametrize("outputs", OPERATORS)
def test_preserves_edge_case_rows_and_overwrites_only_output_columns(spark, outputs):
    column_names = sorted(
        {*INTERNAL_COLUMN_NAMES, *" ".join(OPERATORS).split()} - {"text"}
    )
    # The last text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 99L, string(x'61ff20c3')")
    docs_df = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id")] * 2
    ).union(invalid_utf8_df)
    docs_df = docs_df.withColumns(dict.fromkeys(column_names, lit("given")))

    result_df = OPERATORS[outputs](docs_df)
    rows = [
        row.asDict()
        for row in result_df.withColumn("text", make_valid_utf8("text")).collect()
    ]
    assert (
        result_df.columns == docs_df.columns
        and len(rows) == 2 * len(EDGE_CASE_TEXTS) + 3
    )
    assert len(set(map(repr, rows))) == len(EDGE_CASE_TEXTS) + 2
    for name in column_names:
        assert all((row[name] == "given") != (name in outputs.split()) for row in rows)
        assert all(row[name] is not None for row in rows)


def test_slices_are_bounded_and_do_not_split_texts():
    texts = pa.array(
        ["x" * (3 * batches.SLICE_SIZE), *[""] * 10_000, *["y" * 100_000] * 30]
    )
    chunks = list(batches.iter_slices(texts))
    assert pa.concat_arrays(chunks) == texts and len(chunks[0]) == 1
    assert all(len(chunk) <= batches.SLICE_ROWS for chunk in chunks)
    assert all(
        len(batches.to_utf8_buffer(chunk)[0]) < 2 * batches.SLICE_SIZE
        for chunk in chunks[1:]
    )
