"""Helpers for building and reading small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pairscope.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\x0b\x0c\r\n",
    "x",
    "\x00",
    "one  two  three  four \n",
    "Ünïcödé ΟΔΟΣ İstanbul ǅ é ﬁ 한국어 하 😀👩‍👩‍👧 ½ ²٣",
    "it's IT'S we'll 're ''s !'t they've'd",
    "<|endoftext|>",
    "a <|endoftext|> b  <|startoftext|><|endoftext|>'s <|ENDOFTEXT|> <|endoftext",
    "1234567890 3.14 -- !!! ___",
]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def read_column_by_key(
    data_dir: str, table_name: str, key_col: str, value_col: str
) -> dict:
    """Read a Parquet table into a dict mapping ``key_col`` to ``value_col``."""
    table = pq.read_table(
        table_path(data_dir, table_name), columns=[key_col, value_col]
    )
    return dict(zip(table[key_col].to_pylist(), table[value_col].to_pylist()))


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return read_column_by_key(data_dir, "documents", "doc_id", "text")


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8)))
        for _ in range(count)
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
