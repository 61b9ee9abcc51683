"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from pairscope.llm.tables import SCHEMAS, read_table
from pairscope.runtime.workspace import checkpoint
from pairscope.sources.tables import table_path
from tests.llm.corpora import EDGE_CASE_TEXTS, random_words


def generate_prose(seed: int, n_words: int = 90) -> str:
    return " ".join(random_words(seed, n_words))


NOTICE = generate_prose(1000, 12)
ITEM = generate_prose(1001, 15)
CLEAN_DOCS = {
    n: generate_prose(n, 60 + n) + f"\n{generate_prose(-n - 500, 12)}" * (n % 2)
    for n in range(60)
}
JUNK_DOCS = {n: "!!! ".join(random_words(n, 40)).upper() for n in range(100, 130)}
DOCS_WITH_NOTICE = {n: f"{generate_prose(n)}\n{NOTICE}" for n in range(200, 205)}
DUPLICATE_DOCS = {300: CLEAN_DOCS[4], 301: f"{CLEAN_DOCS[6]} more"}
CONTAMINATED_DOCS = {400: f"{generate_prose(400)} {ITEM}"}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("planted"))
    texts = CLEAN_DOCS | JUNK_DOCS | DOCS_WITH_NOTICE
    tables = {
        "documents": [
            (n, t, "en", "web", len(t))
            for n, t in (texts | DUPLICATE_DOCS | CONTAMINATED_DOCS).items()
        ],
        "labels": [
            (n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | JUNK_DOCS if n % 5
        ],
        "benchmark": [(0, ITEM)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            table_path(corpus_dir, name)
        )
    return corpus_dir


def test_stages_preserve_schema_with_edge_case_rows_and_column_name_collisions(
    spark, planted
):
    edge_cases = [
        (n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS, 500)
    ] * 2
    edge_cases = spark.createDataFrame([*edge_cases, (None,) * 5], SCHEMAS["documents"])
    colliding_names = [
        "score",
        "n_dropped",
        "n_hit",
        "kept",
        "row",
        "spans",
        "token_ids",
    ]
    extra_columns = dict.fromkeys(colliding_names, lit("given"))
    docs_df = read_table(spark, planted, "documents").withColumns(extra_columns)

    *cleaning_stages, (_, last_stage) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result_df = checkpoint(
            stage(spark, docs_df.union(edge_cases.withColumns(extra_columns)), planted)
        )
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
    assert docs_df.select(colliding_names).distinct().collect() == [
        ("given",) * len(colliding_names)
    ]
    assert docs_df.filter("n_chars <> length(text)").count() == 0
    assert last_stage(spark, docs_df, planted).filter("n_tokens = 0").count() > 0


def test_every_stage_accepts_an_empty_table(spark, planted):
    empty_df = read_table(spark, planted, "documents").filter("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, planted).collect() == []
