"""Test the corpus queries on the sample tables against brute-force results or held-out labels."""

import html
import math
import re
import zlib
from statistics import mean

import pytest
from tokenizers import Tokenizer

from pairscope.llm import queries
from pairscope.llm.__main__ import main
from pairscope.llm.bpe.vocabulary import tokenizer_path
from pairscope.llm.tables import SCHEMAS
from pairscope.sources.tables import create_empty_df, table_path
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpora import read_column_by_key, read_document_texts

EXPECTED_SCHEMAS = {
    queries.personal_data_spans: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,"
        "base_sha256:string,spans:string,max_score:double"
    ),
    queries.page_main_text: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.common_line_removal: "doc_id:bigint,n_lines:bigint,n_dropped:bigint,kept_sha256:string",
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.near_duplicate_groups: (
        "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean"
    ),
}
REFERENCE_SQL = {
    queries.common_line_removal: queries.LINE_REMOVAL_SQL,
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
}


def collect_by_id(df) -> dict:
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("empty-corpus"))
    for name, schema in SCHEMAS.items():
        create_empty_df(spark, schema).write.parquet(table_path(corpus_dir, name))
    return corpus_dir


@pytest.mark.parametrize("query", queries.QUERIES)
def test_empty_tables_return_no_rows_with_expected_schema(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert result_df.collect() == []


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_SQL[query])


def test_cli_writes_all_result_rows(spark, data_dir, tmp_path):
    main(["benchmark_contamination", data_dir, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == len(
        read_document_texts(data_dir)
    )


def test_personal_data_spans(spark, data_dir):
    actual = collect_by_id(queries.personal_data_spans(spark, data_dir))
    texts = read_document_texts(data_dir)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = brute_force.core_spans(text)
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [
            sum(s[0] == kind for s in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert actual[doc_id][:5] == (*counts, sha256(",".join(span_strings)))
        assert set(span_strings) <= set(actual[doc_id][5].split(","))
    assert all(any(row[kind] for row in actual.values()) for kind in range(4))


def test_page_main_text(spark, data_dir):
    def extract_article_text(page: str | None) -> str:
        inner_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    actual = collect_by_id(queries.page_main_text(spark, data_dir).drop("url"))
    pages = read_column_by_key(data_dir, "pages", "page_id", "html")
    articles = {page_id: extract_article_text(page) for page_id, page in pages.items()}
    assert actual == {page_id: (text, len(text)) for page_id, text in articles.items()}


def test_common_line_removal(spark, data_dir):
    actual = collect_by_id(queries.common_line_removal(spark, data_dir))
    texts = read_document_texts(data_dir)
    expected = brute_force.without_common_lines(texts)
    assert {i: row[2] for i, row in actual.items()} == {
        i: sha256(text) for i, text in expected.items()
    }
    assert sum(n_dropped for _, n_dropped, _ in actual.values()) > 0


def test_bpe_round_trip(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.ENCODING_TOKENIZER))
    expected = {}
    for doc_id, text in read_document_texts(data_dir).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[doc_id] = len(ids), sha256(",".join(map(str, ids))), sha256(text or "")
    assert collect_by_id(queries.bpe_round_trip(spark, data_dir)) == expected


def test_token_counts(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path(queries.COUNTING_TOKENIZER))
    expected = {}
    for doc_id, text in read_document_texts(data_dir).items():
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False))
        expected[doc_id] = len((text or "").encode()), n_tokens, n_tokens > 2048
    assert collect_by_id(queries.token_counts(spark, data_dir)) == expected


def test_language_predictions(spark, data_dir):
    actual = collect_by_id(queries.language_predictions(spark, data_dir))
    labels = read_column_by_key(data_dir, "documents", "doc_id", "lang")
    texts = read_document_texts(data_dir)
    held_out = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 3 == 1}
    assert {i: row[0] for i, row in actual.items()} == {
        i: i in held_out for i in labels
    }
    eval_ids = [i for i in held_out if labels[i] and texts[i]]
    accuracy = mean(actual[i][1] == labels[i] for i in eval_ids)
    assert accuracy > 0.97
    assert mean(actual[i][2] for i in eval_ids) == pytest.approx(accuracy, abs=0.06)


def test_nearest_embeddings(spark, data_dir):
    embeddings = read_column_by_key(data_dir, "embeddings", "vec_id", "embedding")
    quantized = {
        i: [math.floor(1024 * x) for x in v]
        for i, v in embeddings.items()
        if v is not None
    }
    expected = brute_force.top_k(quantized, [i for i in quantized if i % 100 == 0], 10)
    assert sorted(queries.nearest_embeddings(spark, data_dir).collect()) == expected


def test_benchmark_contamination(spark, data_dir):
    items = read_column_by_key(data_dir, "benchmark", "item_id", "text").items()
    hits = brute_force.find_benchmark_hits(read_document_texts(data_dir), items)
    assert collect_by_id(queries.benchmark_contamination(spark, data_dir)) == {
        doc_id: (n_words, n_hit, len(ids), sha256(",".join(ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, ids) in hits.items()
    }
    assert any(n_hit for _, n_hit, _ in hits.values())


def test_quality_scores(spark, data_dir):
    actual = collect_by_id(queries.quality_scores(spark, data_dir))
    texts = read_document_texts(data_dir)
    assert actual.keys() == texts.keys()
    for doc_id, (held_out, score, predicted) in actual.items():
        assert held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    labels = read_column_by_key(data_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        eval_ids = [
            i for i in labels if labels[i] == label and actual[i][0] and texts[i]
        ]
        assert mean(actual[i][2] == label for i in eval_ids) > 0.9


def test_near_duplicate_groups(spark, data_dir):
    expected = brute_force.find_near_duplicate_groups(read_document_texts(data_dir), 4)
    actual = collect_by_id(queries.near_duplicate_groups(spark, data_dir))
    assert actual == {
        i: (n_shingles, root, i == root) for i, (n_shingles, root) in expected.items()
    }
    assert not all(kept for _, _, kept in actual.values())
