import random

from pyspark.sql.functions import format_string

from pairscope.llm.line_dedup import drop_common_lines
from tests.helpers import row_multiset
from tests.llm.brute_force import without_common_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, physical_plan


def test_matches_brute_force_on_random_corpus(spark):
    lines = [
        "abcd",
        " ABCD\t\r",
        "abcd ",
        "ébcd",
        "Ébcd",
        "😀😀😀",
        "😀😀😀😀",
        "",
        "abc ",
    ]
    rng = random.Random(0)
    lines += [f"line {number}" for number in range(60)]
    random_texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(80)
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *random_texts], -5))
    rows = drop_common_lines(
        create_documents_df(spark, texts.items()), min_chars=4
    ).collect()

    assert {row.doc_id: row.text or "" for row in rows} == without_common_lines(
        texts, 4
    )
    assert all(row.n_lines == (texts[row.doc_id] or "").count("\n") + 1 for row in rows)


def test_threshold_counts_distinct_documents_not_lines_or_rows(spark):
    rows = [
        *[(1, "often\nseldom\nseldom")] * 3,
        (2, "often"),
        (2, "own\noften\n"),
        (3, "often\noften\nseldom"),
        (None, "seldom\noften"),
        (None, None),
    ]
    assert row_multiset(
        drop_common_lines(create_documents_df(spark, rows), min_chars=1, min_docs=3)
    ) == {
        (1, "seldom\nseldom", 3, 1): 3,
        (2, "", 1, 1): 1,
        (2, "own\n", 3, 1): 1,
        (3, "often\noften\nseldom", 3, 0): 1,
        (None, "seldom", 2, 1): 1,
        (None, None, 1, 0): 1,
    }


def test_drops_common_lines_from_very_long_document(spark):
    docs_df = create_documents_df(spark, [(0, "common\nx\n" * 100_000), (1, "common")])
    long_row, unchanged_row = sorted(
        drop_common_lines(docs_df, min_chars=2, min_docs=2).collect()
    )
    assert long_row == (0, "x\n" * 100_000, 200_001, 100_000) and unchanged_row == (
        1,
        "common",
        1,
        0,
    )


def test_deduplicates_line_shared_by_all_documents_without_python_udfs_or_broadcast(
    spark,
):
    text_col = format_string(
        "a made-up notice at the top of every single page\n%d", "id"
    )
    cleaned_df = drop_common_lines(
        spark.range(5000).select("id", text_col).toDF("doc_id", "text")
    )
    assert not any(
        operator in physical_plan(cleaned_df)
        for operator in ("Python", "Arrow", "Broadcast")
    )
    assert cleaned_df.filter("text <> string(doc_id)").select("doc_id").collect() == [
        (4999,)
    ]
