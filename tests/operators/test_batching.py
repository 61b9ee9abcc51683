import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, desc, row_number
from pairscope.operators.ordering import add_row_numbers, repeat_rows, top_n_per_group
from tests.helpers import (
    COALESCE_PARTITIONS_SETTING,
    row_multiset,
    largest_partition_share,
    session_settings,
)


def test_row_numbers_match_window_function_without_partition_skew(spark):
    df = spark.range(3000).selectExpr(
        "hash(id) % 50 score", "id", "nullif(greatest(id % 20, 16), 16) g"
    )
    order_by = [desc("score"), "id"]
    window = Window.partitionBy("g")
    with session_settings(spark, {COALESCE_PARTITIONS_SETTING: "false"}):
        numbered_df = add_row_numbers(df, order_by, ["g"])
    expected_df = df.select(
        "*", row_number().over(window.orderBy(*order_by)) - 1, count("*").over(window)
    )
    assert row_multiset(numbered_df) == row_multiset(expected_df)
    assert largest_partition_share(numbered_df) < 0.4


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(
        spark.range(100).selectExpr("id % 2 g", "id"), ["g"], [desc("id")], 2
    )
    top_df.explain()
    assert "2, Partial" in capsys.readouterr().out
    assert sorted(top_df.collect()) == [(0, 96, 2), (0, 98, 1), (1, 97, 2), (1, 99, 1)]


def test_positive_and_negative_zero_sort_as_equal(spark):
    df = spark.createDataFrame(
        [(1, 0.0, "a"), (1, -0.0, "b")], "g int, score double, name string"
    )
    assert top_n_per_group(df, ["g"], ["score", "name"], 1).first().name == "a"


def test_repeated_rows_are_numbered_across_blocks(spark):
    counts = {"none": 0, "one": 1, "block": 65_536, "more": 200_000}
    repeated_df = repeat_rows(
        spark.createDataFrame(counts.items(), "name string, n int"), "n", "copy"
    )
    summary_df = repeated_df.groupBy("name").agg(
        count("*"), count_distinct("copy"), F.max("copy") + 1
    )
    assert row_multiset(summary_df) == {
        (name, n, n, n): 1 for name, n in counts.items() if n
    }
