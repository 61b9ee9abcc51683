from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, input_file_name, spark_partition_id, when

from pairscope.operators import hot_keys, skew
from pairscope.plans import joins
from pairscope.sources.tables import table_path, write_table
from tests.helpers import (
    BROADCAST_THRESHOLD_SETTING,
    COALESCE_PARTITIONS_SETTING,
    row_multiset,
    largest_partition_share,
    session_settings,
)

LEFT_ROWS = [("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 5), ("c", 6), (None, 7)]
RIGHT_ROWS = [("a", "x"), ("a", "y"), ("b", "z"), ("d", "w"), (None, "n")]

keyed_rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "", None]), st.sampled_from([1, None]), st.integers(0, 2)
    ),
    max_size=15,
)


@pytest.fixture
def many_tasks(spark, no_broadcast):
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": "16", COALESCE_PARTITIONS_SETTING: "false"},
    ):
        yield spark


def test_salting_and_replication(spark):
    left_df = spark.createDataFrame(LEFT_ROWS, "key string, lv int")
    right_df = spark.createDataFrame(RIGHT_ROWS, "key string, rv string")
    skewed_keys = hot_keys.find_hot_keys(left_df, ["key"], threshold=2)
    assert (skewed_keys.count, skewed_keys.table().collect()) == (1, [("a", 3)])

    salted = skew.salt_hot_keys(left_df, skewed_keys, spread=4).collect()
    assert sorted(row.lv for row in salted) == [1, 2, 3, 4, 5, 6, 7]
    assert all(
        row.hot == (row.key == "a") and row.salt < (4 if row.hot else 1)
        for row in salted
    )
    replicas = [
        (*row, salt) for row in RIGHT_ROWS for salt in range(4 if row[0] == "a" else 1)
    ]
    assert row_multiset(
        skew.replicate_hot_keys(right_df, skewed_keys, spread=4)
    ) == Counter(replicas)


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    keyed_rows_strategy,
    keyed_rows_strategy,
    st.integers(0, 3),
    st.integers(1, 5),
    st.booleans(),
    st.booleans(),
)
def test_salted_join_matches_nested_loop_join(
    spark, left, right, threshold, n_salts, null_safe, allow_broadcast
):
    expected = Counter(
        (*a, b[2])
        for a in left
        for b in right
        if a[:2] == b[:2] and (null_safe or None not in a)
    )
    input_dfs = [
        spark.createDataFrame(rows, "a string, b int, v int") for rows in (left, right)
    ]
    with session_settings(
        spark, {BROADCAST_THRESHOLD_SETTING: "1m" if allow_broadcast else "-1"}
    ):
        skewed_keys = hot_keys.find_hot_keys(
            input_dfs[0], ["a", "b"], threshold, input_dfs[1]
        )
        joined_df = skew.salted_join(
            *input_dfs, skewed_keys, n_salts, null_safe=null_safe
        )
        assert (joined_df.columns, row_multiset(joined_df)) == (
            ["a", "b", "v", "v_right"],
            expected,
        )


def test_left_join_with_map_columns_and_mismatched_key_types(spark):
    left_df = spark.createDataFrame(
        [(1, {"k": 1}), (1, {}), (2, None), (2, {})], "key int, m map<string,int>"
    )
    right_df = spark.createDataFrame([(1, [1.5])], "key bigint, xs array<double>")
    joined_df = skew.salted_join(
        left_df, right_df, hot_keys.find_hot_keys(left_df, ["key"], 1), 3, how="left"
    )
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, left_df.join(right_df, "key", "left").collect())
    )


@pytest.mark.parametrize("hot_side", ["left", "right"])
@pytest.mark.parametrize(
    "payload", ["id", "0"], ids=["distinct rows", "copies of one row"]
)
def test_hot_key_is_split_across_partitions(many_tasks, hot_side, payload):
    fact_df = many_tasks.range(0, 6000, 1, 40).selectExpr(
        "if(id % 2 = 0, 0, id) key", f"{payload} v"
    )
    dim_df = many_tasks.range(6000).toDF("key")
    input_dfs = (fact_df, dim_df) if hot_side == "left" else (dim_df, fact_df)

    assert largest_partition_share(fact_df.join(dim_df, "key")) > 0.5
    joined_df = skew.skew_join(*input_dfs, ["key"], threshold=100, spread=200)
    assert joined_df.count() == 6000
    assert largest_partition_share(joined_df) < 0.15


def test_salts_key_below_threshold_with_high_join_fanout(many_tasks):
    df = many_tasks.range(600).selectExpr("if(id < 90, 0, id) key", "id")
    assert largest_partition_share(skew.skew_join(df, df, ["key"], threshold=100)) < 0.2


def test_key_just_above_threshold_uses_few_salts(many_tasks):
    fact_df = many_tasks.range(1100).selectExpr("0 key", "id")
    joined_df = skew.skew_join(
        fact_df, many_tasks.range(1).toDF("key"), ["key"], threshold=1000
    )
    assert 4 <= joined_df.select(spark_partition_id()).distinct().count() <= 11


def test_approximate_detection_finds_keys_far_above_threshold(spark):
    df = spark.range(300_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id % 50 END key"
    )
    skewed_keys = hot_keys.find_hot_keys(df, ["key"], threshold=20_000, exact=False)
    assert dict(skewed_keys.table().collect()) == dict.fromkeys(
        [-1, None], pytest.approx(100_000, rel=0.1)
    )


def test_lookup_salts_hot_keys_and_preserves_unmatched_rows(many_tasks, monkeypatch):
    monkeypatch.setattr(skew, "HOT_THRESHOLD", 100)
    df = many_tasks.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END key"
    )
    lookup_df = many_tasks.range(1500).selectExpr("id key", "-id value")
    result_df = skew.look_up(df, "left", key=lookup_df)
    assert row_multiset(result_df) == row_multiset(
        df.join(lookup_df, "key", "left").select(result_df.columns)
    )
    assert largest_partition_share(result_df) < 0.15


def test_broadcasts_small_right_side_without_shuffle(spark, capsys):
    skew.skew_join(
        spark.range(10**9).toDF("key"), spark.range(9).toDF("key"), ["key"]
    ).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize(("n_rows", "width"), [(3_000_000, 9), (300, 100_000)])
def test_small_file_with_large_uncompressed_size_is_not_broadcast(
    spark, tmp_path, capsys, n_rows, width
):
    compressible_df = spark.range(n_rows).selectExpr(
        "0L key", f"repeat('x', {width}) v"
    )
    parquet_df = write_table(compressible_df, f"{tmp_path}/t")
    keys_df = spark.range(9).toDF("key")
    assert sum(path.stat().st_size for path in tmp_path.rglob("*.parquet")) < 1 << 20
    skew.skew_join(keys_df, parquet_df, ["key"]).explain()
    skew.look_up(keys_df, key=parquet_df).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Inner, BuildRight" not in plans


def test_skew_inner_join_salts_key_above_default_threshold(many_tasks, tmp_path):
    impressions_df = many_tasks.range(330_000).selectExpr(
        "id imp_id", "if(id % 3 = 0, 0, id % 999) site"
    )
    sites_df = many_tasks.range(999).toDF("site")
    for name, df in (("impressions", impressions_df), ("site_records", sites_df)):
        string_key_df = df.withColumn("site", col("site").cast("string"))
        string_key_df.write.parquet(table_path(str(tmp_path), name))
    joined_df = joins.skew_inner_join(many_tasks, str(tmp_path))
    rows_per_task = row_multiset(
        joined_df.filter("site = '0'").select(input_file_name())
    )
    assert (
        joined_df.count() == 330_000
        and max(rows_per_task.values()) < rows_per_task.total() / 3
    )


def test_finds_frequent_values_in_long_tailed_distribution(spark):
    row_id = col("id")
    value = (
        when(row_id < 201, "early")
        .when(row_id < 401, "at the limit")
        .when(row_id % 50 != 0, row_id.cast("string"))
    )
    result_df = hot_keys.find_frequent_values(
        spark.range(20_000).select(value.alias("v")), ["v"], share=0.01
    )
    assert row_multiset(result_df) == {("v", "early", 201): 1, ("v", None, 391): 1}
