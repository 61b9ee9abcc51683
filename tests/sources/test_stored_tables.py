import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when
from pairscope.sources.keyed_table import KeyedTable
from pairscope.sources.snapshots import (
    find_snapshot,
    load_snapshot,
    iter_snapshots_newest_first,
    save_snapshot,
    stage_snapshot,
)
from tests.helpers import row_multiset

COUNTS_SCHEMA = "key string, n bigint"


def inject_failure(rows):
    return rows.filter(when(col("n") < 0, True).otherwise(raise_error("lost power")))


def create_counts_table(spark, path, **options):
    return KeyedTable(spark, str(path), COUNTS_SCHEMA, add_counts, **options)


def add_counts(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_snapshot_commit_is_atomic(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    path = str(tmp_path)
    with pytest.raises(Exception, match="lost power"):
        save_snapshot(spark, path, {"first": df, "second": inject_failure(df)})
    assert find_snapshot(spark, path) is None
    with pytest.raises(FileNotFoundError):
        load_snapshot(spark, path)

    tables = {"first": df, "second": df.limit(0)}
    save_snapshot(
        spark, path, tables, {"step": 3}, partition_by={"first": "key", "second": "key"}
    )
    snapshot = load_snapshot(spark, path)
    assert (snapshot.details, snapshot.table("first").collect()) == (
        {"step": 3},
        [("a", 1)],
    )
    assert snapshot.table("second").collect() == []
    with pytest.raises(FileExistsError):
        save_snapshot(spark, path, tables)


def test_snapshot_listing_sorts_numerically_and_skips_uncommitted(spark, tmp_path):
    for step in (900, 1000):
        save_snapshot(spark, f"{tmp_path}/step={step}", {})
    stage_snapshot(spark, f"{tmp_path}/step=1100", {"half": spark.range(1)})
    assert [
        step for step, _ in iter_snapshots_newest_first(spark, str(tmp_path), "step")
    ] == [1000, 900]


def test_upsert_merges_compacts_and_ignores_replayed_versions(spark, tmp_path):
    table = create_counts_table(spark, tmp_path, fold_every=3)
    assert table.read().collect() == []
    for version in (0, 1, 1, 2, 3, 3, 4):
        table.upsert(
            spark.createDataFrame(
                [(None, 1), (None, 1), (str(version), 5)], COUNTS_SCHEMA
            ),
            version,
        )
    assert row_multiset(table.read()) == {
        (None, 10): 1,
        **{(str(version), 5): 1 for version in range(5)},
    }
    assert not any("version=2" in path for path in table.read().inputFiles())


def test_retention_deletes_only_superseded_versions_from_current_run(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    create_counts_table(spark, tmp_path).upsert(df)
    table = create_counts_table(spark, tmp_path, fold_every=2, keep_folds=1)
    for _ in range(6):
        table.upsert(df)
    assert [
        version
        for version, _ in iter_snapshots_newest_first(spark, str(tmp_path), "version")
    ] == [6, 5, 4, 0]
    assert len(list(tmp_path.glob("*/attempt-*"))) == 4 and table.read().collect() == [
        ("a", 7)
    ]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    df = spark.createDataFrame([("a", 1)], COUNTS_SCHEMA)
    table.upsert(df)
    with pytest.raises(Exception, match="lost power"):
        table.upsert(inject_failure(df))
    assert table.read().collect() == [("a", 1)]
    table.upsert(df)
    assert table.read().collect() == [("a", 2)]
