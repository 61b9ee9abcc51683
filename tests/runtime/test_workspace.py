from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, repeat

from pairscope.runtime.sizing import run_and_count_rows, checkpoint_and_measure
from pairscope.runtime.workspace import (
    SHARED_FOLDER_SETTING,
    ScratchSpace,
    new_temp_path,
    get_shared_root,
)
from pairscope.runtime.folders import exists
from tests.helpers import BROADCAST_THRESHOLD_SETTING, session_settings


def fake_cluster_session(settings):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_uses_configured_shared_dir():
    session = fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
    assert new_temp_path(session, "work").startswith("hdfs:///shared/pairscope/work-")
    assert session.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_cluster_without_shared_dir_raises():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(fake_cluster_session({}))


def test_scratch_space_deletes_only_its_own_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    external_df = spark.read.parquet(str(tmp_path / "input"))
    with ScratchSpace(spark, "test") as scratch:
        discarded_df = scratch.keep(external_df)
        retained_df = scratch.keep(external_df)
        scratch.discard(discarded_df)
        scratch.discard(external_df)
        assert not exists(spark, discarded_df.inputFiles()[0])
        assert retained_df.count() == 3
    assert not exists(spark, retained_df.inputFiles()[0])
    assert external_df.count() == 3


def test_size_estimate_uses_actual_value_sizes(spark):
    with session_settings(spark, {BROADCAST_THRESHOLD_SETTING: "10000"}):
        narrow = checkpoint_and_measure(spark.range(5).select(lit("x").alias("key")))
        wide = checkpoint_and_measure(
            spark.range(5).select(repeat(lit("x"), 5000).alias("key"))
        )
    assert (narrow.count, narrow.small, wide.small) == (5, True, False)


@pytest.mark.parametrize("condition", ["id < 4", "id < 0", "false"])
def test_counts_rows_during_write(spark, tmp_path, condition):
    input_df = spark.range(10).filter(condition)
    assert (
        run_and_count_rows(input_df, lambda df: df.write.parquet(str(tmp_path / "out")))
        == input_df.count()
    )
