from dataclasses import replace

import pytest

from pairscope.streaming.traffic import PairScoringJob


@pytest.mark.parametrize("copies, n_merges", [(1, 0), (2, 1)])
def test_batch_is_reaggregated_only_for_duplicate_embedding_keys(
    spark, tmp_path, copies, n_merges
):
    def merge_spy(df):
        merge_calls.append(df)
        return original_merge(df)

    ips_df = spark.createDataFrame(
        [("a", [1.0, 2.0])] * copies, "ip string, vector array<float>"
    )
    sites_df = spark.createDataFrame(
        [("s", [3.0, 4.0])], "site string, vector array<float>"
    )
    views = [("a", "s", None), ("a", "s", None), ("b", "s", None)]
    job = PairScoringJob(spark, str(tmp_path), ips_df, sites_df, 2)
    original_merge, merge_calls = job._pairs.merge, []
    job._pairs = replace(job._pairs, merge=merge_spy)

    job.process(spark.createDataFrame(views, "ip string, site string, ts timestamp"), 0)
    assert sorted(job.result().select("ip", "dot").collect()) == [
        ("a", 11.0),
        ("b", None),
    ]
    assert len(merge_calls) == n_merges
