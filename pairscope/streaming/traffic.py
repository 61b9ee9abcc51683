"""Streaming jobs over ad views."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)
from pyspark.sql.types import StructType

from pairscope.functions.arithmetic import utc_hour
from pairscope.operators.hot_keys import FREQUENT_THRESHOLD, find_frequent_keys
from pairscope.operators.scoring import add_scores
from pairscope.operators.skew import skew_join
from pairscope.runtime.sizing import checkpoint_and_measure
from pairscope.sources.batch_table import BatchTable
from pairscope.sources.keyed_table import KeyedTable
from pairscope.sources.snapshots import (
    SnapshotSeries,
    find_snapshot,
    iter_snapshots_newest_first,
)
from pairscope.streaming.base import StreamJob


class HotSitesJob(StreamJob):
    """Maintain a table of sites whose cumulative view count exceeds ``threshold``."""

    output_mode = "update"
    stateful = True

    def __init__(
        self, spark: SparkSession, output: str, threshold: int = FREQUENT_THRESHOLD
    ) -> None:
        super().__init__(spark, output)
        self._threshold = threshold
        self._hot = KeyedTable(
            spark,
            f"{output}/hot_sites",
            "site string, n_rows bigint",
            lambda df: df.groupBy("site").agg(F.max("n_rows").alias("n_rows")),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return find_frequent_keys(stream_df, ["site"], self._threshold)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hot.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._hot.read()


class HourlyHotSitesJob(StreamJob):
    """Maintain a table of sites whose fraction of a UTC hour's views exceeds ``share``.

    Views are deduplicated by ``imp_id``. Hourly results are published immediately and updated as
    late views arrive. The watermark only bounds deduplication state and never delays output.

    Views with a null timestamp, or logged more than ``max_delay`` after their event time, are
    quarantined in ``set_aside``. So is a view that arrives after one logged ``max_delay`` later,
    since its ID may have been evicted from state. The ``reason`` column distinguishes the two cases.
    """

    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        share: float = 0.05,
        max_delay: timedelta = timedelta(hours=24),
    ) -> None:
        super().__init__(spark, output)
        self._share, self._max_delay = share, max_delay
        self._set_aside = BatchTable(spark, f"{output}/set_aside")
        self._marks = SnapshotSeries(spark)
        self._counts = KeyedTable(
            spark,
            f"{output}/site_hours",
            "hour_start timestamp, site string, n_views bigint",
            lambda df: df.groupBy("hour_start", "site").agg(
                F.sum("n_views").alias("n_views")
            ),
        )
        self._hours = KeyedTable(
            spark,
            f"{output}/hours",
            "hour_start timestamp, hour_views bigint,"
            " hot array<struct<site: string, n_views: bigint>>",
            lambda df: df.groupBy("hour_start").agg(
                F.max("hour_views").alias("hour_views"),
                max_by("hot", "hour_views").alias("hot"),
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        delay_seconds = int(self._max_delay.total_seconds())
        # The watermark starts at the Unix epoch and would silently drop views with an unset log time.
        arrival = greatest(
            "logged_at", timestamp_seconds(lit(delay_seconds + 1))
        ).alias("arrival")
        views_df = stream_df.select("imp_id", "ts", "logged_at", "site", arrival)
        watermarked_df = views_df.withWatermark("arrival", f"{delay_seconds} seconds")
        deduped_df = watermarked_df.dropDuplicates(["imp_id", "arrival"])
        # Spark drops rows behind the watermark, so emit all input rows alongside the deduplicated ones.
        return deduped_df.withColumn("is_new", lit(True)).union(
            views_df.withColumn("is_new", lit(False))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        max_delay_us = self._max_delay // timedelta(microseconds=1)
        arrival_us = unix_micros("arrival")
        snapshots = iter_snapshots_newest_first(
            self.spark, f"{self.output}/marks", "batch"
        )
        high_water_mark = next(
            (
                snapshot.details["arrival"]
                for version, snapshot in snapshots
                if version < batch_id
            ),
            0,
        )
        is_behind_watermark = arrival_us <= high_water_mark - max_delay_us
        is_new = col("is_new")
        delay_us = unix_micros("logged_at") - unix_micros("ts")
        is_on_time = coalesce(delay_us <= max_delay_us, lit(False))
        is_accepted = is_new & ~is_behind_watermark & is_on_time

        reason = when(is_behind_watermark, "arrived out of order").otherwise(
            "logged late or without a time"
        )
        rejected_df = batch_df.filter(
            when(is_behind_watermark, ~is_new).otherwise(is_new & ~is_on_time)
        )
        rejected_df = rejected_df.withColumn("reason", reason).drop("arrival", "is_new")
        self._set_aside.append(rejected_df, batch_id)
        views_df = batch_df.filter(is_accepted).select(
            utc_hour("ts").alias("hour_start"),
            "site",
            lit(1).cast("bigint").alias("n_views"),
        )
        self._counts.upsert(views_df, batch_id)

        hour_us = when(is_accepted, unix_micros(utc_hour("ts")))
        min_hour_us, max_arrival_us = batch_df.agg(
            F.min(hour_us), F.max(arrival_us)
        ).first()
        if (
            find_snapshot(self.spark, path := f"{self.output}/marks/batch={batch_id}")
            is None
        ):
            self._marks.save(
                path, {}, {"arrival": max(high_water_mark, max_arrival_us)}
            )
        if min_hour_us is not None:
            needs_refresh = col("hour_start") >= timestamp_micros(lit(min_hour_us))
            self._hours.upsert(
                self._rank_hours(self._counts.read().filter(needs_refresh)), batch_id
            )

    def result(self) -> DataFrame:
        return self._hours.read().select("hour_start", inline("hot"), "hour_views")

    def _rank_hours(self, counts_df: DataFrame) -> DataFrame:
        """Return one row per hour with its hot sites, which number fewer than 1 / share."""
        hourly_totals = checkpoint_and_measure(
            counts_df.groupBy("hour_start").agg(F.sum("n_views").alias("hour_views"))
        )
        is_hot = col("n_views") / col("hour_views") > self._share
        return (
            counts_df.join(hourly_totals.for_join(), "hour_start")
            .groupBy("hour_start", "hour_views")
            .agg(collect_list(when(is_hot, struct("site", "n_views"))).alias("hot"))
        )


class ViewEnrichmentJob(StreamJob):
    """Enrich each batch with a null-safe inner join to a static table and append the result.

    Hot keys are detected per batch, so the join adapts as traffic skew changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        view_schema: StructType,
        lookup_df: DataFrame,
        keys: Sequence[str],
    ) -> None:
        super().__init__(spark, output)
        self._records, self._keys = lookup_df, keys
        self._schema = StructType([*view_schema, *lookup_df.drop(*keys).schema])
        self._joined = BatchTable(spark, f"{output}/joined")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._joined.append(skew_join(batch_df, self._records, self._keys), batch_id)

    def result(self) -> DataFrame:
        return self._joined.read(self._schema)


class PairScoringJob(StreamJob):
    """Maintain each (IP, site) pair's view count, latest view time and score from a static model."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        ip_vectors: DataFrame,
        site_vectors: DataFrame,
        dim: int,
    ) -> None:
        super().__init__(spark, output)
        self._model = (ip_vectors, site_vectors, dim)
        self._pairs = KeyedTable(
            spark,
            f"{output}/pairs",
            "ip string, site string, num bigint, dot double, last_ts timestamp",
            lambda df: df.groupBy("ip", "site").agg(
                F.sum("num").alias("num"),
                F.max("dot").alias("dot"),
                F.max("last_ts").alias("last_ts"),
            ),
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("ip", "site", "ts").dropna(subset=["ip", "site"])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        pair_counts_df = batch_df.groupBy("ip", "site").agg(
            count("*").alias("num"), F.max("ts").alias("last_ts")
        )
        scored_df = add_scores(pair_counts_df, *self._model, count_in=batch_df)
        updates_df = scored_df.select("ip", "site", "num", "dot", "last_ts")
        self._pairs.upsert(updates_df, batch_id, merged=self._has_unique_names)

    def result(self) -> DataFrame:
        return self._pairs.read()

    @cached_property
    def _has_unique_names(self) -> bool:
        """Whether the model's join keys are unique. Duplicates yield multiple rows per pair."""
        return all(
            vectors_df.agg(count(key) == count_distinct(key)).first()[0]
            for key, vectors_df in zip(("ip", "site"), self._model)
        )
