"""Spark session setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows planning fivefold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every training segment and micro-batch reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Listing thousands of local directories is faster than starting a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}


def create_session(
    app_name: str = "pairscope",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, either locally or on the cluster configured by ``spark-submit``.

    ``local_cores`` selects local mode. ``settings`` override the library defaults.
    """
    builder = SparkSession.builder.appName(app_name).config(map=_SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=_LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", local_cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
