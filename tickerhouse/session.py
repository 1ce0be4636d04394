"""Spark sessions with the settings the jobs are tuned for.

Results never depend on these settings: every timestamp is timezone-naive UTC, and every parse or division that
can fail uses a ``try_`` function, so any session works.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Split a skewed join key across several tasks even if that introduces an extra shuffle.
_FORCE_SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    _FORCE_SKEW_JOIN_SETTING: "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A job runs a few hundred distinct stages, and a stream repeats its stages in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No artifacts are added, and without a class loader per session, streams and caches share compiled stages.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, files are small and cheap to open and list, and checksum sidecar files only add writes.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force the skew join optimization that joins on hot tickers rely on, unless the session already configures it."""
    if spark.conf.get(_FORCE_SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_SETTING, "true")


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("tickerhouse").config(map=SETTINGS)
    if master is not None:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config(map=LOCAL_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()
