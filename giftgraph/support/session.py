"""SparkSession setup with the recommended configuration for giftgraph jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions, Spark otherwise reports only an average size for most blocks.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Concurrent iterative algorithms need more codegen cache entries than the default 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit stage IDs from generated class names so that identical iterations are compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # No job adds artifacts, and a class loader per session slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage of a loop.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one set by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("giftgraph")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
