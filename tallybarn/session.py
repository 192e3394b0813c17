"""A Spark session tuned for the jobs. They also run on any other session with adaptive query execution enabled."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM does not JIT-compile methods above this size, so falling back from whole-stage codegen is faster.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A refresh compiles far more stages than the default cache size of 100, and many of them recur.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session; ``master`` is left to ``spark-submit`` when omitted."""
    builder = SparkSession.builder.appName("tallybarn").config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
