"""SparkSession setup for standalone jobs. The library also works with any existing session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark regenerates the plan description after each stage, which is costly for short batches.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `SETTINGS`. `spark-submit` sets the master and cluster size."""
    builder = SparkSession.builder.appName("newsbeat")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
