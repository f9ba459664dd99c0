"""Recommended Spark settings for the library's jobs. None of them affects results."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Long imports and streams would otherwise keep the checkpoints of every commit.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One commit runs more plans than the default codegen cache holds, and the next commit reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder configured with ``SETTINGS``. Callers set the master and resources."""
    return SparkSession.builder.appName("barhouse").config(map=SETTINGS)
