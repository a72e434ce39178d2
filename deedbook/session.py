"""Spark session setup for the CLI. The jobs themselves accept any session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load compiles several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a per-session class loader, compiling each generated class requests dozens of classes from the driver.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("deedbook")
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()
