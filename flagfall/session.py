"""SparkSession configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    # JDBC converts wall-clock timestamps through the JVM time zone; only UTC leaves them unchanged.
    "spark.executorEnv.TZ": "UTC",
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints, which long-running streaming jobs depend on.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operator makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder, leaving the master, resources and shared directory to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONFIG)
