"""SparkSession factory with recommended defaults. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up intermediate checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming jobs and training loops reuse more generated classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of every column operation makes plan construction much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``settings`` extend and override the defaults."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("modelyard").config(map=conf).getOrCreate()
