"""Spark session setup for the CLI. Library functions use the caller's session."""

from pyspark.sql import SparkSession


def create_session_builder(app_name: str = "tallymeans") -> SparkSession.Builder:
    """Create a builder for unattended runs, leaving master and resources to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
