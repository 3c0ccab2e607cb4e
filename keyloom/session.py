"""Default Spark session setup for callers that do not provide their own session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    # Graph iterations and streaming micro-batches repeat their plans and should hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "keyloom",
    settings: Mapping[str, str] | None = None,
    hive: bool = False,
) -> SparkSession:
    """Get or create a session. Configure master and memory through `spark-submit` or `settings`.

    If `hive` is true, a new session uses the metastore configured in `hive-site.xml` as its catalog.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.enableHiveSupport() if hive else builder).getOrCreate()


def build_context(app_name: str) -> SparkContext:
    """Get or create a SparkContext without a session, to read the file that configures the session's catalog."""
    return SparkContext.getOrCreate(
        SparkConf().setAppName(app_name).setAll(list(SETTINGS.items()))
    )
