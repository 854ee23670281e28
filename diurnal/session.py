"""Spark session factory and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Iterative jobs checkpoint once per pass; let Spark delete checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site adds milliseconds to every column operation.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each pass of a run generates the same classes, so keep them in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_spark(
    app_name: str = "diurnal", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one with `DEFAULT_SPARK_CONF` overridden by `settings`.

    Master, memory, shuffle partitions and `spark.checkpoint.dir` are left to the cluster configuration.
    Results do not depend on the defaults, so every job also runs in an externally created session.
    """
    conf = (
        SparkConf()
        .setAppName(app_name)
        .setAll(list({**DEFAULT_SPARK_CONF, **(settings or {})}.items()))
    )
    return SparkSession.builder.config(conf=conf).getOrCreate()
