"""Spark session setup for the CLI. The library itself runs in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Defaults applied unless the cluster or the caller overrides them.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# These must be set before the session starts. Unattended jobs don't need the Spark UI or Python
# call-site capture, which takes longer than building the expression itself. The job is also the
# application's only user, so its streams can share generated code instead of recompiling it.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session unchanged, or create one.

    The master, memory and shuffle partition count come from ``spark-submit``.
    """
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name).config(map=STARTUP_CONFIG).getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str | int]
) -> SparkSession:
    """Create a session in the same application, copying the current config and applying ``overrides``."""
    new_session = spark.newSession()
    for key, value in (
        dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
        | dict(overrides)
    ).items():
        new_session.conf.set(key, value)
    return new_session
