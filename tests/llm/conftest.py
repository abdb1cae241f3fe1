"""Spark session fixture that partitions small test data as if it were a large table."""

import pytest
from pyspark.sql import SparkSession

from wardlens import settings


@pytest.fixture(scope="session")
def spread_spark(spark) -> SparkSession:
    """Return a session with partition coalescing and size-based broadcasts disabled, and a hot-key threshold of 20 rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(settings.LOOKUP_MAX_ROWS_CONF, 0)
    session.conf.set(settings.HOT_KEY_MIN_ROWS_CONF, 20)
    return session
