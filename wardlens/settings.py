"""Tuning parameters, read from the Spark session config so they can be set with ``--conf``."""

from pyspark.sql import SparkSession

LOOKUP_MAX_ROWS_CONF = "spark.wardlens.lookup.maxRows"
HOT_KEY_MIN_ROWS_CONF = "spark.wardlens.heavyKey.minRows"
CSV_COMPRESSION_CONF = "spark.wardlens.csv.compression"

SPLITS_PER_PARTITION = 16
MAX_HOT_KEY_SPLITS = 2**16


def get_lookup_max_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a table."""
    return int(spark.conf.get(LOOKUP_MAX_ROWS_CONF, "100000"))


def get_hot_key_min_rows(spark: SparkSession) -> int:
    """Return the row count at which a key is considered hot and split across tasks."""
    return int(spark.conf.get(HOT_KEY_MIN_ROWS_CONF, "20000"))


def get_hot_key_split_count(spark: SparkSession) -> int:
    """Return the number of splits for hot keys, sized to distribute them evenly across shuffle partitions."""
    return min(
        SPLITS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_HOT_KEY_SPLITS,
    )


def get_csv_compression(spark: SparkSession) -> str:
    """Return the compression codec for admission and patient CSV files. ``none`` makes them several times larger."""
    return spark.conf.get(CSV_COMPRESSION_CONF, "gzip")
