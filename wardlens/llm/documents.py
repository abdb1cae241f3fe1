"""Key and join helpers for document tables, which have a ``doc_id`` and a ``text``. Either may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import spark_partition_id, struct, xxhash64

from wardlens.operators.lookup import broadcast_if_small
from wardlens.operators.skew import HotKeys, join_skewed


def document_key() -> Column:
    """Build a compact join key from the doc_id and a hash of the text. Rows with the same id and text share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")


def anti_join_keys(
    docs: DataFrame, filter_keys: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Return the documents whose ``key`` is not in ``filter_keys``.

    Text is shuffled only if ``filter_keys`` is too large to broadcast.
    ``all_keys`` holds the ``key`` of every row in ``docs`` and is used to detect hot keys that need salting.
    """
    return _join_keys(docs, filter_keys, all_keys, "left_anti")


def semi_join_keys(
    docs: DataFrame, filter_keys: DataFrame, all_keys: DataFrame
) -> DataFrame:
    """Return the documents whose ``key`` is in ``filter_keys``: the complement of ``anti_join_keys``."""
    return _join_keys(docs, filter_keys, all_keys, "left_semi")


def join_by_key(
    left_df: DataFrame, right_df: DataFrame, all_keys: DataFrame, how: str
) -> DataFrame:
    """Join on ``key``, salting hot keys by source partition id because duplicate rows are otherwise identical."""
    with_partition_id = left_df.withColumn("source", spark_partition_id())
    return join_skewed(
        with_partition_id, right_df, HotKeys(all_keys, "key", spread_by="source"), how
    ).drop("source")


def _join_keys(
    docs: DataFrame, filter_keys: DataFrame, all_keys: DataFrame, how: str
) -> DataFrame:
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    return join_by_key(
        keyed_df, broadcast_if_small(filter_keys.select("key")), all_keys, how
    ).select("row.*")
