"""Hot key detection and salted joins for skewed data."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardlens import settings
from wardlens.operators.sizing import fits_broadcast
from wardlens.sources.literals import literal_value

# A key outside the 1,000 most frequent accounts for at most 0.1% of the rows.
MAX_HOT_KEYS = 1000
SAMPLE_HITS_AT_THRESHOLD = 200


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key``, including null, that have too many rows for a single task.

    Hot keys are estimated lazily from a sample. The estimate only affects how work is distributed,
    never the results. ``spread_by`` is the column that distinguishes rows with the same key for salting.
    """

    rows: DataFrame
    key: str
    spread_by: str

    @cached_property
    def sizes(self) -> dict[int, int]:
        """Estimated row count of each hot key, indexed by key hash."""
        threshold = settings.get_hot_key_min_rows(self.rows.sparkSession)
        fraction = min(1.0, SAMPLE_HITS_AT_THRESHOLD / threshold)
        sample = self.rows.select(self.key).sample(fraction, seed=0)
        sample_counts = sample.groupBy(xxhash64(self.key).alias("hash")).count()
        hot_key_counts = sample_counts.filter(col("count") >= threshold * fraction)
        top_rows = (
            hot_key_counts.orderBy(desc("count"), "hash").limit(MAX_HOT_KEYS).collect()
        )
        return {row["hash"]: round(row["count"] / fraction) for row in top_rows}

    @cached_property
    def total_size(self) -> int:
        return sum(self.sizes.values())

    def is_heavy(self) -> Column:
        return xxhash64(self.key).isin(*self.sizes)

    def pieces(self) -> Column:
        """Return the salt bucket count for each row's key: proportional to size for hot keys, otherwise 1."""
        total_buckets = settings.get_hot_key_split_count(self.rows.sparkSession)
        bucket_counts = [
            math.ceil(total_buckets * size / self.total_size)
            for size in self.sizes.values()
        ]
        hashes = literal_value(list(self.sizes), "array<bigint>")
        buckets_by_hash = map_from_arrays(
            hashes, literal_value(bucket_counts, "array<int>")
        )
        return when(self.is_heavy(), buckets_by_hash[xxhash64(self.key)]).otherwise(1)


@dataclass(frozen=True)
class CountedHotKeys(HotKeys):
    """Hot keys detected without sampling: ``rows`` has one row per key, with its row count in the ``size`` column."""

    size: str

    @cached_property
    def sizes(self) -> dict[int, int]:
        hot_key_counts = self.rows.filter(
            col(self.size) >= settings.get_hot_key_min_rows(self.rows.sparkSession)
        )
        hashed = hot_key_counts.select(xxhash64(self.key).alias("hash"), self.size)
        return dict(
            hashed.orderBy(desc(self.size), "hash").limit(MAX_HOT_KEYS).collect()
        )


@dataclass(frozen=True)
class KnownHotKeys(HotKeys):
    """Hot keys with precomputed row counts, supplied in ``found``."""

    found: dict[int, int]

    @property
    def sizes(self) -> dict[int, int]:
        return self.found


def detect_hot_keys(
    df: DataFrame, keys: Sequence[str], spread_by: str
) -> dict[str, HotKeys]:
    """Eagerly detect the hot keys of each column in ``keys`` in a single scan."""
    threshold = settings.get_hot_key_min_rows(df.sparkSession)
    fraction = min(1.0, SAMPLE_HITS_AT_THRESHOLD / threshold)
    sample = df.select(*keys).sample(fraction, seed=0)
    hashes = sample.unpivot(
        [], [xxhash64(key).alias(key) for key in keys], "key", "hash"
    )
    hot_key_counts = (
        hashes.groupBy("key", "hash")
        .count()
        .filter(col("count") >= threshold * fraction)
    )
    sizes_by_column = {key: {} for key in keys}
    for row in (
        hot_key_counts.orderBy(desc("count"), "key", "hash")
        .limit(MAX_HOT_KEYS * len(keys))
        .collect()
    ):
        sizes_by_column[row["key"]][row["hash"]] = round(row["count"] / fraction)
    return {key: KnownHotKeys(df, key, spread_by, sizes_by_column[key]) for key in keys}


def join_skewed(
    left: DataFrame, right: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on ``hot_keys.key``, salting the hot keys of the large ``left`` side to spread them across tasks.

    Only the matching rows in ``right`` are replicated for each salt value. AQE can't handle this skew
    when ``right`` comes directly from an aggregation. Sampling and salting are skipped if ``right``
    is small enough to broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join can't be a {how} join")
    if fits_broadcast(right) or not hot_keys.sizes:
        return left.join(right, hot_keys.key, how)
    left, right = _add_salt(left, right, hot_keys, "_salt")
    return left.join(right, [hot_keys.key, "_salt"], how).drop("_salt")


def join_both_skewed(
    left: DataFrame, right: DataFrame, left_hot_keys: HotKeys, right_hot_keys: HotKeys
) -> DataFrame:
    """Inner join like ``join_skewed`` when both sides may be skewed, on the same or different key values."""
    if fits_broadcast(right) or not right_hot_keys.sizes:
        return join_skewed(left, right, left_hot_keys)
    right, left = _add_salt(right, left, right_hot_keys, "_other_salt")
    left, right = _add_salt(left, right, left_hot_keys, "_salt")
    return left.join(right, [left_hot_keys.key, "_salt", "_other_salt"]).drop(
        "_salt", "_other_salt"
    )


def _add_salt(
    skewed: DataFrame, other: DataFrame, hot_keys: HotKeys, salt_col: str
) -> tuple[DataFrame, DataFrame]:
    if (
        len({df.schema[hot_keys.key].dataType.simpleString() for df in (skewed, other)})
        > 1
    ):
        raise TypeError(
            f"Both sides must have the same type of {hot_keys.key}, or its hashes would differ"
        )
    num_buckets = hot_keys.pieces()
    return (
        skewed.withColumn(
            salt_col, pmod(F.hash(lit(salt_col), hot_keys.spread_by), num_buckets)
        ),
        other.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
    )
