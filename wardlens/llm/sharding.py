"""Split rows into contiguous, size-balanced shards using global prefix sums and only built-in Spark functions.

Rows are sorted into range partitions. The partition totals give each partition's byte offset, and a
running sum within the partition gives each row's. Full rows are shuffled only once, for the sort;
the sums use only their sizes. No task has to hold an entire shard, even when there are few shards.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    octet_length,
    struct,
)

from wardlens.llm.ranges import preceding_partitions_window, range_partition_and_index

MAX_SHARDS = 1_000_000


def text_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length plus one for the separator. Null is treated as empty."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order: Sequence[Column | str]
) -> DataFrame:
    """Assign each row a 0-based ``shard`` and a consecutive, 0-based ``slot`` within that shard.

    Shard and slot follow ``order``, with nulls first and ties in arbitrary order. The total size is split
    into equal ranges, and each row goes to the range containing its midpoint, so a shard deviates from its
    target size by at most the largest row. A row larger than the target size can leave a shard empty.

    Duplicate rows each get a slot. Sizes that are null or below 1 count as 1. Empty input gives empty output.
    Existing ``shard`` and ``slot`` columns are replaced; all other columns are kept.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}")
    row_size = greatest(size.cast("long"), lit(1))
    sorted_df = range_partition_and_index(
        df.select(struct("*"), struct(*order), row_size).toDF("row", "key", "size"),
        ["key"],
    )

    # Safe to broadcast: each range ends at a partition or shard boundary, so there are fewer than partitions + shards.
    shard_ranges_df = broadcast(
        _compute_shard_ranges(sorted_df.select("part", "position", "size"), num_shards)
    )
    sharded_df = sorted_df.join(shard_ranges_df, "part").filter(
        col("position").between(col("first"), col("last"))
    )
    passthrough_cols = [
        col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return sharded_df.select(
        *passthrough_cols,
        "shard",
        (col("first_slot") + col("position") - col("first")).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _compute_shard_ranges(sizes_df: DataFrame, num_shards: int) -> DataFrame:
    """Return the ``first`` and ``last`` position and the ``first_slot`` of each shard in each partition."""
    totals_df = sizes_df.groupBy("part").agg(F.sum("size").alias("size"))
    offsets_df = totals_df.select(
        "part",
        _sum_preceding_partitions(col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    doubled_midpoint = 2 * (col("before") + F.sum("size").over(running_window)) - col(
        "size"
    )
    shard_id = call_function(
        "div", doubled_midpoint.cast("decimal(20,0)") * num_shards, 2 * col("total")
    ).cast("int")

    sharded_df = sizes_df.join(broadcast(offsets_df), "part").withColumn(
        "shard", shard_id
    )
    shard_ranges_df = sharded_df.groupBy("part", "shard").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    return shard_ranges_df.withColumn(
        "first_slot", _sum_preceding_partitions(col("last") - col("first") + 1, "shard")
    )


def _sum_preceding_partitions(value: Column, *group_cols: str) -> Column:
    return coalesce(F.sum(value).over(preceding_partitions_window(*group_cols)), lit(0))
