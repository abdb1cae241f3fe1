"""Globally sort rows into range partitions that tasks can process independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from wardlens.sources.scratch import stage

# Number of low bits in which monotonically_increasing_id stores the row number within a partition.
_POSITION_BITS = 33


def range_partition_and_index(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort the rows, nulls first, and add the partition id ``part`` and the 0-based ``position`` within it.

    There are no more ranges than shuffle partitions, so a table with one row per partition is always small.
    Equal rows from different input partitions may be split across ranges, so a hot key doesn't overload one task.
    The result is materialized because Spark samples the range boundaries, which would change on recomputation.
    """
    sort_keys = (*order, "part")
    sorted_df = (
        df.withColumn("part", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    position = monotonically_increasing_id() % 2**_POSITION_BITS
    return stage(
        sorted_df.withColumns({"part": spark_partition_id(), "position": position})
    )


def preceding_partitions_window(*group_cols: str) -> Window:
    """Return a window over all preceding partitions, for a table with one row per partition in each group."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
