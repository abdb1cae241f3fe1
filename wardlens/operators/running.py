"""Running totals for groups that are too large to sort in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct


def with_running_totals_desc(
    df: DataFrame,
    group_cols: Sequence[str],
    order: str,
    bucket: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals per group in descending ``order``, including the current row.

    ``totals`` maps each output column to the column it sums; ``all_<column>`` holds the group's
    grand total. ``order`` must be unique within a group, and ``bucket`` must be non-decreasing in it.
    Each bucket is summed in its own window partition, so the group-level window sees only one row per bucket.
    """
    bucketed = df.withColumn("_band", struct(*group_cols, bucket.alias("band")))
    value_cols = list(totals.values())
    running_frame = (Window.unboundedPreceding, Window.currentRow)

    bucket_totals = bucketed.groupBy("_band").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    group_window = Window.partitionBy(*(f"_band.{name}" for name in group_cols))
    offset_window = group_window.orderBy(desc("_band.band")).rowsBetween(*running_frame)
    offsets = bucket_totals.select(
        "_band",
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"_above_{name}")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"all_{name}") for name in value_cols),
    )

    bucket_window = (
        Window.partitionBy("_band").orderBy(desc(order)).rowsBetween(*running_frame)
    )
    running_totals = {
        output_col: F.sum(name).over(bucket_window) + col(f"_above_{name}")
        for output_col, name in totals.items()
    }
    return (
        bucketed.join(offsets, "_band")
        .withColumns(running_totals)
        .drop("_band", *(f"_above_{name}" for name in value_cols))
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order: str, bucket: Column
) -> DataFrame:
    """Add each row's 0-based ``position`` within its group, in ascending ``order``.

    ``order`` and ``bucket`` have the same requirements as in with_running_totals_desc.
    """
    with_counts = with_running_totals_desc(
        df.withColumn("rows", lit(1)), group_cols, order, bucket, {"_rest": "rows"}
    )
    return with_counts.select(
        *df.columns, (col("all_rows") - col("_rest")).alias("position")
    )
