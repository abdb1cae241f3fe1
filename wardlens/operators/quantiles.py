"""Exact quantiles for groups that are too large for a single task."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, when

from wardlens.operators.lookup import broadcast_if_small


def find_quantile_bounds(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    bucket: Column,
    quantile: Fraction,
) -> DataFrame:
    """Find the two values on either side of rank ``quantile * (size - 1)`` in each group's sorted values.

    Returns the keys, ``size``, ``low`` and ``high``; the last two are equal if the rank is an
    integer. Null values are skipped, and keys must not be null.

    Spark's ``percentile`` collects a group's distinct values in a single task. Here, a first pass counts
    the values per ``bucket``, which must be non-decreasing in ``value``. A second pass searches only
    the one or two buckets that contain the rank. No task processes more than a group's bucket
    counts or the distinct values of two buckets.
    """
    bucketed = df.filter(value.isNotNull()).select(
        *keys, bucket.alias("band"), value.alias("value")
    )
    group_window = Window.partitionBy(*keys)

    max_rank = col("size") - 1
    bucket_counts = (
        bucketed.groupBy(*keys, "band")
        .count()
        .withColumn("before", _count_preceding_rows(group_window.orderBy("band")))
        .withColumn("size", F.sum("count").over(group_window))
        .withColumn(
            "low_rank", _floor_div(max_rank * quantile.numerator, quantile.denominator)
        )
        .withColumn(
            "high_rank",
            _floor_div(
                max_rank * quantile.numerator + quantile.denominator - 1,
                quantile.denominator,
            ),
        )
    )
    target_buckets = broadcast_if_small(
        bucket_counts.filter(
            _contains_rank("low_rank") | _contains_rank("high_rank")
        ).drop("count")
    )

    value_counts = (
        bucketed.join(target_buckets, [*keys, "band"])
        .groupBy(*keys, "before", "size", "low_rank", "high_rank", "value")
        .count()
        .withColumn(
            "before",
            F.min("before").over(group_window)
            + _count_preceding_rows(group_window.orderBy("value")),
        )
    )
    return value_counts.groupBy(*keys).agg(
        F.max("size").alias("size"),
        F.max(when(_contains_rank("low_rank"), col("value"))).alias("low"),
        F.max(when(_contains_rank("high_rank"), col("value"))).alias("high"),
    )


def _count_preceding_rows(window: Window) -> Column:
    return F.sum("count").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("count")


def _contains_rank(rank_col: str) -> Column:
    return (col("before") <= col(rank_col)) & (
        col(rank_col) < col("before") + col("count")
    )


def _floor_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
