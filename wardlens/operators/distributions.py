"""Summary statistics for histograms, box plots, pie charts and ranked bar charts.

Each operator first sums the row weights per distinct value, so later steps process a table
of value counts rather than the raw rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, percentile, struct, when

from wardlens.functions.bands import equal_width_bin

WHISKER_IQR_MULTIPLIER = 1.5


def with_group_aggregate(
    counts: DataFrame, group_cols: Sequence[str], output_col: str, aggregate: Column
) -> DataFrame:
    """Add a group-level aggregate to the value counts of a low-cardinality column, such as age.

    ``counts`` should be the result of an aggregation, so that Spark reuses its shuffle for both reads.
    """
    if not group_cols:
        return counts.withColumn(output_col, counts.agg(aggregate).scalar())
    keyed = counts.withColumn("_group", struct(*group_cols))
    return keyed.join(
        keyed.groupBy("_group").agg(aggregate.alias(output_col)), "_group"
    ).drop("_group")


def histogram(
    df: DataFrame,
    value_col: str,
    series_col: str,
    weight: Column,
    num_bins: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return a ``count`` per ``series_col`` and bin, with equal-width bins over each group's range of ``value_col``.

    Rows with a null value or series are excluded, and empty bins are omitted.
    """
    valid_weight = when(isnotnull(value_col) & isnotnull(series_col), weight)
    counts = (
        df.groupBy(*group_cols, series_col, value_col)
        .agg(F.sum(valid_weight).alias("count"))
        .filter(col("count") > 0)
    )
    with_bounds = with_group_aggregate(
        counts,
        group_cols,
        "ends",
        struct(F.min(value_col).alias("low"), F.max(value_col).alias("high")),
    )
    min_value = col("ends.low")
    max_value = col("ends.high")

    def get_bin_edge(bin_index: Column) -> Column:
        return min_value + bin_index * (max_value - min_value) / num_bins

    binned = with_bounds.withColumn(
        "bin", equal_width_bin(col(value_col), min_value, max_value, num_bins)
    )
    bin_edges = (
        get_bin_edge(col("bin")).alias("bin_low"),
        get_bin_edge(col("bin") + 1).alias("bin_high"),
    )
    return binned.groupBy(*group_cols, series_col, "bin", *bin_edges).agg(
        F.sum("count").alias("count")
    )


def compute_box_plot_stats(
    df: DataFrame, value_col: str, weight: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the ``count``, exact quartiles, whiskers, ``outlier_count`` and ``largest`` value per group.

    Intended for low-cardinality values, such as days. The whiskers extend to the furthest values
    within 1.5 interquartile ranges of the box. Null values are excluded.
    """
    value = col(value_col)
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.sum(weight).alias("count"))
    )
    quartiles = percentile(value, [0.25, 0.5, 0.75], col("count")).over(
        Window.partitionBy(*group_cols)
    )
    with_quartiles = counts.withColumn("quartiles", quartiles)
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    is_inlier = value.between(
        q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1), q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    )
    return with_quartiles.groupBy(*group_cols).agg(
        F.sum("count").alias("count"),
        F.max(q1).alias("q1"),
        F.max(median).alias("median"),
        F.max(q3).alias("q3"),
        F.min(when(is_inlier, value)).alias("whisker_low"),
        F.max(when(is_inlier, value)).alias("whisker_high"),
        F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outlier_count"),
        F.max(value).alias("largest"),
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
