"""Additive measures of stays, from which every count, total, average and rate is derived.

A row of measures may represent one stay or billions. Stays can therefore be aggregated before a join,
weighted instead of duplicated, and pre-aggregated once for many charts, all with exact results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    grouping,
    isnotnull,
    lit,
    try_divide,
    when,
)

from wardlens.functions.money import (
    exact_ratio,
    total_or_zero,
    percent,
    combine_units_and_mills,
    split_units_and_mills,
)
from wardlens.functions.stays import flag

MEASURE_COLUMNS = (
    "stays",
    "readmissions",
    "closed_stays",
    "days",
    "bills",
    "billed_units",
    "billed_mills",
)


def with_measures(stays: DataFrame) -> DataFrame:
    """Add measure columns to cleaned stays. Billing measures are added only if ``billing_amount`` is present."""
    measures = {
        "stays": lit(1),
        "readmissions": col("readmitted_within_30_days"),
        "closed_stays": flag(isnotnull("length_of_stay")),
        "days": col("length_of_stay"),
    }
    if "billing_amount" in stays.columns:
        units, mills = split_units_and_mills(col("billing_amount"))
        measures |= {
            "bills": flag(isnotnull("billing_amount")),
            "billed_units": units,
            "billed_mills": mills,
        }
    return stays.withColumns(measures)


def aggregate_measures(
    df: DataFrame, *group_cols: Column | str, also: Sequence[Column] = ()
) -> DataFrame:
    """Sum the measures per group, adding any extra aggregates in ``also``. Spark prunes unused sums."""
    return df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in _get_measure_columns(df)), *also
    )


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]]
) -> DataFrame:
    """Sum the measures for disjoint grouping sets in one pass. ``grouped_by`` lists each row's grouping columns."""
    keys = [key for grouping_set in grouping_sets for key in grouping_set]
    grouped_by = concat_ws(",", *(when(grouping(key) == 0, lit(key)) for key in keys))
    sums = (F.sum(name).alias(name) for name in _get_measure_columns(df))
    return df.groupingSets(grouping_sets, *keys).agg(
        grouped_by.alias("grouped_by"), *sums
    )


def weight_measures(df: DataFrame, weight_col: str) -> DataFrame:
    """Multiply each measure by ``weight_col``, then drop that column."""
    return df.withColumns(
        {name: expr(f"{name} * {weight_col}") for name in _get_measure_columns(df)}
    ).drop(weight_col)


def total_billed() -> Column:
    """Return the exact sum of the bills, or null if there are none."""
    return combine_units_and_mills(col("billed_units"), col("billed_mills"))


def mean_bill() -> Column:
    return exact_ratio(total_billed(), col("bills"))


def mean_length_of_stay() -> Column:
    return exact_ratio(col("days"), col("closed_stays"))


def readmission_rate_pct() -> Column:
    return exact_ratio(col("readmissions") * 100, col("stays"))


def kpi_columns() -> list[Column]:
    """Return unrounded admissions, revenue, average stay and readmission rate columns. Null measures mean no stays."""
    return [
        coalesce("stays", lit(0)).alias("total_admissions"),
        total_or_zero(total_billed()).alias("total_revenue"),
        try_divide("days", "closed_stays").alias("avg_length_of_stay"),
        percent(col("readmissions"), col("stays")).alias("readmission_rate_pct"),
    ]


def readmission_columns() -> list[Column]:
    """Return the stay count, readmission count and unrounded readmission rate columns."""
    return [
        col("stays").alias("stay_count"),
        col("readmissions").alias("readmission_count"),
        percent(col("readmissions"), col("stays")).alias("readmission_rate_pct"),
    ]


def _get_measure_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in MEASURE_COLUMNS]
