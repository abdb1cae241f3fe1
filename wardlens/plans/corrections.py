"""Resolve the latest version of each corrected stay and restate the monthly totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, when

from wardlens.functions.money import total_or_zero
from wardlens.functions.stays import month_start, format_month
from wardlens.operators.dedup import keep_last

VERSION_ORDER = ("updated_at", "update_id")


def get_latest_versions(updates: DataFrame, **agg_overrides: Column) -> DataFrame:
    """Return the latest version of each stay by ``updated_at``, breaking ties by latest arrival (``update_id``).

    Rows without a timestamp, such as those from the initial load, are superseded by any update.
    """
    return keep_last(updates, ["admission_id"], VERSION_ORDER, **agg_overrides)


def restate_monthly_totals(admissions: DataFrame, updates: DataFrame) -> DataFrame:
    """Return monthly stay counts and billed totals before and after the updates, flagging ``affected`` months.

    Superseded rows count only in the before totals, their replacements only in the after totals, and others in both.
    """
    updated_ids = updates.select("admission_id", lit(True).alias("replaced")).distinct()
    originals = admissions.join(updated_ids, "admission_id", "left")
    latest = get_latest_versions(
        updates.select(
            "admission_id", "admission_date", "billing_amount", *VERSION_ORDER
        )
    )

    def aggregate_monthly(stays: DataFrame, before: Column, after: Column) -> DataFrame:
        grouped = stays.groupBy(
            month_start(), before.alias("before"), after.alias("after")
        )
        return grouped.agg(
            count("*").alias("stays"), F.sum("billing_amount").alias("billed")
        )

    def sum_if(measure_col: str, flag_col: str) -> Column:
        return F.sum(when(col(flag_col), col(measure_col)).otherwise(0))

    subtotals = aggregate_monthly(originals, lit(True), isnull("replaced")).union(
        aggregate_monthly(latest, lit(False), lit(True))
    )
    return subtotals.groupBy(format_month()).agg(
        sum_if("stays", "before").alias("admissions_before"),
        sum_if("stays", "after").alias("admissions_after"),
        total_or_zero(sum_if("billed", "before")).alias("billed_before"),
        total_or_zero(sum_if("billed", "after")).alias("billed_after"),
        bool_or(col("before") != col("after")).alias("affected"),
    )
