"""Approximate aggregates from fixed-size sketches that are built per task and then merged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    percentile_approx,
)

from wardlens.functions.stays import insurer, month_start, format_month
from wardlens.operators.lookup import broadcast_if_small

# A quantile's rank error is at most the number of values divided by this.
QUANTILE_ACCURACY = 1000

# 2^14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION_BITS = 14

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def estimate_missing_bills(admissions: DataFrame) -> DataFrame:
    """Return the department's approximate median bill for each stay with a missing bill."""
    bill = col("billing_amount").cast("double")
    medians = admissions.groupBy("department_id").agg(
        count(bill).alias("known_bills"),
        percentile_approx(bill, 0.5, QUANTILE_ACCURACY).alias("imputed_bill"),
    )
    imputed = admissions.filter(isnull("billing_amount")).join(
        broadcast_if_small(medians), "department_id"
    )
    return imputed.select(
        "admission_id", "department_id", "known_bills", "imputed_bill"
    )


def estimate_distinct_patients(admissions: DataFrame) -> DataFrame:
    """Estimate distinct patients per department_id and month. Rollups merge the sketches, so stays are read once."""
    monthly_sketches = admissions.groupBy("department_id", month_start()).agg(
        count("*").alias("stays"),
        hll_sketch_agg("patient_id", HLL_PRECISION_BITS).alias("patients"),
    )
    rollup = monthly_sketches.withColumn("month", format_month()).rollup(
        "department_id", "month"
    )
    return rollup.agg(
        F.sum("stays").alias("total_admissions"),
        hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
    )


def estimate_bill_quartiles(admissions: DataFrame) -> DataFrame:
    """Compute the range and approximate quartiles of raw bills per department_id and insurance type."""
    bills = admissions.filter(isnotnull("billing_amount")).select(
        "department_id",
        insurer().alias("insurance_type"),
        col("billing_amount").cast("double").alias("bill"),
    )
    stats = bills.groupBy("department_id", "insurance_type").agg(
        count("*").alias("bill_count"),
        F.min("bill").alias("min_bill"),
        F.max("bill").alias("max_bill"),
        percentile_approx("bill", list(QUARTILES.values()), QUANTILE_ACCURACY).alias(
            "quartiles"
        ),
    )
    return stats.withColumns(
        {name: col("quartiles")[i] for i, name in enumerate(QUARTILES)}
    ).drop("quartiles")
