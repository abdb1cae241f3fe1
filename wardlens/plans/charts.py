"""Chart datasets for the exploratory (EDA) report and the dashboard.

Each takes stay measures. ``by`` produces one chart per group, such as one per dashboard filter.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, min_by, struct

from wardlens.functions.money import exact_ratio, round_half_even, total_or_zero
from wardlens.functions.stays import month_start, format_month
from wardlens.operators.distributions import (
    compute_box_plot_stats,
    histogram,
    with_group_aggregate,
)
from wardlens.plans.hospital import Hospital
from wardlens.plans.tallies import (
    aggregate_measures,
    total_billed,
    kpi_columns,
    readmission_columns,
    with_measures,
    weight_measures,
)

AGE_BINS = 20


def build_eda_measures(hospital: Hospital, stays: DataFrame) -> DataFrame:
    """Build the EDA report's measures: stays in known departments, counted once per matching patient row."""
    matched_stays = hospital.with_patient_rows(stays).filter(col("patient_rows") > 0)
    return hospital.with_department(
        weight_measures(with_measures(matched_stays), "patient_rows")
    )


def pre_aggregate(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate measures to the coarsest grain that supports the KPIs and all stay charts in this module."""
    month = month_start().alias("admission_date")
    return aggregate_measures(
        measures, *by, "department_name", month, "length_of_stay", "insurance_type"
    )


def key_figures(measures: DataFrame) -> DataFrame:
    """Return one row with revenue, average length of stay, readmission rate and the top department by revenue."""
    sort_key = struct(-coalesce(total_billed(), lit(0)), "department_name")
    top_department = min_by("department_name", sort_key).alias("top_department")
    overall = aggregate_measures(
        aggregate_measures(measures, "department_name"), also=[top_department]
    )
    return overall.select(*kpi_columns(), "top_department").drop("total_admissions")


def revenue_by_department(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    revenue = aggregate_measures(measures, *by, "department_name").select(
        *by, "department_name", total_or_zero(total_billed()).alias("revenue")
    )
    return revenue.orderBy(*by, desc("revenue"), "department_name")


def monthly_admissions(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    monthly_totals = aggregate_measures(measures, *by, month_start()).orderBy(
        *by, "month"
    )
    return monthly_totals.select(*by, format_month(), col("stays").alias("admissions"))


def readmission_by_department(measures: DataFrame) -> DataFrame:
    rates = aggregate_measures(measures, "department_name").select(
        "department_name", *readmission_columns()
    )
    return rates.orderBy(desc("readmission_rate_pct"), "department_name")


def stay_box(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute length-of-stay box plot statistics per department, for closed stays only."""
    stats = compute_box_plot_stats(
        measures, "length_of_stay", col("stays"), [*by, "department_name"]
    )
    return stats.withColumnsRenamed({"count": "stay_count", "largest": "max_stay"})


def insurance_share(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each insurance type's share of insured stays."""
    insured = aggregate_measures(
        measures.filter(isnotnull("insurance_type")), *by, "insurance_type"
    )
    shares = with_group_aggregate(insured, by, "all_insured", F.sum("stays")).select(
        *by,
        "insurance_type",
        col("stays").alias("admissions_count"),
        round_half_even(exact_ratio(col("stays") * 100, col("all_insured")), 1).alias(
            "share_pct"
        ),
    )
    return shares.orderBy(*by, desc("admissions_count"), "insurance_type")


def patient_age_histogram(patients: DataFrame) -> DataFrame:
    """Count cleaned patients by gender and age bin, including those without stays."""
    return histogram(patients, "age", "gender", lit(1), AGE_BINS).withColumnRenamed(
        "count", "patient_count"
    )
