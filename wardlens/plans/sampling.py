"""Deterministic sampling of patients and stays. A row's random value depends only on its key and the seed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from wardlens.functions.draws import uniform, weighted_choice
from wardlens.operators.lookup import broadcast_if_small
from wardlens.plans.cleaning import compute_median_bills

COHORT_WEIGHTS = (0.85, 0.07, 0.04, 0.04)


def sample_for_review(patients: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Sample ``sample_size`` patient rows without replacement. Each task emits only its local top-k rows."""
    return patients.orderBy(uniform(seed, "row_seq"), "row_seq").limit(sample_size)


def assign_cohorts(
    patients: DataFrame, weights: Sequence[float], seed: int
) -> DataFrame:
    """Assign each patient_id a 1-based ``cohort`` that remains stable as patients are added."""
    ids = patients.select("patient_id").distinct()
    return ids.withColumn("cohort", weighted_choice(weights, seed, "patient_id"))


def evaluate_bill_imputation(
    admissions: DataFrame, holdout_fraction: float, seed: int
) -> DataFrame:
    """Hold out a fraction of the known bills, impute them from the rest and return each absolute error."""
    known = admissions.filter(isnotnull("billing_amount"))
    is_holdout = uniform(seed, "admission_id") < holdout_fraction
    imputed = known.filter(is_holdout).join(
        broadcast_if_small(compute_median_bills(known.filter(~is_holdout))),
        "department_id",
        "left",
    )
    return imputed.select(
        "admission_id",
        "department_id",
        col("billing_amount").alias("true_bill"),
        col("median_bill").cast("double").alias("imputed_bill"),
        F.abs(col("billing_amount") - col("median_bill"))
        .cast("double")
        .alias("abs_error"),
    )
