"""Entry points for study samples, cohorts, extracts and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import estimates, extracts, sampling
from wardlens.plans.hospital import RawHospital
from wardlens.sources.raw import RawTables


def sample_patient_rows(
    spark: SparkSession, folder: str, size: int = 15, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of raw patient rows for manual review."""
    return sampling.sample_for_review(RawTables(spark, folder)["patients"], size, seed)


def weighted_cohort_assignment(
    spark: SparkSession, folder: str, seed: int = 42
) -> DataFrame:
    """Assign each patient ID to one of four cohorts (85%, 7%, 4%, 4%). Assignments are stable as the table grows."""
    return sampling.assign_cohorts(
        RawTables(spark, folder)["patients"], sampling.COHORT_WEIGHTS, seed
    )


def clipped_stay_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Extract admissions with age and length of stay clipped to plausible ranges and bills rounded to hundreds."""
    return extracts.clip_stay_values(RawHospital.at(spark, folder))


def bill_imputation_holdout(
    spark: SparkSession, folder: str, share: float = 0.02, seed: int = 2
) -> DataFrame:
    """Measure the error of department-median imputation on a random holdout of known bills."""
    return sampling.evaluate_bill_imputation(
        RawTables(spark, folder)["admissions"], share, seed
    )


def approx_bill_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing bills with the approximate department median, which takes one less pass than the exact one."""
    return estimates.estimate_missing_bills(RawTables(spark, folder)["admissions"])


def approx_distinct_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct patient counts per department and month, per department and overall."""
    return estimates.estimate_distinct_patients(RawTables(spark, folder)["admissions"])


def approx_bill_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate bill quartiles per department and insurance type, to show the spread that averages hide."""
    return estimates.estimate_bill_quartiles(RawTables(spark, folder)["admissions"])
