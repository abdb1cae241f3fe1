"""Deduplication, normalization and imputation rules for the patient register and stays."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, coalesce, col, percentile, when

from wardlens.functions.bands import age_group, root_band
from wardlens.functions.money import AMOUNT_TYPE
from wardlens.functions.stays import insurer, readmitted, stay_length
from wardlens.operators.dedup import drop_duplicates, keep_first, keep_first_full_row
from wardlens.operators.lookup import broadcast_if_small
from wardlens.operators.quantiles import find_quantile_bounds
from wardlens.sources import schemas

# Register rows that match on these columns are the same person, regardless of patient_id.
IDENTITY_COLUMNS = ("name", "age", "gender", "city")

PATIENT_FILL_VALUES = {"blood_group": "Unknown", "phone": "Unknown"}


def first_per_person(register: DataFrame) -> DataFrame:
    """Keep the earliest row per person. A patient_id may still be duplicated, or be dropped entirely."""
    return keep_first(register, IDENTITY_COLUMNS, "row_seq")


def first_full_row_per_person(register: DataFrame, order: str = "row_seq") -> DataFrame:
    """Deduplicate like ``first_per_person``, for queries that read every column."""
    return keep_first_full_row(register, IDENTITY_COLUMNS, order)


def drop_duplicate_people(register: DataFrame) -> DataFrame:
    """Deduplicate like ``first_per_person``, for jobs that write a full register. Duplicates are found eagerly."""
    return drop_duplicates(register, IDENTITY_COLUMNS, "row_seq")


def first_per_id(register: DataFrame, **agg_overrides: Column) -> DataFrame:
    """Keep the earliest row per patient_id. Columns in ``agg_overrides`` use the given aggregate of the id's rows."""
    return keep_first(register, ["patient_id"], "row_seq", **agg_overrides)


def median_age(register: DataFrame, counted_by: Sequence[str] = ("row_seq",)) -> Column:
    """Return the exact median of non-negative ages after deduplicating by person.

    The result is a scalar subquery, which Spark prunes when age is unused. If ``counted_by`` matches
    the columns that the main query selects from its own deduplication, the two share one shuffle.
    """
    return median_age_of_deduplicated(
        first_per_person(register.select(*counted_by, *IDENTITY_COLUMNS)), counted_by
    )


def median_age_of_deduplicated(
    patients: DataFrame, counted_by: Sequence[str] = ("row_seq",)
) -> Column:
    """Like ``median_age``, for input that is already deduplicated by person."""
    age = col("age")
    age_counts = patients.groupBy(age).agg(
        call_function("count", *counted_by).alias("people")
    )
    return age_counts.agg(percentile(when(age >= 0, age), 0.5, col("people"))).scalar()


def impute_patient_fields(patients: DataFrame, fill_age: Column) -> DataFrame:
    """Replace negative ages with ``fill_age``, fill missing fields and add the age group."""
    age = when(col("age") < 0, fill_age).otherwise(col("age")).cast("double")
    return (
        patients.fillna(PATIENT_FILL_VALUES)
        .withColumn("age", age)
        .withColumn("age_group", age_group(col("age")))
    )


def clean_patients(register: DataFrame) -> DataFrame:
    """Deduplicate by person and impute fields, replacing negative ages with the median."""
    return impute_patient_fields(
        first_full_row_per_person(register), median_age(register)
    )


def clean_patients_for_joins(register: DataFrame) -> DataFrame:
    """Like ``clean_patients``, with a cheaper plan for queries that read only id and identity columns."""
    return impute_patient_fields(
        first_per_person(register),
        median_age(register, counted_by=["row_seq", "patient_id"]),
    )


def normalize_stays(admissions: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Apply the row-level rules for length of stay, insurer and label. ``also`` lists extra columns to keep."""
    return admissions.select(*schemas.ADMISSION_SCHEMA.names, *also).withColumns(
        {
            "length_of_stay": stay_length(),
            "insurance_type": insurer(),
            "readmitted_within_30_days": readmitted(),
        }
    )


def compute_median_bills(admissions: DataFrame) -> DataFrame:
    """Compute the exact ``median_bill`` for each department_id with at least one bill."""
    bill = col("billing_amount")
    bounds = find_quantile_bounds(
        admissions,
        ["department_id"],
        bill,
        root_band(bill.cast("long")),
        Fraction(1, 2),
    )
    return bounds.select(
        "department_id",
        ((col("low") + col("high")) / 2).cast(AMOUNT_TYPE).alias("median_bill"),
    )


def impute_missing_bills(stays: DataFrame, medians: DataFrame) -> DataFrame:
    """Fill missing bills with the department median, where available."""
    joined = stays.join(broadcast_if_small(medians), "department_id", "left")
    bill = coalesce(col("billing_amount").cast(AMOUNT_TYPE), "median_bill")
    return joined.withColumn("billing_amount", bill).select(stays.columns)


def clean_admissions(admissions: DataFrame) -> DataFrame:
    """Normalize stays and impute missing bills. All rows are kept, even those with unmatched foreign keys."""
    return impute_missing_bills(
        normalize_stays(admissions), compute_median_bills(admissions)
    )


def cast_bills_to_double(df: DataFrame) -> DataFrame:
    """Cast cleaned bills to double for consumers that don't need exact sums."""
    return df.withColumn("billing_amount", col("billing_amount").cast("double"))
