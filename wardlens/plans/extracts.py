"""Row-level extracts of stays for downstream tools."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bround, col, date_format, when, year

from wardlens.functions.bands import clip
from wardlens.operators.sizing import fits_broadcast
from wardlens.plans.hospital import Hospital, RawHospital
from wardlens.sources import schemas

DOCTOR_DETAILS = ("doctor_name", "years_experience", "consultation_fee")
PATIENT_DETAILS = ("age", "age_group", "gender", "city", "blood_group")

MAX_PLAUSIBLE_AGE = 95


def build_flat_table(hospital: Hospital) -> DataFrame:
    """Join stays to their department, doctor and patient, keeping only stays in the doctor's own department.

    If the doctors table can be broadcast, it is joined last to keep its columns out of the shuffle by patient.
    """
    doctors = hospital.doctors.withColumnRenamed("department_id", "own_department")

    def join_doctors(stays: DataFrame) -> DataFrame:
        return hospital.join_stays(stays, doctors, "doctor_id").filter(
            col("department_id") == col("own_department")
        )

    def join_patients(stays: DataFrame) -> DataFrame:
        return hospital.with_patient(stays, "name", *PATIENT_DETAILS)

    joined = (
        join_doctors(join_patients(hospital.admissions))
        if fits_broadcast(doctors)
        else join_patients(join_doctors(hospital.admissions))
    )
    return hospital.with_department(joined).select(
        *schemas.ADMISSION_SCHEMA.names,
        "department_name",
        *DOCTOR_DETAILS,
        col("name").alias("patient_name"),
        *PATIENT_DETAILS,
        date_format("admission_date", "MMMM").alias("admission_month_name"),
        year("admission_date").alias("admission_year"),
        when(col("readmitted_within_30_days") == 1, "Yes")
        .otherwise("No")
        .alias("readmitted_flag"),
    )


def clip_stay_values(hospital: RawHospital) -> DataFrame:
    """Clip recorded ages and lengths of stay to plausible bounds, and round bills half-even to the nearest 100."""
    return hospital.with_recorded_age(hospital.table("admissions")).select(
        "admission_id",
        clip(col("age"), 0, MAX_PLAUSIBLE_AGE).alias("age"),
        clip(col("length_of_stay"), lowest=1).alias("length_of_stay"),
        bround("billing_amount", -2).cast("double").alias("billing_amount"),
    )
