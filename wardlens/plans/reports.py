"""The ten business reports.

Each report aggregates stays by id before joining dimension tables, so a doctor or patient with
many stays is a single row and causes no join skew. Amounts are rounded to cents, half away from zero.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit

from wardlens.functions.money import round_half_up
from wardlens.functions.stays import format_month
from wardlens.operators.skew import join_skewed
from wardlens.plans.hospital import Hospital
from wardlens.plans.tallies import (
    aggregate_measures,
    total_billed,
    mean_bill,
    mean_length_of_stay,
    readmission_rate_pct,
    weight_measures,
)

TOP_DOCTORS = 10
TOP_DIAGNOSES = 10
TOP_PATIENTS = 15


def overview_kpis(hospital: Hospital) -> DataFrame:
    """Return one row of KPIs over all stays, including those with an unknown patient, doctor or department."""
    patient_count = (
        hospital.totals("patient_id", bills=False).agg(count("patient_id")).scalar()
    )
    return hospital.totals().select(
        patient_count.alias("total_patients"),
        coalesce("stays", lit(0)).alias("total_admissions"),
        round_half_up(total_billed()).alias("total_revenue"),
        round_half_up(mean_bill()).alias("avg_bill_per_admission"),
        round_half_up(mean_length_of_stay()).alias("avg_length_of_stay"),
    )


def department_performance(hospital: Hospital) -> DataFrame:
    """Return KPIs by the department where the stay took place. Departments with the same name are merged."""
    totals = hospital.totals("department_id")
    report = aggregate_measures(
        totals.join(hospital.departments, "department_id"), "department_name"
    ).select(
        "department_name",
        col("stays").alias("total_admissions"),
        round_half_up(total_billed()).alias("total_revenue"),
        round_half_up(mean_length_of_stay()).alias("avg_length_of_stay"),
        round_half_up(readmission_rate_pct()).alias("readmission_rate_pct"),
    )
    return report.orderBy(desc("total_revenue"), "department_name")


def top_doctors(hospital: Hospital) -> DataFrame:
    """Return the doctors with the most stays, grouped by name and their own department rather than the stay's."""
    totals = hospital.totals("doctor_id")
    joined = hospital.with_department(totals.join(hospital.doctors, "doctor_id"))
    report = aggregate_measures(joined, "doctor_name", "department_name").select(
        "doctor_name",
        "department_name",
        col("stays").alias("patients_treated"),
        round_half_up(mean_bill()).alias("avg_bill_generated"),
    )
    return report.orderBy(
        desc("patients_treated"), "doctor_name", "department_name"
    ).limit(TOP_DOCTORS)


def top_diagnoses(hospital: Hospital) -> DataFrame:
    """Return the most frequent diagnoses. Values are not normalized, and null is its own group."""
    report = hospital.totals("diagnosis").select(
        "diagnosis",
        col("stays").alias("occurrence_count"),
        round_half_up(mean_bill()).alias("avg_bill"),
        round_half_up(mean_length_of_stay()).alias("avg_stay_days"),
    )
    return report.orderBy(desc("occurrence_count"), "diagnosis").limit(TOP_DIAGNOSES)


def monthly_trend(hospital: Hospital) -> DataFrame:
    """Return admissions and revenue by admission month. Months without stays are omitted."""
    totals = hospital.totals("month").orderBy("month")
    return totals.select(
        format_month(),
        col("stays").alias("admissions_count"),
        round_half_up(total_billed()).alias("revenue"),
    )


def age_group_burden(hospital: Hospital) -> DataFrame:
    """Return admissions and average bill by age group, including null. A stay counts once per matching patient row."""
    totals = hospital.totals("patient_id")
    weighted = weight_measures(
        totals.join(hospital.patient_rows("age_group"), "patient_id"), "patient_rows"
    )
    report = aggregate_measures(weighted, "age_group").select(
        "age_group",
        col("stays").alias("total_admissions"),
        round_half_up(mean_bill()).alias("avg_bill"),
    )
    return report.orderBy(desc("total_admissions"), "age_group")


def insurance_billing(hospital: Hospital) -> DataFrame:
    """Return admissions and billing by insurance type. A null insurance_type means uninsured."""
    report = hospital.totals("insurance_type").select(
        "insurance_type",
        col("stays").alias("admissions_count"),
        round_half_up(mean_bill()).alias("avg_bill"),
        round_half_up(total_billed()).alias("total_revenue"),
    )
    return report.orderBy(desc("total_revenue"), "insurance_type")


def high_risk_patients(hospital: Hospital) -> DataFrame:
    """Return the top patients with more than one stay, ranked by readmission count and then by stay count."""
    totals = hospital.totals("patient_id", bills=False)
    patients = join_skewed(
        hospital.patient_rows("name", "age"), totals, hospital.shared_ids()
    )
    repeat_patients = weight_measures(patients, "patient_rows").filter(col("stays") > 1)
    top = repeat_patients.orderBy(
        desc("readmissions"), desc("stays"), "patient_id", "name", "age"
    ).limit(TOP_PATIENTS)
    count_cols = (
        col("stays").alias("total_admissions"),
        col("readmissions").alias("readmission_count"),
    )
    return top.select("patient_id", "name", "age", *count_cols)


def discharge_breakdown(hospital: Hospital) -> DataFrame:
    """Count stays by department and discharge status. A null status (mostly open stays) is its own group."""
    totals = hospital.totals("department_id", "discharge_status", bills=False)
    report = aggregate_measures(
        totals.join(hospital.departments, "department_id"),
        "department_name",
        "discharge_status",
    )
    ordered = report.orderBy("department_name", desc("stays"), "discharge_status")
    return ordered.select(
        "department_name", "discharge_status", col("stays").alias("count_cases")
    )


def doctors_with_workload(hospital: Hospital) -> DataFrame:
    """Return every doctor with their stay count across all departments as ``workload``."""
    workloads = hospital.totals("doctor_id", bills=False).select(
        "doctor_id", col("stays").alias("workload")
    )
    return hospital.doctors.join(workloads, "doctor_id", "left").fillna({"workload": 0})


def doctor_workload(hospital: Hospital) -> DataFrame:
    """Return workload per doctor. Doctors with the same name and experience are merged, even across departments."""
    grouped = doctors_with_workload(hospital).groupBy("doctor_name", "years_experience")
    report = grouped.agg(F.sum("workload").alias("patients_handled"))
    return report.orderBy(desc("years_experience"), "doctor_name")


# Ordered by report number.
BUSINESS_REPORTS = (
    overview_kpis,
    department_performance,
    top_doctors,
    top_diagnoses,
    monthly_trend,
    age_group_burden,
    insurance_billing,
    high_risk_patients,
    discharge_breakdown,
    doctor_workload,
)
