"""Standalone entry points for business reports, EDA chart tables and additional analyses."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import charts, questions, reports
from wardlens.plans.hospital import RawHospital


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return hospital-wide patient and admission counts, revenue, average bill and average length of stay."""
    return reports.overview_kpis(RawHospital.at(spark, folder))


def department_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return admissions, revenue, average length of stay and readmission rate per department, highest revenue first."""
    return reports.department_performance(RawHospital.at(spark, folder))


def top_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten doctors by admission count, with their department and average bill."""
    return reports.top_doctors(RawHospital.at(spark, folder))


def top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most common diagnoses, with their average bill and length of stay."""
    return reports.top_diagnoses(RawHospital.at(spark, folder))


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly admissions and revenue to show growth and seasonality."""
    return reports.monthly_trend(RawHospital.at(spark, folder))


def age_group_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Return the admission count and average bill per age group, highest count first."""
    return reports.age_group_burden(RawHospital.at(spark, folder))


def insurance_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the admission count, average bill and revenue per insurance type, highest revenue first."""
    return reports.insurance_billing(RawHospital.at(spark, folder))


def high_risk_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top fifteen patients by readmission count among those admitted more than once."""
    return reports.high_risk_patients(RawHospital.at(spark, folder))


def discharge_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Return the discharge status breakdown per department, as an indicator of care quality."""
    return reports.discharge_breakdown(RawHospital.at(spark, folder))


def doctor_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return each doctor's admission count and experience, most experienced first."""
    return reports.doctor_workload(RawHospital.at(spark, folder))


def revenue_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's revenue from registered patients, highest first."""
    hospital = RawHospital.at(spark, folder)
    return charts.revenue_by_department(
        charts.build_eda_measures(hospital, hospital.admissions)
    )


def admissions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly admissions of registered patients in known departments."""
    hospital = RawHospital.at(spark, folder)
    return charts.monthly_admissions(
        charts.build_eda_measures(hospital, hospital.stays)
    )


def patient_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count cleaned patients by gender in twenty equal-width age bins."""
    return charts.patient_age_histogram(RawHospital.at(spark, folder).patients)


def readmission_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's 30-day readmission rate, highest first."""
    hospital = RawHospital.at(spark, folder)
    return charts.readmission_by_department(
        charts.build_eda_measures(hospital, hospital.stays)
    )


def stay_box_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return box plot quartiles, whiskers and outliers for length of stay per department."""
    hospital = RawHospital.at(spark, folder)
    return charts.stay_box(charts.build_eda_measures(hospital, hospital.stays))


def insurance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each insurance type's share of insured admissions, largest first."""
    hospital = RawHospital.at(spark, folder)
    return charts.insurance_share(charts.build_eda_measures(hospital, hospital.stays))


def diagnosis_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and share of each diagnosis within each age group."""
    return questions.diagnosis_by_age_group(RawHospital.at(spark, folder))


def readmission_by_age_and_type(spark: SparkSession, folder: str) -> DataFrame:
    """Compare readmission rates by patient age and admission type."""
    return questions.readmission_by_age_and_type(RawHospital.at(spark, folder))


def admission_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each calendar month's admission volume with the average, across all years."""
    return questions.seasonality(RawHospital.at(spark, folder).table("admissions"))


def daily_bed_census(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily admissions, discharges and occupied beds per department, for capacity planning."""
    return questions.bed_census(RawHospital.at(spark, folder).stays)


def experience_vs_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how doctors' admission counts vary with experience within each department."""
    return questions.experience_vs_workload(RawHospital.at(spark, folder))
