"""Entry points to refresh the whole dashboard or compute a single dashboard table for all saved filters."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.dashboard import get_or_build_wide_table, refresh_dashboard
from wardlens.plans import charts, dashboard
from wardlens.plans.cleaning import cast_bills_to_double
from wardlens.plans.dashboard import FILTER_KEY, Selection
from wardlens.plans.hospital import RawHospital
from wardlens.queries.staging import create_staged_workspace
from wardlens.sources.raw import RawTables


def dashboard_refresh(
    spark: SparkSession, folder: str, selection: Selection | None = None
) -> DataFrame:
    """Write the tables for all tabs and return the four headline KPIs for each saved filter or the given selection."""
    filters = selection or RawTables(spark, folder)["saved_filters"]
    return refresh_dashboard(create_staged_workspace(spark, folder), filters)[
        "headline"
    ]


def dashboard_star(spark: SparkSession, folder: str) -> DataFrame:
    """Return the materialized wide table shared by all tabs: stays joined to departments, doctors and patients."""
    workspace = create_staged_workspace(spark, folder)
    return cast_bills_to_double(
        get_or_build_wide_table(workspace, workspace.warehouse.current())["stays"].drop(
            "year"
        )
    )


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the department filter options and the date picker's minimum and maximum dates."""
    hospital = RawHospital.at(spark, folder)
    return dashboard.filter_options(
        dashboard.build_star_measures(hospital, hospital.stays)
    )


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four headline KPIs for each saved filter without refreshing the tabs."""
    hospital = RawHospital.at(spark, folder)
    return dashboard.compute_kpis(
        _get_filtered_measures(hospital, hospital.admissions),
        hospital.table("saved_filters"),
    )


def filtered_monthly_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly admissions for each saved filter."""
    hospital = RawHospital.at(spark, folder)
    return charts.monthly_admissions(
        _get_filtered_measures(hospital, hospital.stays), FILTER_KEY
    )


def filtered_revenue_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by department for each saved filter."""
    hospital = RawHospital.at(spark, folder)
    return charts.revenue_by_department(
        _get_filtered_measures(hospital, hospital.admissions), FILTER_KEY
    )


def filtered_insurance_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of insured admissions by insurance type for each saved filter."""
    hospital = RawHospital.at(spark, folder)
    return charts.insurance_share(
        _get_filtered_measures(hospital, hospital.stays), FILTER_KEY
    )


def filtered_department_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return admissions, revenue, average stay and readmission rate by department for each saved filter."""
    hospital = RawHospital.at(spark, folder)
    return dashboard.department_summary(
        _get_filtered_measures(hospital, hospital.admissions)
    )


def filtered_stay_box(spark: SparkSession, folder: str) -> DataFrame:
    """Return length-of-stay quartiles, whiskers and outliers by department for each saved filter."""
    hospital = RawHospital.at(spark, folder)
    return charts.stay_box(_get_filtered_measures(hospital, hospital.stays), FILTER_KEY)


def filtered_top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most frequent diagnoses for each saved filter."""
    hospital = RawHospital.at(spark, folder)
    return dashboard.top_diagnoses(_get_filtered_measures(hospital, hospital.stays))


def filtered_age_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return admissions by age group for each saved filter."""
    hospital = RawHospital.at(spark, folder)
    return dashboard.age_groups(
        _get_filtered_measures(hospital, hospital.stays, "age_group")
    )


def filtered_age_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return admissions by gender for each saved filter, in twenty age bins fitted to the filtered data."""
    hospital = RawHospital.at(spark, folder)
    return dashboard.age_histogram(
        _get_filtered_measures(hospital, hospital.stays, "age", "gender")
    )


def filtered_high_risk_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fifteen most often readmitted patients with name, age and average bill for each saved filter."""
    hospital = RawHospital.at(spark, folder)
    filtered_measures = _get_filtered_measures(hospital, hospital.admissions)
    return dashboard.high_risk_patients(
        filtered_measures, hospital.table("saved_filters"), hospital.patients
    )


def department_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard KPIs and distinct patient counts by department and month, with all subtotals."""
    return dashboard.department_month_totals(RawHospital.at(spark, folder))


def _get_filtered_measures(
    hospital: RawHospital, stays: DataFrame, *patient_cols: str
) -> DataFrame:
    measures = dashboard.build_star_measures(hospital, stays, *patient_cols)
    return dashboard.apply_filters(
        measures, hospital.table("saved_filters"), hospital.departments
    )
