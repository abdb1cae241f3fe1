"""Entry points for cleaning raw tables, loading the warehouse and running downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import adhoc, load, refresh, reports
from wardlens.jobs.workspace import Workspace
from wardlens.plans import cleaning
from wardlens.queries.staging import create_staged_workspace
from wardlens.sources.raw import RawTables

# Default query for adhoc_sql_query. Admissions are pre-aggregated by patient and by doctor
# so that hot keys don't skew the joins.
CASE_MIX_SQL = """
WITH case_mix AS (
    SELECT department_id, age_group, sum(stays) AS stays
    FROM (SELECT department_id, patient_id, count(*) AS stays FROM admissions GROUP BY department_id, patient_id)
    JOIN patients USING (patient_id)
    GROUP BY department_id, age_group
), staff AS (
    SELECT treated.department_id, max(years_experience) AS longest_experience
    FROM (SELECT DISTINCT department_id, doctor_id FROM admissions) AS treated
    JOIN doctors USING (doctor_id)
    GROUP BY treated.department_id
)
SELECT department_id, department_name, age_group, stays, longest_experience
FROM case_mix
JOIN departments USING (department_id)
LEFT JOIN staff USING (department_id)
"""


def clean_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate patients, correct invalid ages, fill missing values and add age groups."""
    return cleaning.clean_patients(RawTables(spark, folder)["patients"])


def clean_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Return all admissions with missing bills imputed by department, date-derived lengths of stay and a 0/1 label."""
    return cleaning.cast_bills_to_double(
        cleaning.clean_admissions(RawTables(spark, folder)["admissions"])
    )


def clean_and_load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four cleaned tables and the CSV copies, and return a one-row summary of the cleaning changes."""
    return load.load_summary(
        load.load_warehouse(RawTables(spark, folder), Workspace.temporary(spark))
    )


def run_sql_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the ten business reports from the warehouse and return each report's row count."""
    return reports.publish_reports(create_staged_workspace(spark, folder))


def eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six EDA chart tables from the warehouse and return the KPIs."""
    workspace = create_staged_workspace(
        spark, folder, ["departments", "patients", "admissions"]
    )
    return reports.publish_charts(workspace)["key_figures"]


def bi_flat_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export admissions denormalized with department, doctor and patient data to CSV, and return the rows read back."""
    return cleaning.cast_bills_to_double(
        reports.publish_export(create_staged_workspace(spark, folder))["stays.csv"]
    )


def full_refresh_with_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run load, EDA, training and export as one resumable pipeline, and return the row count per stage."""
    return refresh.full_refresh(RawTables(spark, folder), Workspace.temporary(spark))


def adhoc_sql_query(
    spark: SparkSession, folder: str, script: str = CASE_MIX_SQL
) -> DataFrame:
    """Run a SQL script that references warehouse tables by name and return the last statement's result."""
    return adhoc.run_sql(create_staged_workspace(spark, folder), script)[-1]
