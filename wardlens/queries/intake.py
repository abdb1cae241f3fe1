"""Entry points for ingestion, upserts and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs import corrections, ingest, refresh
from wardlens.jobs.workspace import Workspace
from wardlens.plans import cleaning, identity, quality
from wardlens.plans.deliveries import ADMISSION_LAYOUT, PATIENT_LAYOUT
from wardlens.plans.hospital import RawHospital
from wardlens.sources.raw import RawTables


def ingest_admission_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid admission records, quarantine the rest and return the outcome of each input line."""
    lines = RawTables(spark, folder)["admission_lines"]
    return ingest.line_outcomes(
        ingest.ingest(Workspace.temporary(spark), lines, ADMISSION_LAYOUT)
    )


def ingest_patient_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid patient records, quarantine the rest and return the outcome of each input line."""
    lines = RawTables(spark, folder)["patient_lines"]
    return ingest.line_outcomes(
        ingest.ingest(Workspace.temporary(spark), lines, PATIENT_LAYOUT)
    )


def append_patient_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming patients that are not already stored and return the updated table."""
    raw = RawTables(spark, folder)
    return ingest.append_patients(
        Workspace.temporary(spark), raw["patients"], raw["patient_lines"]
    )


def upsert_admission_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert corrections and late-arriving records, and return the latest version of each admission."""
    raw = RawTables(spark, folder)
    return corrections.apply_updates(
        Workspace.temporary(spark), raw["admissions"], raw["admission_updates"]
    )


def refresh_warehouse_from_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest and clean new records and corrections, refresh the reports and return the warehouse admissions."""
    raw = RawTables(spark, folder)
    workspace = Workspace.temporary(spark)
    admissions_df = refresh.take_in(
        raw,
        workspace,
        raw["patient_lines"],
        raw["admission_lines"],
        raw["admission_updates"],
    )
    return cleaning.cast_bills_to_double(admissions_df)


def restate_monthly_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Save the restated monthly billing and return before and after values for each affected month."""
    raw = RawTables(spark, folder)
    return corrections.restate_billing(
        Workspace.temporary(spark), raw["admissions"], raw["admission_updates"]
    )


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and distinct counts for every column of the four raw tables."""
    return quality.profile_tables(RawTables(spark, folder))


def join_loss_audit(spark: SparkSession, folder: str) -> DataFrame:
    """List admissions dropped or duplicated by the report, dashboard or export joins, with the reasons."""
    return quality.audit_joins(RawHospital.at(spark, folder))


def bill_fill_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's median bill and how much of its revenue is imputed from that median."""
    return quality.summarize_bill_imputation(RawTables(spark, folder)["admissions"])


def stay_length_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit recorded lengths of stay that disagree with the dates and are overwritten during cleaning."""
    return quality.audit_length_of_stay(RawTables(spark, folder)["admissions"])


def dedup_patients_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate patients by ID, keeping the first row and counting each ID's conflicting variants."""
    return identity.deduplicate_by_id(RawTables(spark, folder)["patients"])


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each patient ID to a person by transitively linking records that share an ID or identity."""
    raw = RawTables(spark, folder)
    return identity.resolve_identities(raw["patients"], raw["admissions"])
