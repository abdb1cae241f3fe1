"""Streaming entry points. Each processes all available input and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.jobs.modelling import publish_model
from wardlens.jobs.workspace import Workspace
from wardlens.models.classifiers import LOGISTIC
from wardlens.models.training import TrainingDataset
from wardlens.plans.hospital import RawHospital
from wardlens.sources.raw import RawTables
from wardlens.streaming import admissions, alerts, patients, requests


def stream_admission_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean incoming admissions, enrich them with the department name and append them exactly once."""
    return admissions.load_stays(
        Workspace.temporary(spark), RawTables(spark, folder)
    ).catch_up()


def stream_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly admission and billing totals, counting late-arriving records in their event-time month."""
    return admissions.monthly_trend(
        Workspace.temporary(spark), RawTables(spark, folder)
    ).catch_up()


def stream_department_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each department's admission count, billing, average length of stay and readmission rate."""
    return admissions.department_kpis(
        Workspace.temporary(spark), RawTables(spark, folder)
    ).catch_up()


def stream_patient_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain a deduplicated patient table from rows that may arrive out of order."""
    return patients.distinct_people(
        Workspace.temporary(spark), RawTables(spark, folder)
    ).catch_up()


def stream_admission_upserts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert incoming corrections into the stored admissions, ignoring duplicate and stale updates."""
    stream = admissions.apply_updates(
        Workspace.temporary(spark), RawTables(spark, folder)
    )
    return stream.catch_up().drop("updated_at", "in_first_load")


def stream_readmission_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain 30-day readmission alerts, revising them when a late-arriving record changes a patient's history."""
    return alerts.readmission_alerts(
        Workspace.temporary(spark), RawTables(spark, folder)
    ).catch_up()


def stream_score_requests(
    spark: SparkSession, folder: str, model_name: str = LOGISTIC
) -> DataFrame:
    """Score incoming prediction requests with a saved model, producing one response per valid request."""
    raw = RawTables(spark, folder)
    workspace = Workspace.temporary(spark)
    dataset = TrainingDataset(RawHospital(raw))
    publish_model(workspace, dataset.fit(dataset.train, [model_name])[model_name])
    return requests.answer_requests(workspace, raw).catch_up().drop("requested_at")
