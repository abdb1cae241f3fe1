"""Clean the raw tables and publish them to the warehouse."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    nanvl,
)

from wardlens import settings
from wardlens.jobs.workspace import Workspace
from wardlens.operators.sizing import repartition_for_parallelism
from wardlens.parallel import run_concurrently
from wardlens.plans import cleaning, clinical_rule, history
from wardlens.plans.hospital import RawHospital
from wardlens.sources import schemas
from wardlens.sources.literals import create_literal_df
from wardlens.sources.raw import RawTables
from wardlens.sources.releases import Release
from wardlens.sources.schemas import COUNT, DOUBLE, WAREHOUSE_TABLES

log = logging.getLogger(__name__)

LABEL_COLUMN = "readmitted_within_30_days"
LABEL_SOURCES = ("recorded", "drawn", "history", "probability")
PROBABILITY_COLUMN = "_risk_probability"
CSV_EXPORT_TABLES = ("patients", "admissions")

# If admissions have an origin column, it is written to the data files but exposed only through this table alias.
ORIGIN = "origin"
TRACED_STAYS = "traced_admissions"

SUMMARY_SCHEMA = schemas.columns(
    departments_loaded=COUNT,
    doctors_loaded=COUNT,
    patients_raw=COUNT,
    patients_loaded=COUNT,
    duplicates_removed=COUNT,
    ages_fixed=COUNT,
    median_age=DOUBLE,
    admissions_loaded=COUNT,
    bills_filled=COUNT,
    readmission_rate=DOUBLE,
)


def load_warehouse(
    raw: RawTables,
    workspace: Workspace,
    labels: str = "recorded",
    tables: Sequence[str] = WAREHOUSE_TABLES,
    csv_copies: bool = True,
) -> Release:
    """Atomically replace the warehouse with the cleaned tables, and export patients and admissions as CSV.

    ``labels`` selects the source of the readmission label: the ``recorded`` follow-up or, for a hospital
    without follow-up data, the admission ``history``, a label ``drawn`` from the clinical rule, or one
    sampled from the ``probability`` in the input column ``_risk_probability``. That column may have
    any numeric type and is never persisted; if it is null, not a number or missing, the label is 0.
    Billing amounts are stored as decimals so that downstream sums are exact. Nothing is written if a
    table is missing a required column. The CSV copies use the codec from settings.get_csv_compression.
    """
    if labels not in LABEL_SOURCES:
        raise ValueError(f"labels must be one of {LABEL_SOURCES}, not {labels!r}")
    schema_checks = {table: partial(raw.require_columns, table) for table in tables}
    input_metadata = run_concurrently(
        raw.spark, schema_checks | {"source": partial(delivery_id, raw, labels, tables)}
    )
    if labels == "probability" and PROBABILITY_COLUMN not in input_metadata.get(
        "admissions", [PROBABILITY_COLUMN]
    ):
        log.warning(
            "%s lacks %s, so every label will be 0",
            raw.path("admissions"),
            PROBABILITY_COLUMN,
        )

    def read_table(table: str) -> DataFrame:
        return (
            raw.with_column(table, PROBABILITY_COLUMN)
            if (table, labels) == ("admissions", "probability")
            else raw[table]
        )

    with workspace.warehouse.publish(source=input_metadata["source"]) as warehouse:
        raw_hospital = RawHospital(
            run_concurrently(
                raw.spark, {table: partial(read_table, table) for table in tables}
            )
        )

        def load_table(table: str) -> None:
            if table == "patients":
                _load_patients(raw_hospital, warehouse)
            elif table == "admissions":
                _load_admissions(
                    raw_hospital,
                    warehouse,
                    _get_labelled_admissions(raw_hospital, labels),
                )
            else:
                warehouse.save(table, raw_hospital.table(table))
            warehouse.facts[f"{table}_loaded"] = warehouse.row_count(table)
            if csv_copies and table in CSV_EXPORT_TABLES:
                warehouse.save_csv(
                    table, warehouse[table], settings.get_csv_compression(raw.spark)
                )

        run_concurrently(
            raw.spark, {table: partial(load_table, table) for table in tables}
        )
    return warehouse


def delivery_id(
    raw: RawTables, labels: str, tables: Sequence[str] = WAREHOUSE_TABLES
) -> str:
    """Return a fingerprint that two loads share only if they would write identical tables."""
    return f"{raw.fingerprint(*tables)}, {labels} labels"


def load_summary(warehouse: Release) -> DataFrame:
    """Return a one-row summary of row counts and cleaning metrics for a load of all four tables."""
    return create_literal_df(
        warehouse.spark,
        [[warehouse.facts[name] for name in SUMMARY_SCHEMA.names]],
        SUMMARY_SCHEMA,
    )


def _load_patients(raw_hospital: RawHospital, warehouse: Release) -> None:
    raw_patients = raw_hospital.table("patients")
    patients = cleaning.drop_duplicate_people(raw_patients)
    patients = patients.withColumn(
        "median_age", cleaning.median_age_of_deduplicated(patients)
    )
    observation = Observation()
    raw_count = raw_patients.count()
    metrics = (
        count_if(col("age") < 0).alias("ages_fixed"),
        F.max("median_age").alias("median_age"),
    )
    imputed_df = cleaning.impute_patient_fields(
        patients.observe(observation, *metrics), col("median_age")
    )
    warehouse.save("patients", imputed_df.drop("median_age"))
    duplicate_count = raw_count - warehouse.row_count("patients")
    warehouse.facts.update(
        observation.get, patients_raw=raw_count, duplicates_removed=duplicate_count
    )


def _load_admissions(
    raw_hospital: RawHospital, warehouse: Release, labelled_df: DataFrame
) -> None:
    admissions = raw_hospital.table("admissions")
    lineage_columns = [ORIGIN] if ORIGIN in labelled_df.columns else []
    normalized_df = cleaning.normalize_stays(
        repartition_for_parallelism(labelled_df, "admission_id", source=admissions),
        also=lineage_columns,
    )
    flagged_df = normalized_df.withColumn("unbilled", isnull("billing_amount"))
    observation = Observation()
    observed_df = cleaning.impute_missing_bills(
        flagged_df, cleaning.compute_median_bills(admissions)
    ).observe(
        observation,
        count("*").alias("rows"),
        count_if(col("unbilled") & isnotnull("billing_amount")).alias("bills_filled"),
        avg(LABEL_COLUMN).alias("readmission_rate"),
    )
    warehouse.save("admissions", observed_df.drop("unbilled"))
    if lineage_columns:
        warehouse.hide_columns("admissions", lineage_columns, shown_in=TRACED_STAYS)
    warehouse.facts.update(observation.get)


def _get_labelled_admissions(raw_hospital: RawHospital, labels: str) -> DataFrame:
    if labels == "probability":
        probability = nanvl(col(PROBABILITY_COLUMN).try_cast("double"), lit(0.0))
        return raw_hospital.table("admissions").withColumn(
            LABEL_COLUMN, clinical_rule.drawn_label(probability)
        )
    if labels == "drawn":
        return clinical_rule.with_simulated_label(raw_hospital).withColumn(
            LABEL_COLUMN, col("drawn_label")
        )
    if labels == "history":
        return history.with_next_stay(raw_hospital.table("admissions")).withColumn(
            LABEL_COLUMN, history.readmission_flag()
        )
    return raw_hospital.table("admissions")
