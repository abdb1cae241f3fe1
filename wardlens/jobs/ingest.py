"""Ingest delivered CSV files and append new patients and admissions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, when

from wardlens.jobs.workspace import Workspace
from wardlens.operators.dedup import keep_first_full_row
from wardlens.operators.sizing import repartition_for_parallelism
from wardlens.plans.cleaning import (
    IDENTITY_COLUMNS,
    first_full_row_per_person,
    drop_duplicate_people,
)
from wardlens.plans.deliveries import (
    ADMISSION_LAYOUT,
    PATIENT_LAYOUT,
    RecordLayout,
    parse_and_validate_lines,
)
from wardlens.sources import schemas
from wardlens.sources.releases import Release
from wardlens.sources.tables import StoredTable

PATIENT_REGISTER_SCHEMA = schemas.concat_schemas(
    schemas.columns(source=schemas.TEXT, source_seq=schemas.ID), schemas.PATIENT_SCHEMA
)
REJECTED_LINES_SCHEMA = schemas.concat_schemas(
    schemas.TEXT_LINE_SCHEMA, schemas.columns(reason=schemas.TEXT)
)


def ingest(workspace: Workspace, lines: DataFrame, layout: RecordLayout) -> Release:
    """Publish valid records as ``accepted``, invalid lines as ``quarantine`` and per-file totals as ``file_counts``."""
    is_valid = isnull("reason")
    validated_df = parse_and_validate_lines(
        repartition_for_parallelism(lines, "line_id"), layout
    )
    columns_by_table = {
        "accepted": ["line_id", "file_name", *layout.fields.names],
        "quarantine": [*schemas.TEXT_LINE_SCHEMA.names, "reason"],
    }
    with workspace.output(f"delivered_{layout.name}").publish() as release:
        output_df = validated_df.withColumn(
            "line_text", when(~is_valid, col("line_text"))
        )
        release.save_apart(
            output_df,
            when(is_valid, "accepted").otherwise("quarantine"),
            columns_by_table,
        )
        count_exprs = (
            count_if("accepted").alias("accepted"),
            count_if(~col("accepted")).alias("rejected"),
        )
        release.save(
            "file_counts", line_outcomes(release).groupBy("file_name").agg(*count_exprs)
        )
    return release


def line_outcomes(delivery: Release) -> DataFrame:
    """Return one row per ingested line, with an ``accepted`` flag and the parsed values of accepted lines."""
    records = delivery["accepted"]
    accepted = records.select(
        "line_id", "file_name", lit(True).alias("accepted"), *records.columns[2:]
    )
    rejected = delivery["quarantine"].select(
        "line_id", "file_name", lit(False).alias("accepted")
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def stored_register(workspace: Workspace) -> StoredTable:
    """Return the patient register table: one row per person across the initial register and all later deliveries."""
    return workspace.table("register", PATIENT_REGISTER_SCHEMA)


def appended_stays(workspace: Workspace) -> StoredTable:
    """Return the appended admissions table: one row per admission_id across all deliveries."""
    return workspace.table("appended_stays", schemas.ADMISSION_SCHEMA)


def quarantine_table(workspace: Workspace, layout: RecordLayout) -> StoredTable:
    """Return the cumulative quarantine table for a record layout. Re-ingesting a file adds no duplicate lines."""
    return workspace.table(f"rejected_{layout.name}", REJECTED_LINES_SCHEMA)


def append_stays(workspace: Workspace, lines: DataFrame) -> DataFrame:
    """Append the first valid record for each new admission_id, and return all appended admissions."""
    target_table = appended_stays(workspace)
    valid_df = _ingest_valid_records(workspace, lines, ADMISSION_LAYOUT)
    target_table.append_new(
        keep_first_full_row(valid_df, ["admission_id"], "line_id"), ["admission_id"]
    )
    return target_table.read()


def append_patients(
    workspace: Workspace, initial_register: DataFrame, lines: DataFrame
) -> DataFrame:
    """Append new patients to the stored register and return it. ``initial_register`` only seeds the first run."""
    target_table = stored_register(workspace)
    if not target_table.version:
        target_table.start_from(
            _entries(drop_duplicate_people(initial_register), "register", "row_seq")
        )
    valid_df = _ingest_valid_records(workspace, lines, PATIENT_LAYOUT)
    target_table.append_new(
        _entries(first_full_row_per_person(valid_df, "line_id"), "delivery", "line_id"),
        IDENTITY_COLUMNS,
    )
    return target_table.read()


def _ingest_valid_records(
    workspace: Workspace, lines: DataFrame, layout: RecordLayout
) -> DataFrame:
    delivery = ingest(workspace, lines, layout)
    quarantine_table(workspace, layout).append_new(
        delivery["quarantine"], ["file_name", "line_text"]
    )
    return delivery["accepted"]


def _entries(patients: DataFrame, source: str, order: str) -> DataFrame:
    lineage_columns = (lit(source).alias("source"), col(order).alias("source_seq"))
    return patients.select(*lineage_columns, *schemas.PATIENT_SCHEMA.names)
