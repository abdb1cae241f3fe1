"""Tests that the stages of a full refresh shuffle and write no more data than necessary."""

import csv
import gzip
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from tests.shuffles import get_shuffled_columns
from wardlens.jobs import reports
from wardlens.jobs.workspace import Workspace
from wardlens.models import features
from wardlens.operators.sizing import estimate_size_bytes
from wardlens.plans import charts, extracts
from wardlens.plans.cleaning import cast_bills_to_double
from wardlens.plans.hospital import Hospital
from wardlens.queries.staging import create_staged_workspace
from wardlens.session import clone_session


@pytest.fixture(scope="module")
def loaded(spark, medium_folder) -> Workspace:
    return create_staged_workspace(spark, medium_folder)


@pytest.fixture(scope="module")
def hospital(spark, loaded) -> Hospital:
    """Open the warehouse with a broadcast threshold that fits the doctors table but not even the patient ids."""
    broadcast_threshold = (
        estimate_size_bytes(loaded.warehouse.current()["patients"].select("patient_id"))
        - 1
    )
    session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}
    )
    return Hospital(Workspace(session, loaded.root).warehouse.current())


def test_eda_does_not_shuffle_admissions(hospital):
    assert (
        get_shuffled_columns(charts.build_eda_measures(hospital, hospital.admissions))
        == []
    )


def test_build_examples_prunes_columns_before_shuffle(hospital):
    (admission_columns,) = (
        columns
        for columns in get_shuffled_columns(features.build_examples(hospital))
        if "admission_id" in columns
    )
    assert not admission_columns & {"admission_type", "admission_date"}


def test_export_shuffles_admissions_once_without_doctor_columns(
    hospital, medium_folder
):
    flat_df = extracts.build_flat_table(hospital)
    (admission_columns,) = (
        columns
        for columns in get_shuffled_columns(flat_df)
        if "admission_id" in columns
    )
    assert not admission_columns & set(extracts.DOCTOR_DETAILS)
    assert_matches_sql(cast_bills_to_double(flat_df), "bi_flat_export", medium_folder)


def test_export_is_compressed_csv_with_a_header(loaded):
    export = reports.publish_export(loaded)
    row_count = 0
    for part_file in Path(export.path("stays.csv")).glob("part-*"):
        with gzip.open(part_file, "rt", encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == export.schema("stays.csv").names
        row_count += len(records)
    assert row_count == export.facts["rows"] > 0
