"""Tests that patients are deduplicated by id in one shuffle, without sending a hot key to a single task."""

import re

import pytest

from tests import made_up
from tests.comparing import to_row_tuples
from tests.shuffles import get_shuffled_columns
from wardlens import settings
from wardlens.plans.identity import deduplicate_by_id
from wardlens.session import clone_session
from wardlens.sources.raw import RawTables

NULL_IDENTITY_FIELDS = dict.fromkeys(["name", "age", "gender", "city"])

# Synthetic data: exact duplicates, a first row with nulls, and rows missing the identity fields, row_seq or patient_id.
EDGE_CASE_PATIENTS = [
    made_up.make_patient(3, 1, name="Ann", phone="555-0103"),
    *[made_up.make_patient(1, 1, name="Ann")] * 2,
    made_up.make_patient(2, 1, name="ann", phone="555-0102"),
    made_up.make_patient(5, 2, **NULL_IDENTITY_FIELDS),
    made_up.make_patient(4, 2, phone="555-0104", **NULL_IDENTITY_FIELDS),
    made_up.make_patient(None, 3, name="Unnumbered"),
    made_up.make_patient(6, 3, name="Bo"),
    made_up.make_patient(None, 4, name="Unnumbered"),
    made_up.make_patient(7, 5, name="Ann"),
    *[made_up.make_patient(8) | {"patient_id": None}] * 3,
]


def test_deduplication_shuffles_patients_once(large_spark, tmp_path):
    patients_df = RawTables(
        large_spark, made_up.append_parquet_files(tmp_path, patients=EDGE_CASE_PATIENTS)
    )["patients"]
    assert get_shuffled_columns(deduplicate_by_id(patients_df)) == [
        set(patients_df.columns)
    ]


@pytest.mark.parametrize("crowded_from", [1, 3, 100])
def test_edge_case_results_are_independent_of_hot_key_threshold(spark, crowded_from):
    session = clone_session(spark, {settings.HOT_KEY_MIN_ROWS_CONF: crowded_from})
    deduplicated_df = deduplicate_by_id(
        made_up.to_dataframe(session, "patients", EDGE_CASE_PATIENTS)
    )
    assert to_row_tuples(
        deduplicated_df.select(
            "patient_id", "name", "phone", "row_seq", "row_count", "variant_count"
        )
    ) == [
        (1, "Ann", None, 1, 4, 2),
        (2, None, "555-0104", 4, 2, 1),
        (3, "Bo", None, 6, 2, 2),
        (4, None, None, None, 1, 1),
        (5, "Ann", None, 7, 1, 1),
    ]
    assert deduplicate_by_id(made_up.to_dataframe(session, "patients", [])).isEmpty()


def test_hot_key_is_partitioned_by_identity_variant(large_spark, tmp_path):
    patients = [
        *(made_up.make_patient(i, 1) for i in range(40)),
        made_up.make_patient(40),
    ]
    deduplicated_df = deduplicate_by_id(
        RawTables(
            large_spark, made_up.append_parquet_files(tmp_path, patients=patients)
        )["patients"]
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(patient_id#\w+, name#", plan)
    assert to_row_tuples(
        deduplicated_df.select("patient_id", "row_count", "variant_count")
    ) == [(1, 40, 40), (40, 1, 1)]
