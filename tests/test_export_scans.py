"""Tests that the export detects hot doctor and patient keys in a single scan of admissions."""

import pytest

from tests.comparing import assert_matches_sql
from tests.scans import planned_scans
from wardlens.jobs import reports
from wardlens.operators import skew
from wardlens.plans.cleaning import cast_bills_to_double
from wardlens.queries.staging import create_staged_workspace
from wardlens.sources.literals import create_literal_df


@pytest.mark.parametrize(("session", "samples"), [("large_spark", 1), ("spark", 0)])
def test_export_samples_admissions_once_and_only_when_shuffling(
    request, odd_folder, session, samples
):
    workspace = create_staged_workspace(request.getfixturevalue(session), odd_folder)
    with planned_scans(workspace.spark) as scans:
        export = reports.publish_export(workspace)
    admissions_path = workspace.warehouse.current().path("admissions")
    assert sum(admissions_path in scan for scan in scans) == samples + 1
    assert_matches_sql(
        cast_bills_to_double(export["stays.csv"]), "bi_flat_export", odd_folder
    )


def test_shared_sample_detects_same_hot_keys_as_per_column_samples(large_spark):
    # ID 1 is a hot key only for doctor_id and ID 2 only for patient_id. Null is hot for both, due to duplicate rows.
    rows = [
        *((i, 1, i + 10) for i in range(30)),
        *((i, i + 10, 2) for i in range(25)),
        *[(0, None, None)] * 20,
    ]
    admissions_df = create_literal_df(
        large_spark,
        [*rows, (0, 2, 1)],
        "admission_id long, doctor_id long, patient_id long",
    )
    expected = {"doctor_id": [20, 30], "patient_id": [20, 25]}
    shared_hot_keys = skew.detect_hot_keys(
        admissions_df, list(expected), "admission_id"
    )
    empty_input_hot_keys = skew.detect_hot_keys(
        admissions_df.limit(0), list(expected), "admission_id"
    )
    for key, sizes in expected.items():
        assert (
            shared_hot_keys[key].sizes
            == skew.HotKeys(admissions_df, key, "admission_id").sizes
        )
        assert sorted(shared_hot_keys[key].sizes.values()) == sizes
        assert not empty_input_hot_keys[key].sizes
