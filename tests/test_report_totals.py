"""Tests that the reports and the refresh job share pre-aggregated admission totals."""

import pytest

from tests import made_up
from tests.comparing import assert_tables_equal, to_row_tuples
from tests.scans import planned_scans
from wardlens.jobs import refresh
from wardlens.jobs.workspace import Workspace
from wardlens.plans import cleaning, reports
from wardlens.plans.hospital import Hospital, SummedHospital
from wardlens.sources.raw import RawTables
from wardlens.sources.scratch import stage

NULL_KEYS = dict.fromkeys(
    ["patient_id", "doctor_id", "department_id", "admission_date"]
)

# Synthetic data: a hot patient_id, a duplicate admission, nulls in every key, and unmatched foreign keys.
EDGE_CASE_STAYS = [
    *(
        made_up.stay(i, start=i, end=40, diagnosis="Flu", readmitted_within_30_days=1)
        for i in range(35)
    ),
    *[
        made_up.stay(
            40, patient_id=2, insurance_type="Private", discharge_status="Discharged"
        )
    ]
    * 2,
    *(made_up.stay(50 + i, bill=None, end=None, **NULL_KEYS) for i in range(20)),
    made_up.stay(
        70, patient_id=9, doctor_id=9, department_id=9, diagnosis="", bill="-0.01"
    ),
]


def make_clean_tables(spark, admissions) -> dict:
    patients = [
        made_up.make_patient(1),
        made_up.make_patient(2),
        made_up.make_patient(3, 2),
        made_up.make_patient(4) | {"patient_id": None},
    ]
    doctors = [
        {"doctor_id": i, "doctor_name": f"Doctor {i}", "department_id": 1}
        for i in (1, 2)
    ]
    return {
        "departments": made_up.to_dataframe(
            spark, "departments", [{"department_id": 1, "department_name": "Heart"}]
        ),
        "doctors": made_up.to_dataframe(spark, "doctors", doctors),
        "patients": stage(
            cleaning.clean_patients(made_up.to_dataframe(spark, "patients", patients))
        ),
        "admissions": stage(
            cleaning.clean_admissions(
                made_up.to_dataframe(spark, "admissions", admissions)
            )
        ),
    }


def test_refresh_scans_stored_admissions_once_for_csv_and_twice_for_totals(
    large_spark, odd_folder, tmp_path
):
    raw = RawTables(large_spark, odd_folder)
    workspace = Workspace(large_spark, str(tmp_path))
    with planned_scans(large_spark) as scans:
        refresh.take_in(
            raw,
            workspace,
            raw["patient_lines"],
            raw["admission_lines"],
            raw["admission_updates"],
        )
    admissions_path = workspace.warehouse.current().path("admissions")
    assert sum(admissions_path in scan for scan in scans) == 3


@pytest.mark.parametrize("stays", [EDGE_CASE_STAYS, []], ids=["odd", "empty"])
def test_pre_aggregation_does_not_change_report_results(large_spark, stays):
    tables = make_clean_tables(large_spark, stays)
    pre_aggregated = SummedHospital(tables)
    baseline = Hospital(tables)
    for report in reports.BUSINESS_REPORTS:
        assert_tables_equal(report(pre_aggregated), report(baseline), keep_order=True)
    assert_tables_equal(
        pre_aggregated.with_patient_rows(pre_aggregated.admissions),
        baseline.with_patient_rows(baseline.admissions),
    )
    assert_tables_equal(
        pre_aggregated.totals("admission_type"), baseline.totals("admission_type")
    )


def test_null_patient_id_counts_toward_admissions_and_hot_keys_but_not_patients(
    large_spark,
):
    tables = make_clean_tables(large_spark, EDGE_CASE_STAYS)
    pre_aggregated = SummedHospital(tables)
    assert to_row_tuples(
        reports.overview_kpis(pre_aggregated).select(
            "total_patients", "total_admissions"
        )
    ) == [(3, 58)]
    hot_key_sizes = pre_aggregated.busiest("patient_id").sizes
    assert (
        sorted(hot_key_sizes.values()) == [20, 35]
        and hot_key_sizes == Hospital(tables).busiest("patient_id").sizes
    )
