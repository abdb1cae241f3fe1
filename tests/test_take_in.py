"""Test that deliveries and corrections reach the warehouse and reports regardless of batching or interruptions."""

import pytest
from pyspark.sql.functions import col, median

from tests import made_up
from tests.comparing import assert_matches_sql, assert_tables_equal, to_row_tuples
from wardlens.jobs import ingest, load, refresh, reports
from wardlens.jobs.workspace import Workspace
from wardlens.plans.cleaning import cast_bills_to_double
from wardlens.plans.deliveries import ADMISSION_LAYOUT, PATIENT_LAYOUT
from wardlens.sources.raw import RawTables
from wardlens.sources.schemas import WAREHOUSE_TABLES

INCREMENTAL_TABLE_KEYS = {
    "patient_lines": "line_id",
    "admission_lines": "line_id",
    "admission_updates": "update_id",
}


def ingest_all(raw, workspace):
    return refresh.take_in(
        raw, workspace, *(raw[name] for name in INCREMENTAL_TABLE_KEYS)
    )


def get_current_release_names(workspace):
    return (
        workspace.warehouse.current().name,
        workspace.output(reports.REPORTS).current().name,
    )


def test_interrupted_incremental_runs_match_single_run(
    spark, odd_folder, workspace, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    raw = RawTables(spark, odd_folder)
    baseline = Workspace(spark, str(tmp_path / "at_once"))
    ingest_all(raw, baseline)
    median_ids = {
        name: raw[name].agg(median(key)).first()[0]
        for name, key in INCREMENTAL_TABLE_KEYS.items()
    }
    refresh.take_in(
        raw,
        workspace,
        *(
            raw[name].filter(col(key) < median_ids[name])
            for name, key in INCREMENTAL_TABLE_KEYS.items()
        ),
    )
    initial_releases = get_current_release_names(workspace)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(load, "_load_admissions", raise_interrupted)
        ingest_all(raw, workspace)
    assert get_current_release_names(workspace) == initial_releases

    stays_df = cast_bills_to_double(ingest_all(raw, workspace))
    assert_matches_sql(stays_df, "refresh_warehouse_from_deliveries", odd_folder)
    for table in WAREHOUSE_TABLES:
        assert_tables_equal(
            workspace.warehouse.current()[table], baseline.warehouse.current()[table]
        )
    for layout in (ADMISSION_LAYOUT, PATIENT_LAYOUT):
        actual_df, expected_df = (
            ingest.quarantine_table(ws, layout).read() for ws in (workspace, baseline)
        )
        assert (
            not actual_df.isEmpty()
            and actual_df.count() == actual_df.distinct().count()
        )
        assert_tables_equal(
            actual_df.drop("line_id").distinct(), expected_df.drop("line_id").distinct()
        )

    final_releases = get_current_release_names(workspace)
    ingest_all(raw, workspace)
    assert get_current_release_names(workspace) == final_releases != initial_releases


def test_imputed_bills_and_reports_use_deduplicated_stays(spark, workspace, tmp_path):
    lines = [
        f"{stay},1,1,1,,,2023-02-01,,,{bill},,,"
        for stay, bill in [(1, 999), (3, 30), (3, 999), (4, 999)]
    ]
    tables = {
        "departments": [],
        "doctors": [],
        "patients": [made_up.make_patient(1)],
        "admissions": [made_up.stay(1, bill=None), made_up.stay(2, bill="999")],
        "patient_lines": made_up.make_lines(["1,Namesake,40,,,,,"]),
        "admission_lines": made_up.make_lines([*lines, "5,too short"]),
        "admission_updates": [
            made_up.update(1, 0, 2, bill="10"),
            made_up.update(2, 0, 4, bill=None, patient_id=7),
        ],
    }
    stays_df = ingest_all(
        RawTables(spark, made_up.append_parquet_files(tmp_path, **tables)), workspace
    )
    assert to_row_tuples(
        stays_df.select("admission_id", "billing_amount", "origin", "patient_rows")
    ) == [
        (1, 20, "stored", 2),
        (2, 10, "update", 2),
        (3, 30, "delivery", 2),
        (4, 20, "update", 0),
    ]
    trend_df = workspace.output(reports.REPORTS).current()["monthly_trend"]
    assert to_row_tuples(trend_df) == [("2023-01", 3, 50), ("2023-02", 1, 30)]
    rejected_df = ingest.quarantine_table(workspace, ADMISSION_LAYOUT).read()
    assert to_row_tuples(rejected_df) == [
        (4, "file-0.csv", "5,too short", "too few fields")
    ]
