"""Tests for the physical plan properties that determine performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from wardlens.jobs import dashboard
from wardlens.operators import lookup
from wardlens.plans.dashboard import Selection
from wardlens.plans.hospital import RawHospital
from wardlens.queries.catalog import get_entry_points
from wardlens.queries.staging import create_staged_workspace


def get_final_plan(spark, folder: str, name: str) -> str:
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    result_df = get_entry_points()[name](spark, folder)
    result_df.collect()
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_trend", {"department_id", "admission_date", "billing_amount"}),
        ("discharge_breakdown", {"department_id", "discharge_status"}),
        ("doctor_workload", {"doctor_id"}),
    ],
)
def test_admissions_scan_prunes_unused_columns(
    large_spark, small_folder, name, columns
):
    scans = re.findall(
        r"admissions\.parquet.*ReadSchema: (\S+)",
        get_final_plan(large_spark, small_folder, name),
    )
    assert [set(re.findall(r"(\w+):", scan)) for scan in scans] == [columns]


def test_cleaning_does_not_shuffle_admissions(large_spark, small_folder):
    assert "Exchange hashpartitioning" not in get_final_plan(
        large_spark, small_folder, "clean_admissions"
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_patients",
        "age_group_burden",
        "class_balance_weights",
        "filtered_age_histogram",
    ],
)
def test_patient_deduplication_exchange_is_reused_for_median(
    large_spark, small_folder, name
):
    plan = get_final_plan(large_spark, small_folder, name)
    assert re.search(r"ReusedExchange .* Exchange hashpartitioning\(name#", plan)


def test_saved_filters_use_hash_joins_and_scan_admissions_once(
    large_spark, small_folder
):
    plan = get_final_plan(large_spark, small_folder, "filtered_top_diagnoses")
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)
    assert plan.count("admissions.parquet") == 1
    assert re.search(r"hashpartitioning\(patient_id#\w+, _salt", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_upserted_admissions_are_read_with_a_plain_scan(large_spark, medium_folder):
    assert not re.search(
        "Exchange|Aggregate|Join",
        get_final_plan(large_spark, medium_folder, "upsert_admission_updates"),
    )


def test_streaming_upsert_skips_aggregation_for_unchanged_rows(
    large_spark, medium_folder
):
    admissions_df = get_entry_points()["stream_admission_upserts"](
        large_spark, medium_folder
    )
    branches = admissions_df._jdf.queryExecution().optimizedPlan().children()
    unchanged_plan, updated_plan = (
        branches.apply(i).toString() for i in range(branches.size())
    )
    assert "LeftAnti" in unchanged_plan and "Aggregate" not in unchanged_plan
    assert re.search("Aggregate.*LeftSemi", updated_plan, re.DOTALL)


def test_hot_keys_are_sampled_once(large_spark, small_folder):
    hospital = RawHospital.at(large_spark, small_folder)
    assert hospital.busiest("patient_id").sizes is hospital.busiest("patient_id").sizes
    assert hospital.shared_ids().sizes is hospital.shared_ids().sizes


def test_dashboard_pushes_down_filters_and_scans_wide_table_four_times(
    spark, small_folder, monkeypatch
):
    workspace = create_staged_workspace(spark, small_folder)
    scans = []
    dashboard.get_or_build_wide_table(workspace, workspace.warehouse.current())
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    original_write = DataFrameWriter.parquet

    def record_scans_and_write(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        scans.extend(
            re.findall(r"/star/release-\w+/stays\].*PushedFilters: (.*)", plan)
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_scans_and_write)
    monkeypatch.setattr(lookup, "CHEAP_INPUT_BYTES", 0)
    dashboard.refresh_dashboard(
        workspace, Selection("Oncology", date(2023, 1, 1), date(2023, 6, 30))
    )
    assert len(scans) == 4
    assert all(
        "EqualTo(department_name,Oncology)" in scan
        and "(admission_date,2023-06-30)" in scan
        for scan in scans
    )
