"""Tests that streams produce the same final tables regardless of batching, arrival order and restarts."""

import os
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql, to_row_tuples
from tests.made_up import stay
from tests.mishaps import delete_last_checkpoint_commit
from wardlens.jobs.workspace import Workspace
from wardlens.sources.raw import RawTables
from wardlens.streaming import alerts
from wardlens.streaming.admissions import STATE_PARTITIONS
from wardlens.streaming.catalog import STREAMS

# Maps each stream to its source table and the entry point whose SQL defines its expected output.
CASES = {
    "arrived_admissions": ("admissions", "stream_admission_load"),
    "live_monthly_trend": ("admissions", "stream_monthly_trend"),
    "live_department_kpis": ("admissions", "stream_department_kpis"),
    "corrected_admissions": ("admission_updates", "stream_admission_upserts"),
    "live_patients": ("patients", "stream_patient_dedup"),
    "readmission_alerts": ("admissions", "stream_readmission_alerts"),
}


@pytest.mark.parametrize("name", CASES)
def test_output_is_independent_of_batching_and_restarts(
    spark, workspace, tmp_path, name
):
    source_table, entry_point = CASES[name]
    tables = made_up.make_edge_case_tables()
    rows = tables.pop(source_table)
    folder = tmp_path / "input"
    raw = RawTables(
        spark, made_up.append_parquet_files(folder, **tables), files_per_batch=1
    )

    for batch in (rows[60:], rows[:20]):
        made_up.append_parquet_files(folder, **{source_table: batch})
    STREAMS[name](workspace, raw).catch_up()
    delete_last_checkpoint_commit(workspace, name)
    for batch in ([], rows[20:60]):
        made_up.append_parquet_files(folder, **{source_table: batch})
    result_df = STREAMS[name](workspace, raw).catch_up()
    assert_matches_sql(
        result_df.drop("updated_at", "in_first_load"), entry_point, raw.folder
    )


def test_late_arriving_admissions_update_and_retract_alerts(spark, workspace, tmp_path):
    def process_batch(*admissions):
        raw = RawTables(
            spark,
            made_up.append_parquet_files(tmp_path / "input", admissions=admissions),
        )
        return to_row_tuples(
            alerts.readmission_alerts(workspace, raw).catch_up().drop("patient_id")
        )

    assert process_batch(stay(1, 0, 5), stay(2, 30, 800)) == [(2, 1, 25)]
    assert process_batch(stay(3, 10, 12)) == [(2, 3, 18), (3, 1, 5)]
    assert process_batch(stay(4, 20, None)) == [(3, 1, 5), (4, 3, 8)]
    assert process_batch(stay(5, 830, 831)) == [(3, 1, 5), (4, 3, 8), (5, 2, 30)]
    assert process_batch(stay(6, 100, 101)) == [(3, 1, 5), (4, 3, 8), (6, 2, -700)]


def test_alerts_for_hot_patient_id_read_only_recent_history(large_spark, tmp_path):
    workspace = Workspace(large_spark, str(tmp_path / "workspace"))
    admissions = sorted(
        made_up.make_edge_case_tables()["admissions"],
        key=lambda row: row["admission_date"],
    )
    raw = RawTables(
        large_spark,
        made_up.append_parquet_files(
            tmp_path / "input", admissions=admissions[:700] + admissions[700::2]
        ),
    )
    alerts.readmission_alerts(workspace, raw).catch_up()

    # Corrupt the oldest partition so that any attempt to read it fails.
    oldest_partition = min(Path(workspace.path("stay_history")).glob("*/part=*"))
    for file in oldest_partition.glob("*.parquet"):
        file.write_text("not Parquet")
    made_up.append_parquet_files(tmp_path / "input", admissions=admissions[701::2])
    assert_matches_sql(
        alerts.readmission_alerts(workspace, raw).catch_up(),
        "stream_readmission_alerts",
        raw.folder,
    )


def test_far_future_discharge_does_not_prevent_partition_pruning(large_spark, tmp_path):
    workspace = Workspace(large_spark, str(tmp_path / "workspace"))
    folder = tmp_path / "input"
    far_future_rows = [stay(1, 3, 7000, patient_id=1), stay(2, 4, 7000, patient_id=2)]
    regular_rows = [
        stay(10 + i, 20 * i, 20 * i + 2, patient_id=2 + i % 2) for i in range(40)
    ]
    raw = RawTables(
        large_spark,
        made_up.append_parquet_files(folder, admissions=far_future_rows + regular_rows),
    )
    alerts.readmission_alerts(workspace, raw).catch_up()

    # Corrupt all partitions except the two most recent and the far-future one, so that reading old history fails.
    for partition in sorted(Path(workspace.path("stay_history")).glob("*/part=*"))[:-3]:
        for file in partition.glob("*.parquet"):
            file.write_text("not Parquet")
    made_up.append_parquet_files(
        folder,
        admissions=[
            stay(100 + patient_id, 790, 791, patient_id=patient_id)
            for patient_id in (2, 3, 4)
        ],
    )
    assert_matches_sql(
        alerts.readmission_alerts(workspace, raw).catch_up(),
        "stream_readmission_alerts",
        raw.folder,
    )


def test_old_admission_between_long_stay_and_new_admission_prevents_alert(
    spark, workspace, tmp_path
):
    for batch in (
        [stay(1, 0, 7000), stay(2, 100, 101), stay(3, 0, 7000, patient_id=2)],
        [stay(4, 900, 901)],
    ):
        raw = RawTables(
            spark, made_up.append_parquet_files(tmp_path / "input", admissions=batch)
        )
        alerts_df = alerts.readmission_alerts(workspace, raw).catch_up()
    assert to_row_tuples(alerts_df) == [(2, 1, 1, -6900)]


def test_streaming_aggregation_does_not_modify_caller_session_config(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        spark.conf, "set", lambda *setting: pytest.fail(f"{setting} was set")
    )
    raw = RawTables(
        spark, made_up.append_parquet_files(tmp_path / "input", admissions=[stay(1)])
    )
    assert (
        STREAMS["live_monthly_trend"](workspace, raw).catch_up().sparkSession is spark
    )


def test_file_with_old_mtime_is_processed_and_state_partitions_are_limited(
    spark, workspace, tmp_path
):
    raw = RawTables(
        spark, made_up.append_parquet_files(tmp_path / "input", admissions=[stay(1)])
    )
    STREAMS["live_monthly_trend"](workspace, raw).catch_up()
    made_up.append_parquet_files(tmp_path / "input", admissions=[stay(2)])
    os.utime(max(Path(raw.path("admissions")).iterdir()), (10**9, 10**9))
    assert to_row_tuples(STREAMS["live_monthly_trend"](workspace, raw).catch_up()) == [
        ("2023-01", 2, 200, 0)
    ]

    state_dir = Path(workspace.path("checkpoints/live_monthly_trend/state/0"))
    assert (
        len(list(state_dir.glob("[0-9]*")))
        == STATE_PARTITIONS
        < int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_running_stream_picks_up_new_files(spark, workspace, tmp_path):
    raw = RawTables(
        spark, made_up.append_parquet_files(tmp_path / "input", admissions=[stay(1)])
    )
    stream = STREAMS["live_monthly_trend"](workspace, raw)
    query = stream.follow("100 milliseconds")
    try:
        query.processAllAvailable()
        made_up.append_parquet_files(
            tmp_path / "input", admissions=[stay(2, bill=None)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_row_tuples(stream.result()) == [("2023-01", 2, 100, 1)]
