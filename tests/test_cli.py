"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from tests import made_up
from tests.comparing import assert_matches_sql, to_row_tuples
from wardlens.cli import Commands, build_parser, main
from wardlens.jobs.corrections import corrected_admissions
from wardlens.plans.hospital import Hospital
from wardlens.plans.reports import age_group_burden, monthly_trend


@pytest.fixture
def run(spark, workspace, capsys):
    def run_cli(*args: str) -> str:
        main([*args, "--workspace", workspace.root])
        return capsys.readouterr().out

    return run_cli


def test_help_lists_every_command():
    commands = [
        name.replace("_", "-") for name in vars(Commands) if not name.startswith("_")
    ]
    assert all(
        f"\n    {command}" in build_parser().format_help() for command in commands
    )


def test_downstream_commands_use_loaded_warehouse(run, odd_folder):
    assert "duplicates_removed" in run("load", "--input", odd_folder)
    assert "|900 " in run("sql", "--text", "SELECT count(*) AS stays FROM admissions")
    assert "26 columns" in run("export")
    assert "Lung, Chest" in run("show", "warehouse", "departments")
    assert "top_department" in run("explore")
    assert "Random Forest" not in run("train", "--models", "Decision Tree")
    assert "|Decision Tree|" in run("score-stays")
    assert "|Decision Tree|" in run("score-requests", "--input", odd_folder)
    assert "|Closed " in run("form")
    saved_model = run("show", "model")
    assert "|snapshot|" in run("backtest")
    assert run("show", "model") == saved_model
    assert "headline: 10 rows" in run("dashboard", "--input", odd_folder)
    assert run("unused") == ""
    run("export")
    assert "/export/release-" in run("unused")


def test_batch_and_streaming_jobs_upsert_corrections_consistently(
    run, workspace, odd_folder
):
    assert "inserted" in run("correct", "--input", odd_folder)
    run(
        "stream",
        "corrected_admissions",
        "--input",
        odd_folder,
        "--files-per-batch",
        "1",
    )
    corrected_df = (
        corrected_admissions(workspace).read().drop("updated_at", "in_first_load")
    )
    assert_matches_sql(corrected_df, "stream_admission_upserts", odd_folder)
    assert "billed_after" in run("restate", "--input", odd_folder)


def test_corrections_and_deliveries_propagate_to_reports(run, workspace, tmp_path):
    folder = made_up.append_parquet_files(
        tmp_path / "input",
        departments=[],
        doctors=[],
        patients=[made_up.make_patient(1)],
        admissions=[made_up.stay(1), made_up.stay(2)],
        admission_updates=[made_up.update(1, 0, 2, start=40, end=41, bill="70")],
    )
    # Synthetic records. Stay 2 already exists, and the second delivery duplicates stay 3.
    records = {
        "people": "2,Al,70,,,,,",
        "stays": "3,2,,1,,,2023-03-01,,,5,,,",
        "more": "2,1,,1,,,2020-01-01,,,9,,,",
    }
    records["more"] += "\n3,2,,1,,,2020-01-01,,,9,,,\n4,2,,1,,,2023-03-02,,,6,,,"
    for name, text in records.items():
        (tmp_path / name).write_text(text)

    def load_hospital(*options: str) -> Hospital:
        run("load", "--input", folder, *options)
        return Hospital(workspace.warehouse.current())

    assert to_row_tuples(monthly_trend(load_hospital("--with-intake"))) == [
        ("2023-01", 2, 200)
    ]
    initial_source = workspace.warehouse.current().facts["source"]
    run("correct", "--input", folder)
    run("append-patients", str(tmp_path / "people"), "--input", folder)
    run("append-stays", str(tmp_path / "stays"))
    run("append-stays", str(tmp_path / "more"))
    assert to_row_tuples(monthly_trend(load_hospital())) == [("2023-01", 2, 200)]

    hospital = load_hospital("--with-intake")
    assert workspace.warehouse.current().facts["source"] != initial_source
    assert to_row_tuples(monthly_trend(hospital)) == [
        ("2023-01", 1, 100),
        ("2023-02", 1, 70),
        ("2023-03", 2, 11),
    ]
    assert to_row_tuples(age_group_burden(hospital)) == [
        ("Adult", 2, 85),
        ("Senior", 2, 5.5),
    ]

    file_args = (
        "--patient-files",
        str(tmp_path / "people"),
        "--stay-files",
        str(tmp_path / "stays"),
    )
    assert "|delivery|" in run("take-in", "--input", folder, *file_args)
    assert to_row_tuples(
        workspace.output("reports").current()["monthly_trend"]
    ) == to_row_tuples(monthly_trend(hospital))


def test_command_reports_missing_upstream_dependency(run):
    with pytest.raises(SystemExit, match="Nothing has been published in .*warehouse"):
        run("reports")


def test_delivered_records_are_counted_per_file_and_appended(run, odd_folder, tmp_path):
    # Two synthetic records; the second is intentionally malformed.
    (tmp_path / "monday.csv").write_text("1,Al,40,,,,,\n2,Bo\n")
    assert "|monday.csv|1       |1       |" in run(
        "ingest", "patients", str(tmp_path / "monday.csv")
    )
    assert "|delivery|1    |" in run(
        "append-patients", str(tmp_path / "*.csv"), "--input", odd_folder
    )


def test_query_writes_its_result(spark, odd_folder, tmp_path):
    main(
        [
            "query",
            "stay_length_audit",
            "--input",
            odd_folder,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "stay_length_audit", odd_folder
    )
