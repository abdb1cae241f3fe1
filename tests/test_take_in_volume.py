"""Test that ingestion avoids unnecessary shuffles and writes."""

import gzip
from pathlib import Path

from tests import made_up
from tests.comparing import assert_tables_equal, to_row_tuples
from tests.shuffles import get_shuffled_columns
from wardlens import settings
from wardlens.jobs import load, refresh
from wardlens.operators.dedup import drop_duplicates, keep_first_full_row
from wardlens.plans.hospital import Hospital
from wardlens.session import clone_session
from wardlens.sources import schemas
from wardlens.sources.literals import create_literal_df
from wardlens.sources.raw import RawTables


def test_refreshed_stays_read_only_warehouse_files_without_shuffle(
    spark, small_folder, workspace
):
    raw = RawTables(spark, small_folder)
    stays_df = refresh.take_in(
        raw,
        workspace,
        raw["patient_lines"],
        raw["admission_lines"],
        raw["admission_updates"],
    )
    warehouse = workspace.warehouse.current()
    assert sorted(stays_df.inputFiles()) == sorted(warehouse["admissions"].inputFiles())
    assert get_shuffled_columns(stays_df) == []
    assert warehouse["admissions"].columns == schemas.ADMISSION_SCHEMA.names
    with gzip.open(
        next(Path(warehouse.path("admissions.csv")).glob("part-*.csv.gz")),
        "rt",
        encoding="utf-8",
    ) as csv_file:
        assert csv_file.readline().rstrip().split(",") == schemas.ADMISSION_SCHEMA.names


def test_csv_compression_can_be_disabled(spark, odd_folder, workspace):
    raw = RawTables(
        clone_session(spark, {settings.CSV_COMPRESSION_CONF: "none"}), odd_folder
    )
    csv_dir = Path(
        load.load_warehouse(raw, workspace, tables=["patients"]).path("patients.csv")
    )
    assert {file.suffix for file in csv_dir.glob("part-*")} == {".csv"}


def test_drops_duplicates_without_shuffling_rows(large_spark):
    rows = [
        (1, "a", "x"),
        (1, "a", "x"),
        (2, "a", "y"),
        (3, None, "x"),
        (4, None, "y"),
        (None, "b", "z"),
    ]
    df = create_literal_df(large_spark, rows, "seq long, key string, detail string")
    deduplicated_df = drop_duplicates(df, ["key"], "seq")
    assert get_shuffled_columns(deduplicated_df) == []
    assert to_row_tuples(deduplicated_df) == [
        (1, "a", "x"),
        (1, "a", "x"),
        (3, None, "x"),
    ]
    assert_tables_equal(deduplicated_df, keep_first_full_row(df, ["key"], "seq"))


def test_counts_patient_rows_for_unique_duplicate_unmatched_and_null_ids(spark):
    patients_df = create_literal_df(
        spark, [(1, 7), (2, 8), (3, 8), (4, None)], "row_seq long, patient_id long"
    )
    stays_df = create_literal_df(
        spark, [(1, 7), (2, 8), (3, 9), (4, None)], "admission_id long, patient_id long"
    )
    result_df = Hospital(
        {"patients": patients_df, "admissions": stays_df}
    ).with_patient_rows(stays_df)
    assert to_row_tuples(result_df) == [(1, 7, 1), (2, 8, 2), (3, 9, 0), (4, None, 0)]
