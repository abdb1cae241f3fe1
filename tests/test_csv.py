"""Tests for CSV reading, writing and ingestion. All records are synthetic, and some are intentionally malformed."""

import csv
from pathlib import Path

import pytest

from tests import made_up
from tests.comparing import assert_tables_equal, to_row_tuples
from wardlens.jobs import ingest
from wardlens.plans.deliveries import PATIENT_LAYOUT
from wardlens.sources import csv_files, schemas
from wardlens.sources.literals import create_literal_df
from wardlens.sources.raw import MissingColumns, RawTables
from wardlens.streaming import patients

HEADER = ",".join(schemas.PATIENT_SCHEMA.names)


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        '"',
        '""',
        "\n",
        "\r\n",
        "\t",
        " ",
        "#1",
        "﻿mark",
        "x" * 100_000,
        *made_up.EDGE_CASE_TEXTS,
    ]
    rows = [(i, text, text) for i, text in enumerate(texts)]
    df = create_literal_df(spark, rows, "id int, inner string, last string")
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert_tables_equal(csv_files.read_csv(spark, str(tmp_path / "out"), df.schema), df)

    stdlib_values = {}
    for file in Path(tmp_path, "out").glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as lines:
            stdlib_values |= {
                int(record["id"]): record["last"] for record in csv.DictReader(lines)
            }
    assert stdlib_values == {i: text or "" for i, text in enumerate(texts)}


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 300)
    expected = [
        (name, f"{name} {i}")
        for name, line_count in [("a+b c.csv", 40), ("z.csv", 200)]
        for i in range(line_count)
    ]
    for name in ("z.csv", "a+b c.csv"):
        (tmp_path / name).write_text(
            "".join(f"{line}\n" for file, line in expected if file == name)
        )
    actual = to_row_tuples(csv_files.read_lines(session, str(tmp_path)))
    assert actual == [
        (line_number, *line) for line_number, line in enumerate(expected, start=1)
    ]


@pytest.mark.parametrize("promised", [True, False])
def test_single_line_patient_csv_is_split_and_preserves_row_order(
    spark, tmp_path, promised
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "patients.csv").write_text(
        "\n".join([HEADER, *(f"{i},Person {i},,,,,," for i in range(1, 201))])
    )
    patients_df = RawTables(
        session, str(tmp_path), "csv", single_line_records=promised
    )["patients"]
    assert len(patients_df.inputFiles()) > 1
    assert to_row_tuples(patients_df.select("row_seq", "patient_id")) == [
        (i, i) for i in range(1, 201)
    ]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "departments.csv").write_text(
        'floor,department_name,department_id\n3,"Lung, Chest",2\n'
    )
    assert to_row_tuples(RawTables(spark, str(tmp_path), "csv")["departments"]) == [
        (2, "Lung, Chest")
    ]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_batch_and_streaming_reads_accept_lf_and_crlf(spark, workspace, tmp_path, end):
    records = [
        f"row_seq,{HEADER}",
        '1,1,"Al\r\nA\nB",,,,,,',
        '2,1,Bo,,,,,,"2020-01-31"',
    ]
    (tmp_path / "patients.csv").write_text(end.join(records) + end, newline="")
    raw = RawTables(spark, str(tmp_path), "csv")
    assert [row[2] for row in to_row_tuples(raw["patients"])] == ["Al\r\nA\nB", "Bo"]
    streamed_df = patients.distinct_people(workspace, raw).catch_up()
    assert_tables_equal(
        streamed_df, raw["patients"].fillna("Unknown", ["blood_group", "phone"])
    )


def test_csv_with_schema_mismatch_is_rejected(spark, tmp_path):
    (tmp_path / "doctors.csv").write_text(
        "doctor_id,doctor_name,department_id\n1,Dr. One,1\n"
    )
    (tmp_path / "departments.csv").write_text(
        "department_id,department_name\ntwo,Heart\n"
    )
    raw = RawTables(spark, str(tmp_path), "csv")
    with pytest.raises(MissingColumns, match="years_experience, consultation_fee"):
        raw["doctors"]
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        raw["departments"].collect()


def test_rejected_lines_are_quarantined_with_their_reason(spark, workspace):
    reasons_by_line = {
        '2,Bo "B",3,,,,,': "stray double quote",
        "3,Cy,3": "too few fields",
        "4,Di,3,,,,,,": "too many fields",
        ",Ed,3,,,,,": "patient_id is missing",
        "6,Flo,three,,,,,": "age is not a valid int",
        "7,Gus,3,,,,,2023-02-30": "registration_date is not a valid date",
    }
    lines = made_up.make_lines(
        [HEADER, '1," Ál, ""A""",-1,None,,,007,', "", *reasons_by_line]
    )
    delivery = ingest.ingest(
        workspace, made_up.to_dataframe(spark, "patient_lines", lines), PATIENT_LAYOUT
    )
    assert to_row_tuples(delivery["accepted"]) == [
        (1, "file-0.csv", 1, ' Ál, "A"', -1, None, None, None, "007", None)
    ]
    assert (
        dict(delivery["quarantine"].select("line_text", "reason").collect())
        == reasons_by_line
    )
    assert to_row_tuples(delivery["file_counts"]) == [("file-0.csv", 1, 6)]


def test_append_patients_deduplicates_across_deliveries(spark, workspace):
    patients_df = made_up.to_dataframe(
        spark,
        "patients",
        [made_up.make_patient(1, name="Al"), made_up.make_patient(2, name="Al")],
    )

    def append_delivery(*names):
        lines = made_up.make_lines(f"9,{name},40,Female,,Northtown,," for name in names)
        stored_df = ingest.append_patients(
            workspace, patients_df, made_up.to_dataframe(spark, "patient_lines", lines)
        )
        return to_row_tuples(stored_df.select("name", "source", "source_seq"))

    expected = [("Al", "register", 1), ("Bo", "delivery", 1)]
    assert append_delivery("Al", "Bo", "Bo") == expected
    assert append_delivery("Al", "Bo", "Bo") == expected
    assert append_delivery("Bo", "Al", "Cy") == [*expected, ("Cy", "delivery", 2)]
