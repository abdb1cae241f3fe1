"""Synthetic rows and tables for the tests. No person, phone number or record here is real.

The edge-case tables are intentionally dirty: nulls in every nullable column, boundary values for
each type, malformed CSV lines, and skewed keys that each account for a third of a table.
"""

import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wardlens.sources import schemas

WALK_IN, BUSY_DOCTOR, SHARED_ID = 1, 1, 2

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    "None",
    'says "ouch", twice',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nbreaks",
    "back\\slash\\",
    "Zoë",
    "Zoë",
    "Ａ",
    "\U0001f3e5",
]
AGES = [
    None,
    -1,
    -7,
    0,
    1,
    12,
    13,
    19,
    20,
    35,
    36,
    50,
    51,
    65,
    66,
    95,
    96,
    120,
    121,
    2**31 - 1,
]
BILLS = [
    "0.00",
    "-0.01",
    "-250.00",
    "0.01",
    "150.00",
    "250.00",
    "1.005",
    "9999999999.99",
    "-9999999999.99",
]
GENDERS = ["Female", "Male", "Female", "Male", "Other", "female", "None", None]
INSURANCES = ["Government", "Private", "Corporate", "None", "private", "", None]
STATUSES = [
    "Discharged",
    "Discharged",
    "Transferred",
    "Left Against Advice",
    "Deceased",
    None,
]
DEPARTMENTS = {
    1: "Heart",
    2: "Lung, Chest",
    3: "Children's",
    4: "Heart",
    5: "No Bills",
    6: "Closed",
    7: "All",
}


def make_date(day_offset: int) -> date:
    return date(2023, 1, 1) + timedelta(days=day_offset)


def make_timestamp(hour_offset: int) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hour_offset)


def make_patient(row_seq: int, patient_id: int | None = None, **values) -> dict:
    defaults = {
        "name": f"Person {row_seq}",
        "age": 40,
        "gender": "Female",
        "city": "Northtown",
    }
    return (
        {
            "row_seq": row_seq,
            "patient_id": row_seq if patient_id is None else patient_id,
        }
        | defaults
        | values
    )


def stay(
    admission_id: int,
    start: int = 0,
    end: int | None = 3,
    bill: str | None = "100",
    **values,
) -> dict:
    return {
        "admission_id": admission_id,
        "patient_id": 1,
        "doctor_id": 1,
        "department_id": 1,
        "admission_date": make_date(start),
        "discharge_date": None if end is None else make_date(end),
        "billing_amount": None if bill is None else round(Decimal(bill), 2),
        "received_at": make_timestamp(0),
    } | values


def update(update_id: int, hour_offset: int, admission_id: int, **values) -> dict:
    return stay(admission_id, **values) | {
        "update_id": update_id,
        "updated_at": make_timestamp(hour_offset),
    }


def make_request(request_id: int, **values) -> dict:
    return {
        "request_id": request_id,
        "requested_at": make_timestamp(100 * request_id),
        "age": 55,
        "length_of_stay": 5,
        "billing_amount": Decimal(15000),
        "department_name": "Heart",
        "admission_month": 6,
        "admission_type": "Emergency",
        "gender": "Male",
        "insurance_type": "None",
        "discharge_status": "Discharged",
    } | values


def make_lines(texts: Iterable[str | None]) -> list[dict]:
    return [
        {"line_id": i, "file_name": f"file-{i // 20}.csv", "line_text": text}
        for i, text in enumerate(texts)
    ]


def to_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing columns default to null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    )


def to_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), schemas.TABLE_SCHEMAS[table_name]
    )


def append_parquet_files(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each of the given tables under `folder`."""
    for table_name, rows in tables.items():
        table_dir = folder / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(table_name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "departments": [
            {"department_id": key, "department_name": name}
            for key, name in DEPARTMENTS.items()
        ],
        "doctors": [
            _make_edge_case_doctor(rng, doctor_id) for doctor_id in range(1, 31)
        ],
        "patients": _make_edge_case_patients(rng),
        "admissions": [
            _make_edge_case_stay(rng, admission_id)
            for admission_id in rng.sample(range(-5, 2000), 900)
        ],
        "admission_updates": _make_edge_case_updates(rng),
        "admission_lines": make_lines(
            _make_edge_case_lines(
                schemas.ADMISSION_SCHEMA.names,
                "1,2,3,4,Flu,Elective,2024-02-29,,5,10.5,None,,1",
            )
        ),
        "patient_lines": make_lines(
            _make_edge_case_lines(
                schemas.PATIENT_SCHEMA.names,
                "9,Copied,40,Female,A+,Northtown,007,2020-01-31",
            )
        ),
        "risk_requests": _make_edge_case_requests(rng),
        "saved_filters": _make_edge_case_filters(),
    }


def _make_edge_case_doctor(rng: random.Random, doctor_id: int) -> dict:
    return {
        "doctor_id": doctor_id,
        "doctor_name": f"Dr. {rng.choice(EDGE_CASE_TEXTS)}",
        "department_id": (
            1 if doctor_id == BUSY_DOCTOR else rng.choice([1, 2, 3, 4, 5, 7, 99])
        ),
        "years_experience": rng.choice([None, 1, 10, 10, 35]),
        "consultation_fee": rng.choice([None, 300, 500]),
    }


def _make_edge_case_patients(rng: random.Random) -> list[dict]:
    def make_random_patient(patient_id: int) -> dict:
        return {
            "patient_id": patient_id,
            "name": rng.choice([None, *EDGE_CASE_TEXTS]),
            "age": rng.choice(AGES),
            "gender": rng.choice(GENDERS),
            "blood_group": rng.choice([None, "", "A+"]),
            "city": rng.choice([None, "Northtown", "northtown "]),
            "phone": rng.choice([None, "", "007"]),
            "registration_date": rng.choice([None, date(1500, 1, 1), make_date(-400)]),
        }

    patients = [make_random_patient(patient_id) for patient_id in range(1, 91)]
    exact_duplicates = rng.sample(patients, 10)
    rekeyed_duplicates = [
        row | {"patient_id": 91 + i}
        for i, row in enumerate(rng.sample(patients[2:], 5))
    ]
    same_identity_rows = [{"patient_id": 1000 + i, "name": "Copied"} for i in range(90)]
    same_id_rows = [make_random_patient(SHARED_ID) for _ in range(60)] + [
        patients[0] | {"age": -1},
        patients[0] | {"age": -2},
    ]
    chain_ids = rng.sample(range(100, 124), 24)
    transitive_duplicates = [
        {"patient_id": chain_ids[(i + 1) // 2], "name": f"Link {i // 2}"}
        for i in range(46)
    ]
    rows = (
        patients
        + exact_duplicates
        + rekeyed_duplicates
        + same_identity_rows
        + same_id_rows
        + transitive_duplicates
    )
    return [
        make_patient(row_seq, **row)
        for row_seq, row in zip(rng.sample(range(1000), len(rows)), rows)
    ]


def _make_edge_case_stay(rng: random.Random, admission_id: int) -> dict:
    start = rng.randrange(500)
    stay_days = rng.choice([None, -3, 0, 1, 2, 2, 3, 3, 4, 5, 8, 60])
    department_id = rng.choice([1, 1, 1, 2, 3, 4, 5, 7, 99])
    bill = rng.choice(
        [None, rng.choice(BILLS), *(str(rng.randrange(10**6) / 100) for _ in range(4))]
    )
    return stay(
        admission_id,
        start,
        None if stay_days is None else start + stay_days,
        None if department_id == 5 else bill,
        patient_id=rng.choice([WALK_IN, rng.randrange(1, 130), rng.randrange(1, 130)]),
        doctor_id=rng.choice(
            [BUSY_DOCTOR, rng.randrange(1, 28), rng.choice([None, 99, 2, 3])]
        ),
        department_id=department_id,
        diagnosis=rng.choice([None, "COPD", "Stroke", "stroke", *EDGE_CASE_TEXTS]),
        admission_type=rng.choice(
            [None, "Emergency", "Emergency", "emergency", "Elective"]
        ),
        length_of_stay=rng.choice(
            [None, stay_days, stay_days, stay_days, 0, 7, 45, -(2**31), 2**31 - 1]
        ),
        insurance_type=rng.choice(INSURANCES),
        discharge_status=rng.choice(STATUSES),
        readmitted_within_30_days=rng.choice([None, 0, 0, 0, 1, 1, 2]),
    )


def _make_edge_case_updates(rng: random.Random) -> list[dict]:
    updates = [
        _make_edge_case_stay(
            rng, rng.choice([7, rng.randrange(60), rng.randrange(2100)])
        )
        | {"update_id": update_id, "updated_at": make_timestamp(rng.randrange(4))}
        for update_id in range(150)
    ]
    return [*updates, *rng.sample(updates, 10), update(150, 9, 7, start=900)]


def _make_edge_case_lines(column_names: list[str], valid_line: str) -> list[str | None]:
    """Return CSV test lines, including a valid line and variants that each replace one field with an edge-case value."""
    numbers = [
        "-0",
        "+1",
        " 1",
        "1.",
        "1.50",
        "1.505",
        "1e3",
        '"1,000"',
        '"12"',
        "٣",
        "2147483648",
        "9" * 20,
    ]
    dates = [
        "2023-02-29",
        "2024-2-3",
        "03/04/2024",
        "2024-03-04 ",
        "0000-01-01",
        "9999-12-31",
    ]
    texts = [
        "",
        '""',
        "None",
        '"None"',
        '"a ""b"", c"',
        'a"b',
        '"a"b',
        '"open',
        "back\\",
        "Zoë",
        "a,b",
    ]
    fields = valid_line.split(",")
    mutated_lines = [
        ",".join([*fields[:i], value, *fields[i + 1 :]])
        for i in range(len(fields))
        for value in numbers + dates + texts
    ]
    return [
        ",".join(column_names),
        valid_line,
        valid_line,
        None,
        "",
        " ",
        ",".join(fields[1:]),
        *mutated_lines,
    ]


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    values_by_column = {
        "age": [None, -1, 0, 100, 101],
        "length_of_stay": [None, 0, 1, 30, 31],
        "billing_amount": [None, Decimal("-0.01"), Decimal(0)],
        "department_name": [None, "heart", "Closed", "Lung, Chest"],
        "admission_month": [None, 0, 1, 12, 13],
        "admission_type": [None, "Elective", "Elective/Referral"],
        "gender": [None, "None", "X", "female"],
        "insurance_type": [None, "Barter", "Private"],
        "discharge_status": [None, "Escaped", "Deceased"],
    }
    overrides = [
        {column: value}
        for column, values in values_by_column.items()
        for value in values
    ]
    requests = [
        make_request(request_id, **override)
        for request_id, override in enumerate([{}, {}, *overrides])
    ]
    return requests + rng.sample(requests, 10) + [requests[0]] * 20


def _make_edge_case_filters() -> list[dict]:
    filters = [
        ("All", None, None),
        ("All", make_date(31), make_date(200)),
        ("All", make_date(40), make_date(40)),
        ("Heart", make_date(100), None),
        ("Heart", make_date(0), make_date(300)),
        ("Heart", make_date(0), make_date(300)),
        ("Children's", make_date(300), make_date(0)),
        ("No Bills", None, make_date(5)),
        ("Closed", None, None),
        ("heart", None, None),
    ]
    return [
        dict(zip(schemas.TABLE_SCHEMAS["saved_filters"].names, (filter_id, *criteria)))
        for filter_id, criteria in enumerate(filters)
    ]
