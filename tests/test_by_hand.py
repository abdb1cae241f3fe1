"""Tests for reports, dashboard tables and audits against hand-computed results on small synthetic datasets."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from tests.comparing import to_row_tuples
from tests.made_up import make_date, make_patient, stay
from wardlens.plans import questions
from wardlens.plans.cleaning import normalize_stays
from wardlens.queries.catalog import get_entry_points
from wardlens.sources import schemas

STAY_FIELDS = (
    "admission_id patient_id doctor_id department_id start end length_of_stay bill diagnosis insurance_type "
    "discharge_status readmitted_within_30_days"
).split()

# Stay 3 is open and its bill is imputed with the median, 150.015. Stay 5 has reversed dates, so its length is 1 day.
# Stay 6 has an unknown patient, no doctor and an unknown department.
STAYS = [
    (1, 1, 1, 1, 0, 2, 2, "100.01", "Flu", "Private", "Discharged", 1),
    (2, 1, 2, 1, 10, 13, 4, "200.02", "Flu", "None", "Discharged", 0),
    (3, 2, 3, 1, 40, None, None, None, None, "Private", None, None),
    (4, 2, 3, 2, 41, 45, None, "500.25", "Gout", "Government", "Deceased", 1),
    (5, 3, 1, 2, 70, 68, 1, "0.25", "Flu", "Private", "Discharged", 1),
    (6, 9, None, 9, 71, 71, 0, "10.00", "Gout", None, "Discharged", 0),
]

# Expected rows for ordered results. Filter 1 matches all stays, 2 the Heart department in January, and 3 none.
EXPECTED_ORDERED = {
    "overview_kpis": [(4, 6, 960.55, 160.09, 2)],
    "department_performance": [
        ("Lung", 2, 500.5, 2.5, 100),
        ("Heart", 3, 450.05, 2.5, 33.33),
    ],
    "top_doctors": [("Dr. Ash", "Heart", 3, 100.09), ("Dr. Birch", "Lung", 2, 325.13)],
    "top_diagnoses": [
        ("Flu", 3, 100.09, 2),
        ("Gout", 2, 255.13, 2),
        (None, 1, 150.02, None),
    ],
    "monthly_trend": [
        ("2023-01", 2, 300.03),
        ("2023-02", 2, 650.27),
        ("2023-03", 2, 10.25),
    ],
    "age_group_burden": [("Child", 2, 150.02), ("Senior", 2, 325.13), (None, 1, 0.25)],
    "insurance_billing": [
        ("Government", 1, 500.25, 500.25),
        ("Private", 3, 83.43, 250.28),
        (None, 2, 105.01, 210.02),
    ],
    "high_risk_patients": [(1, "Person 1", 12, 2, 1), (2, "Person 2", 66, 2, 1)],
    "discharge_breakdown": [
        ("Heart", "Discharged", 2),
        ("Heart", None, 1),
        ("Lung", "Deceased", 1),
        ("Lung", "Discharged", 1),
    ],
    "doctor_workload": [("Dr. Cedar", 30, 0), ("Dr. Ash", 10, 3), ("Dr. Birch", 10, 2)],
    "admissions_by_month": [("2023-01", 2), ("2023-02", 2), ("2023-03", 1)],
    "filter_options": [
        (i, name, make_date(0), make_date(70))
        for i, name in enumerate(["All", "Heart", "Lung"])
    ],
    "filtered_monthly_admissions": [
        (1, "2023-01", 2),
        (1, "2023-02", 2),
        (1, "2023-03", 1),
        (2, "2023-01", 2),
    ],
    "filtered_revenue_by_department": [
        (1, "Lung", 500.5),
        (1, "Heart", 450.045),
        (2, "Heart", 300.03),
    ],
    "filtered_insurance_share": [
        (1, "Private", 3, 75),
        (1, "Government", 1, 25),
        (2, "Private", 1, 100),
    ],
    "filtered_department_summary": [
        (1, "Lung", 2, 500, 2.5, 100),
        (1, "Heart", 3, 450, 2.5, 33.3),
        (2, "Heart", 2, 300, 2.5, 50),
    ],
    "filtered_top_diagnoses": [(1, 1, "Flu", 3), (1, 2, "Gout", 1), (2, 1, "Flu", 2)],
    "filtered_age_groups": [(1, "Child", 2), (1, "Senior", 2), (2, "Child", 2)],
    "filtered_high_risk_patients": [
        (1, 1, 1, "Person 1", 12, 2, 1, 150),
        (1, 2, 2, "Person 2", 66, 2, 1, 325),
        (2, 1, 1, "Person 1", 12, 2, 1, 150),
    ],
    "request_form_choices": [
        *(("admission_type", choice) for choice in ("Elective/Referral", "Emergency")),
        *(("department_name", choice) for choice in ("Empty", "Heart", "Lung")),
        *(("discharge_status", choice) for choice in ("Deceased", "Discharged")),
        ("gender", "Female"),
        *(("insurance_type", choice) for choice in ("Government", "None", "Private")),
    ],
}

# Risk of each of the six stays from the clinical rule's log-odds: -3.6 + 0.022 * age + 0.08 * recorded length of stay.
RISKS = [
    1 / (1 + math.exp(-log_odds))
    for log_odds in (-3.176, -3.016, -2.148, -2.148, -3.52, -2.61)
]
EXPECTED_IN_HEART = 3 * sum(RISKS[:3]) / sum(RISKS[:5])

EXPECTED_UNORDERED = {
    "filtered_kpis": [
        (1, 5, 950.545, 2.5, 60),
        (2, 2, 300.03, 2.5, 50),
        (3, 0, 0, None, None),
    ],
    "filtered_stay_box": [
        (1, "Heart", 2, 2.25, 2.5, 2.75, 2, 3, 0, 3),
        (1, "Lung", 2, 1.75, 2.5, 3.25, 1, 4, 0, 4),
        (2, "Heart", 2, 2.25, 2.5, 2.75, 2, 3, 0, 3),
    ],
    "filtered_age_histogram": [
        (1, "Female", 0, 0, 3.3, 1),
        (1, "Female", 3, 9.9, 13.2, 2),
        (1, "Female", 19, 62.7, 66, 2),
        (2, "Female", 0, 12, 12, 2),
    ],
    "bill_fill_audit": [
        (1, 2, 1, 150.015, 150.015),
        (2, 2, 0, 250.25, 0),
        (9, 1, 0, 10, 0),
    ],
    "stay_length_audit": [
        (1, "agrees", 1, 2, 2),
        (1, "open_stay", 1, None, None),
        (1, "typed_too_long", 1, 4, 3),
        (2, "dates_reversed", 1, 1, 1),
        (2, "not_typed", 1, None, 4),
        (9, "agrees", 1, 0, 0),
    ],
    "rule_score_calibration": [
        (0, 4, (sum(RISKS) - 2 * RISKS[2]) / 4, 0.5),
        (1, 2, RISKS[2], 0.5),
    ],
    "risk_adjusted_readmissions": [
        (1, "Heart", 3, 1, EXPECTED_IN_HEART, 1 / EXPECTED_IN_HEART),
        (2, "Lung", 2, 2, 3 - EXPECTED_IN_HEART, 2 / (3 - EXPECTED_IN_HEART)),
    ],
}

# Cases for the hospital_of_ties fixture: each query's identifying column and its expected top-N values.
TIED_TOP_TEN = [f"{i:02d}" for i in (19, *range(9))]
TOP_N_TIE_CASES = {
    "top_doctors": ("doctor_name", TIED_TOP_TEN),
    "top_diagnoses": ("diagnosis", TIED_TOP_TEN),
    "high_risk_patients": ("patient_id", [18, 19, *range(13)]),
    "filtered_top_diagnoses": ("diagnosis", TIED_TOP_TEN),
    "filtered_high_risk_patients": ("patient_id", [18, *range(14)]),
    "filtered_age_groups": ("age_group", ["Senior", "Adult"]),
}


def to_row_dicts(table: str, *rows: tuple) -> list[dict]:
    return [dict(zip(schemas.TABLE_SCHEMAS[table].names, row)) for row in rows]


def run_queries(spark, folder: str, query_names) -> dict:
    """Run the queries concurrently, since a single query leaves cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda name: get_entry_points()[name](spark, folder).toArrow(), name
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def small_hospital(spark, tmp_path_factory) -> dict:
    doctors = (
        (1, "Dr. Ash", 1, 10),
        (2, "Dr. Ash", 1, 10),
        (3, "Dr. Birch", 2, 10),
        (4, "Dr. Cedar", 2, 30),
    )
    folder = made_up.append_parquet_files(
        tmp_path_factory.mktemp("by_hand"),
        departments=to_row_dicts(
            "departments", (1, "Heart"), (2, "Lung"), (3, "Empty")
        ),
        doctors=to_row_dicts("doctors", *doctors),
        patients=[
            make_patient(1, age=12),
            make_patient(2, age=66),
            make_patient(3, age=0),
        ],
        admissions=[stay(**dict(zip(STAY_FIELDS, row))) for row in STAYS],
        saved_filters=to_row_dicts(
            "saved_filters",
            (1, "All"),
            (2, "Heart", make_date(0), make_date(10)),
            (3, "Empty"),
        ),
    )
    return run_queries(spark, folder, EXPECTED_ORDERED | EXPECTED_UNORDERED)


@pytest.fixture(scope="module")
def hospital_of_ties(spark, tmp_path_factory) -> dict:
    """Run the top-N queries on 20 patients, each with a distinct doctor and diagnosis and two stays.

    Patient 19 has a third stay, and patient 18 is flagged as readmitted.
    """
    stays = [
        stay(
            admission_id,
            patient_id=i,
            doctor_id=i,
            diagnosis=f"{i:02d}",
            readmitted_within_30_days=int(i == 18),
        )
        for admission_id, i in enumerate([19, *range(19, -1, -1), *range(20)])
    ]
    folder = made_up.append_parquet_files(
        tmp_path_factory.mktemp("ties"),
        departments=to_row_dicts("departments", (1, "Heart")),
        doctors=to_row_dicts("doctors", *((i, f"{i:02d}", 1) for i in range(20))),
        patients=[make_patient(i, age=40 if i < 5 else 80) for i in range(20)],
        admissions=stays,
        saved_filters=to_row_dicts("saved_filters", (1, "All")),
    )
    return run_queries(spark, folder, TOP_N_TIE_CASES)


@pytest.mark.parametrize("name", EXPECTED_ORDERED | EXPECTED_UNORDERED)
def test_query_matches_hand_computed_result(small_hospital, name):
    actual = to_row_tuples(
        small_hospital[name].result(), keep_order=name in EXPECTED_ORDERED
    )
    assert actual == [
        pytest.approx(row, abs=1e-9)
        for row in (EXPECTED_ORDERED | EXPECTED_UNORDERED)[name]
    ]


@pytest.mark.parametrize("name", TOP_N_TIE_CASES)
def test_top_n_breaks_ties_by_name_or_id(hospital_of_ties, name):
    column, expected = TOP_N_TIE_CASES[name]
    assert hospital_of_ties[name].result()[column].to_pylist() == expected


def compute_census(spark, *stays: dict) -> list[tuple]:
    census_df = questions.bed_census(
        normalize_stays(made_up.to_dataframe(spark, "admissions", stays))
    )
    return [
        (department, (date - make_date(0)).days, *counts)
        for department, date, *counts in to_row_tuples(census_df)
    ]


def test_census_has_one_row_per_day_of_stay(spark):
    interim_rows = [(1, day, 0, 0, 1, 0) for day in range(1, 5)]
    assert compute_census(spark, stay(1, 0, 5)) == [
        (1, 0, 1, 0, 1, 0),
        *interim_rows,
        (1, 5, 0, 1, 0, 0),
    ]


def test_census_counts_open_stays_separately_until_latest_admission(spark):
    actual = compute_census(
        spark, stay(1, 0, None), stay(2, 0, 2), stay(3, 3, 3, department_id=2)
    )
    assert actual == [
        (1, 0, 2, 0, 2, 1),
        (1, 1, 0, 0, 2, 1),
        (1, 2, 0, 1, 1, 1),
        (1, 3, 0, 0, 1, 1),
        (2, 3, 1, 1, 0, 0),
    ]


def compute_seasonality(spark, *days: int) -> list[tuple]:
    return to_row_tuples(
        questions.seasonality(
            made_up.to_dataframe(spark, "admissions", map(stay, range(len(days)), days))
        )
    )


def test_seasonality_normalizes_partial_months_by_observed_days(spark):
    assert compute_seasonality(spark, *range(33)) == [(1, 31, 1, 1), (2, 2, 1, 1)]


def test_seasonality_counts_days_in_months_without_admissions(spark):
    # 31 January to 1 March spans 30 days with 3 stays.
    assert compute_seasonality(spark, 30, 30, 59) == [
        pytest.approx(row) for row in [(1, 2, 2, 20), (2, 0, 0, 0), (3, 1, 1, 10)]
    ]
