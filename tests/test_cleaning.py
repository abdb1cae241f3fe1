"""Tests for cleaning rules and readmission history against hand-computed results on small synthetic datasets."""

from decimal import Decimal

from tests.comparing import to_row_tuples
from tests.made_up import to_dataframe, make_date, make_patient, stay
from wardlens.plans import cleaning, history, identity


def test_patients_are_deduplicated_before_age_imputation(spark):
    patients = [
        make_patient(5, 1, name="Al", age=10),
        make_patient(1, 1, name="Al", age=10, phone=""),
        make_patient(2, 2, name="Al", age=10),
        make_patient(3, 1, name="Al", age=-1),
        make_patient(4, 4, name="al", age=15, phone="007"),
        make_patient(6, 6, age=None),
    ]
    cleaned_df = cleaning.clean_patients(to_dataframe(spark, "patients", patients))
    assert to_row_tuples(
        cleaned_df.select("row_seq", "patient_id", "age", "age_group", "phone")
    ) == [
        (1, 1, 10, "Child", ""),
        (3, 1, 12.5, "Teen", "Unknown"),
        (4, 4, 15, "Teen", "007"),
        (6, 6, None, None, "Unknown"),
    ]


def test_negative_age_becomes_null_if_no_age_is_valid(spark):
    assert (
        cleaning.clean_patients(
            to_dataframe(spark, "patients", [make_patient(1, age=-1)])
        )
        .first()
        .age
        is None
    )


def test_missing_bills_are_imputed_with_department_median(spark):
    bills = [
        (1, "0.01"),
        (1, "0.02"),
        (1, None),
        (2, "-5"),
        (2, "0"),
        (2, "900"),
        (2, None),
        (3, None),
    ]
    stays = [
        stay(i, bill=bill, department_id=department_id)
        for i, (department_id, bill) in enumerate(bills)
    ]
    cleaned_df = cleaning.clean_admissions(to_dataframe(spark, "admissions", stays))
    bills_by_id = dict(cleaned_df.select("admission_id", "billing_amount").collect())
    assert [bills_by_id[admission_id] for admission_id in (2, 6, 7)] == [
        Decimal("0.015"),
        0,
        None,
    ]


def test_readmission_window_ends_on_day_30(spark):
    stays = [
        stay(1, 0, 2),
        stay(2, 32, 40),
        stay(3, 71, 99),
        stay(4, 71, None),
        stay(5, 72, 73),
    ]
    admissions_df = to_dataframe(spark, "admissions", stays)
    flags_df = history.derive_readmission_flags(admissions_df).select(
        "admission_id", "next_admission_id", "gap_days", "history_flag"
    )
    assert to_row_tuples(flags_df) == [
        (1, 2, 30, 1),
        (2, 3, 31, 0),
        (3, 4, -28, 1),
        (4, 5, None, 0),
        (5, None, None, 0),
    ]
    assert to_row_tuples(history.build_episodes(admissions_df)) == [
        (1, 1, make_date(0), make_date(40), 2, 200),
        (3, 1, make_date(71), make_date(99), 2, 200),
        (5, 1, make_date(72), make_date(73), 1, 100),
    ]


def test_identity_resolution_links_patient_ids_transitively(spark):
    patients = [
        make_patient(i, *id_and_name[:1], name=id_and_name[1])
        for i, id_and_name in enumerate([(7, "A"), (3, "A"), (3, "B"), (9, "B")])
    ]
    stays = [
        stay(i, patient_id=patient_id) for i, patient_id in enumerate([7, 9, 9, 55])
    ]
    resolved_df = identity.resolve_identities(
        to_dataframe(spark, "patients", [*patients, make_patient(8)]),
        to_dataframe(spark, "admissions", stays),
    )
    assert to_row_tuples(resolved_df) == [
        (3, 3, 3, 3),
        (7, 3, 3, 3),
        (8, 8, 1, 0),
        (9, 3, 3, 3),
    ]
