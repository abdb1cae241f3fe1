"""Test sampling and approximate queries against exact statistics, since SQL cannot reproduce their results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, floor

from tests.comparing import to_row_tuples
from wardlens.plans import sampling
from wardlens.queries import readmissions, studies
from wardlens.sources.raw import RawTables


@pytest.fixture(params=["medium_folder", "odd_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def stays(folder) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/admissions.parquet").astype(
        {"billing_amount": float}
    )


def assert_hits_match_probabilities(hits: int, probabilities) -> None:
    """Assert that the hit count is within five standard deviations of the mean for independent Bernoulli trials."""
    probs = np.asarray(probabilities)
    assert abs(hits - probs.sum()) <= 1 + 5 * math.sqrt((probs * (1 - probs)).sum())


def assert_near_quantile(estimate: float, values: pd.Series, quantile: float) -> None:
    assert (values <= estimate).mean() >= quantile - 0.01
    assert (values >= estimate).mean() >= 0.99 - quantile


def test_sample_depends_on_seed_but_not_row_order(spark, folder):
    patients_df = RawTables(spark, folder)["patients"]
    sample = to_row_tuples(studies.sample_patient_rows(spark, folder))
    assert len(set(sample)) == 15 and set(sample) <= set(to_row_tuples(patients_df))
    assert (
        to_row_tuples(
            sampling.sample_for_review(patients_df.repartition(5, "name"), 15, seed=1)
        )
        == sample
    )
    assert to_row_tuples(studies.sample_patient_rows(spark, folder, seed=2)) != sample


def test_cohort_assignment_matches_weights_and_is_independent_of_other_patients(
    spark, folder
):
    patients_df = RawTables(spark, folder)["patients"]
    cohorts = to_row_tuples(studies.weighted_cohort_assignment(spark, folder))
    assert [(patient_id,) for patient_id, _ in cohorts] == to_row_tuples(
        patients_df.select("patient_id").distinct()
    )
    for half in (cohorts[: len(cohorts) // 2], cohorts[len(cohorts) // 2 :]):
        for cohort_id, weight in enumerate([0.85, 0.07, 0.04, 0.04], start=1):
            assert_hits_match_probabilities(
                sum(cohort == cohort_id for _, cohort in half), [weight] * len(half)
            )
    assert set(
        to_row_tuples(
            sampling.assign_cohorts(
                patients_df.where("age > 50"), sampling.COHORT_WEIGHTS, 42
            )
        )
    ) < set(cohorts)


def test_sampled_labels_match_rule_probability_in_each_risk_bucket(spark, folder):
    sampled_df = readmissions.draw_readmission_labels(spark, folder)
    rule_df = readmissions.rule_risk_probability(spark, folder)
    assert to_row_tuples(sampled_df.drop("drawn_label")) == to_row_tuples(
        rule_df.drop("age_used")
    )
    labels_pdf = sampled_df.withColumn(
        "tenth", floor(col("risk_probability") * 10)
    ).toPandas()
    for group in [labels_pdf, *(group for _, group in labels_pdf.groupby("tenth"))]:
        assert_hits_match_probabilities(group.drawn_label.sum(), group.risk_probability)


def test_holdout_bills_are_imputed_from_remaining_bills(spark, folder, stays):
    result_pdf = (
        studies.bill_imputation_holdout(spark, folder)
        .toPandas()
        .astype({"true_bill": float})
    )
    assert_hits_match_probabilities(
        len(result_pdf), [0.02] * stays.billing_amount.count()
    )
    medians = (
        stays[~stays.admission_id.isin(result_pdf.admission_id)]
        .groupby("department_id")
        .billing_amount.median()
    )
    true_bills = stays.set_index("admission_id").billing_amount
    np.testing.assert_allclose(
        result_pdf.true_bill, result_pdf.admission_id.map(true_bills), equal_nan=False
    )
    np.testing.assert_allclose(
        result_pdf.imputed_bill, result_pdf.department_id.map(medians)
    )
    np.testing.assert_allclose(
        result_pdf.abs_error, (result_pdf.true_bill - result_pdf.imputed_bill).abs()
    )


def test_approx_imputed_bills_are_close_to_median(spark, folder, stays):
    result_pdf = studies.approx_bill_imputation(spark, folder).toPandas()
    assert sorted(result_pdf.admission_id) == sorted(
        stays.admission_id[stays.billing_amount.isna()]
    )
    imputed_pdf = result_pdf.drop(columns="admission_id").drop_duplicates()
    assert imputed_pdf.department_id.is_unique
    for row in imputed_pdf.itertuples():
        bills = stays.billing_amount[stays.department_id == row.department_id].dropna()
        assert (row.known_bills, math.isnan(row.imputed_bill)) == (
            len(bills),
            bills.empty,
        )
        if row.known_bills:
            assert_near_quantile(row.imputed_bill, bills, 0.5)


def test_approx_quartiles_are_close_to_exact_quartiles(spark, folder, stays):
    rows = studies.approx_bill_quartiles(spark, folder).fillna("None").collect()
    billed_pdf = stays.dropna(subset="billing_amount").fillna(
        {"insurance_type": "None"}
    )
    groups = billed_pdf.groupby(["department_id", "insurance_type"]).billing_amount
    assert len(rows) == groups.ngroups
    for row in rows:
        bills = groups.get_group((row.department_id, row.insurance_type))
        assert (row.bill_count, row.min_bill, row.max_bill) == (
            len(bills),
            bills.min(),
            bills.max(),
        )
        for estimate, quantile in [(row.q1, 0.25), (row.median, 0.5), (row.q3, 0.75)]:
            assert_near_quantile(estimate, bills, quantile)


def test_approx_distinct_patients_are_close_to_exact_counts(spark, folder, stays):
    stays["month"] = stays.admission_date.map(lambda day: f"{day:%Y-%m}")
    groups = {
        (None, None): stays,
        **dict(list(stays.groupby(["department_id", "month"]))),
    }
    groups |= {
        (department_id, None): group
        for department_id, group in stays.groupby("department_id")
    }
    rows = studies.approx_distinct_patients(spark, folder).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[row.department_id, row.month]
        assert row.total_admissions == len(group)
        assert row.approx_patients == pytest.approx(
            group.patient_id.nunique(), rel=0.05, abs=3
        )


@pytest.mark.parametrize(
    "query",
    [
        studies.sample_patient_rows,
        studies.weighted_cohort_assignment,
        studies.bill_imputation_holdout,
        studies.approx_bill_imputation,
        studies.approx_bill_quartiles,
        studies.approx_distinct_patients,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
